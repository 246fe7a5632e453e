"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one codeword. A word's keys
are the index of that codeword, plus any lower indices that its one-bit neighbours decode to. Two words that differ
in at most one bit therefore share a key: the lower of their two codeword indices.

Fingerprints within Hamming distance ``d`` match on at least one of ``d + 1`` blocks. If the remaining bits are split
into ``d // 2 + 1`` segments, some segment differs in at most one bit. A key combining a whole block and a segment's
Golay index therefore has no false negatives, and is on the order of 100 times as selective as the block alone.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np

from quayside.llm.batches import mix64

WORD_BITS, CHECK_BITS = 23, 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for a codeword."""
    for position in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> position & 1) * (GENERATOR << position - CHECK_BITS)
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a table of six error patterns per syndrome: first for the nearest codeword, then for the neighbours'.

    Only a word at distance 3 from its codeword has neighbours that decode differently, to the five codewords at
    distance 4. For all other words, the row repeats the nearest codeword's pattern.
    """
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    cosets: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(
        patterns, compute_syndromes(np.array(patterns)), strict=True
    ):
        cosets[syndrome].append(pattern)
    return np.array([coset * (6 // len(coset)) for coset in cosets], np.uint32)


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of six nearby codewords for each 23-bit word, nearest first."""
    return (words[:, None] ^ _ERROR_PATTERNS[compute_syndromes(words)]) >> CHECK_BITS


def iter_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, keys)`` per block and segment. Fingerprints within ``max_distance`` bits share a key."""
    block_bounds = [64 * i // (max_distance + 1) for i in range(max_distance + 2)]
    n_segments = max_distance // 2 + 1
    for start, end in pairwise(block_bounds):
        rotated = fingerprints >> start | fingerprints << (64 - start) % 64
        block_bits = end - start
        block_hashes = mix64(rotated & (1 << block_bits) - 1)
        segment_bits = min(WORD_BITS, (64 - block_bits) // n_segments)
        for segment in range(n_segments):
            indices = find_nearby_codewords(
                rotated >> block_bits + segment * segment_bits & (1 << segment_bits) - 1
            )
            key_mask = indices < indices[:, :1]
            key_mask[:, 0] = True
            positions = np.nonzero(key_mask)[0]
            table_id = start * n_segments + segment
            yield positions, mix64(
                block_hashes[positions] + (table_id << WORD_BITS | indices[key_mask])
            )
