"""Suffix array (by induced sorting) and permuted longest common prefix (PLCP) array construction for one shard.

The algorithms are SA-IS (Nong, Zhang and Chan, 2009) and the irreducible-value PLCP construction (Kärkkäinen,
Manzini and Puglisi, 2009). A text is an array of unsigned symbols terminated by a unique zero sentinel.
"""

import numpy as np

from quayside.llm.batches import find_run_starts

_MIN_WAVE, _MAX_WAVE = 1 << 10, 1 << 16

# With fewer suffixes than this per symbol, vectorized batches are too small to amortize NumPy call overhead.
_SUFFIXES_PER_SYMBOL = 50


def classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next suffix). The last suffix is always S-type."""
    run_starts = find_run_starts(text)
    is_s_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(text)))


def _scan_sequential(order: np.ndarray, free: np.ndarray, before: np.ndarray) -> None:
    slots = memoryview(order)
    bucket_heads = memoryview(free)
    prev_symbols = memoryview(before)
    for start in slots:
        if symbol := prev_symbols[start]:
            slot = bucket_heads[symbol]
            slots[slot], bucket_heads[symbol] = start - 1, slot + 1


def _scan_vectorized(order: np.ndarray, free: np.ndarray, before: np.ndarray) -> None:
    """Run the induction scan in batches up to the first empty slot, which is safe as filled slots never change."""
    offset, batch_size = 0, _MIN_WAVE
    while offset < len(order):
        batch = order[offset : offset + batch_size]
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        offset = offset + len(batch)
        batch_size = min(2 * len(batch) + _MIN_WAVE, _MAX_WAVE)

        symbols = before[batch]
        sort_indices = symbols.argsort(kind="stable")[
            len(batch) - np.count_nonzero(symbols) :
        ]
        symbols = symbols[sort_indices]
        run_starts = find_run_starts(symbols)
        run_lengths = np.diff(run_starts, append=len(symbols))
        order[
            (free[symbols[run_starts]] - run_starts).repeat(run_lengths)
            + np.arange(len(symbols))
        ] = (batch[sort_indices] - 1)
        free[symbols[run_starts]] += run_lengths


def _induce(text: np.ndarray, mask: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Merge the suffixes selected by ``mask`` into the sorted ``seeds``, ahead of the seeds in the same bucket.

    A left-to-right scan puts each suffix's predecessor, if selected, into the next free slot of its symbol's bucket.
    Symbols are 1-based during the scan, and 0 marks a predecessor that is not selected.
    """
    alphabet_size = int(text.max()) + 1
    induced_counts = np.bincount(text[mask], minlength=alphabet_size)
    seed_counts = np.bincount(text[seeds], minlength=alphabet_size)
    order = np.full(induced_counts.sum() + len(seeds), -1)
    order[np.cumsum(induced_counts).repeat(seed_counts) + np.arange(len(seeds))] = seeds
    bucket_heads = np.append(
        0, np.cumsum(induced_counts + seed_counts) - induced_counts - seed_counts
    )
    prev_symbols = np.roll(
        (text.astype(np.min_scalar_type(alphabet_size)) + 1) * mask, 1
    )
    scan = (
        _scan_vectorized
        if len(text) >= _SUFFIXES_PER_SYMBOL * alphabet_size
        else _scan_sequential
    )
    scan(order, bucket_heads, prev_symbols)
    return order


def _induce_all(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the leftmost S-type (LMS) suffixes, then S-type from L-type in a reverse pass."""
    partial_order = _induce(text, ~is_s_type, lms_positions)
    mask = np.append(is_s_type[:-1], False)
    return _induce(text.max() - text, mask, partial_order[~mask[partial_order]][::-1])[
        ::-1
    ]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of distinct suffixes, capped at ``limits``."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limits)
    # Compare eight bytes at a time through an overlapping strided view.
    symbols_per_word = 8 // text.itemsize
    padded = np.pad(text, (0, symbols_per_word)).astype(
        text.dtype.newbyteorder("<"), copy=False
    )
    words = np.ndarray(len(text), "<u8", padded, strides=text.itemsize)
    offset = 0
    while len(active_pairs):
        diff_bits = (
            words[offset:][left[active_pairs]] ^ words[offset:][right[active_pairs]]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & diff_bits - 1) // (
            8 * text.itemsize
        )
        offset += symbols_per_word
        active_pairs = active_pairs[(diff_bits == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lengths, limits)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.min_scalar_type(text.max()))
    is_s_type = classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # One round of induced sorting orders the LMS substrings, which run from each LMS position to the next.
    initial_order = _induce_all(
        text, is_s_type, lms_positions[text[lms_positions].argsort(kind="stable")]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    lms_indices = (np.cumsum(is_lms) - 1)[sorted_lms]
    lengths = np.diff(lms_positions, append=len(text) - 1)[lms_indices] + 1
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    differs_from_prev = (
        _common_prefix_lengths(text, sorted_lms[:-1], sorted_lms[1:], limits)
        < lengths[1:]
    )

    if not differs_from_prev.all():
        reduced_text = np.zeros(len(lms_positions), np.int64)
        reduced_text[lms_indices[1:]] = np.cumsum(differs_from_prev)
        sorted_lms = lms_positions[build_suffix_array(reduced_text)]
    return _induce_all(text, is_s_type, sorted_lms)


def build_plcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array ``order``.

    A value is reducible if the suffix and its predecessor both continue the pair one position earlier, in which
    case it is that pair's LCP minus one. Only irreducible values are computed by comparison.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text[predecessors[:-1]]
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))
    ends = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible], len(text) - 1 - irreducible
    )
    return np.repeat(ends, np.diff(irreducible, append=len(text))) - np.arange(
        len(text)
    )
