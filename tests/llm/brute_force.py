"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import cycle

import xxhash

from tests.llm.made_up import Doc


def words(text: str | None) -> list[str]:
    """Tokenize the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_in_corpus_order(docs: Iterable[Doc]) -> list[tuple[int | None, str | None]]:
    """Return the distinct ``(doc_id, text)`` pairs sorted by ID (nulls last), then by signed text hash."""

    def sort_key(document: tuple[int | None, str | None]) -> tuple:
        doc_id, text = document
        digest = (
            42
            if text is None
            else int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        )
        return doc_id is None, doc_id, digest

    return sorted({(doc.doc_id, doc.text) for doc in docs}, key=sort_key)


def repeated_lines(
    docs: Iterable[Doc], threshold: Fraction = Fraction(4, 5)
) -> dict[tuple, list[int]]:
    """Return, per document, the indices of lines with Jaccard similarity >= ``threshold`` to any earlier line."""
    numerator, denominator = threshold.as_integer_ratio()
    seen: set[frozenset[str]] = set()
    removed: dict[tuple, list[int]] = {}
    for doc_id, text in sort_in_corpus_order(docs):
        removed[doc_id, text] = []
        for line_no, line in enumerate((text or "").split("\n")):
            if tokens := frozenset(words(line)):
                if any(
                    len(tokens & other) * denominator >= numerator * len(tokens | other)
                    for other in seen
                ):
                    removed[doc_id, text].append(line_no)
                seen.add(tokens)
    return removed


def find_duplicate_spans(
    docs: Iterable[Doc], window: int
) -> dict[tuple, tuple[list[tuple[int, int]], bytes]]:
    """Return, per document, the byte spans covered by previously seen windows and the remaining bytes."""
    seen: set[bytes] = set()
    results = {}
    for doc_id, text in sort_in_corpus_order(docs):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, text] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining
    return results


def fingerprint(text: str | None, width: int = 3) -> int:
    """Compute the 64-bit SimHash of a text, one bit at a time."""
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int = 3
) -> list[set[int]]:
    """Return the connected components formed by linking fingerprints within Hamming distance ``max_distance``."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if (node ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.append(set(component))
    return components


def compute_source_targets(
    docs: Iterable[Doc], weights: Sequence[int] = (5, 2, 1)
) -> dict[str | None, Fraction]:
    """Allocate 150% of the total word count by weight, redistributing until no source exceeds twice its size."""
    word_counts: Counter = Counter()
    for doc in docs:
        word_counts[doc.source] += len(words(doc.text))
    uncapped_weights = dict(
        zip(sorted(word_counts, key=lambda name: (name is None, name)), cycle(weights))
    )
    targets: dict[str | None, Fraction] = {}
    while True:
        rate = (Fraction(3, 2) * word_counts.total() - sum(targets.values())) / max(
            sum(uncapped_weights.values()), 1
        )
        capped_sources = [
            name
            for name, weight in uncapped_weights.items()
            if weight * rate > 2 * word_counts[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * rate for name, weight in uncapped_weights.items()
            }
        for name in capped_sources:
            targets[name] = Fraction(2 * word_counts[name])
            del uncapped_weights[name]
