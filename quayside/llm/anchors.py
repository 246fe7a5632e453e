"""Content-defined chunking of texts, so that identical byte windows can be shuffled to the same partition.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings. Identical windows have the
same anchor regardless of position, and adjacent windows usually share one. A *segment* is a run of consecutive
windows with the same anchor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from quayside.llm.batches import valid_window_mask, mix64

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


class Segments(NamedTuple):
    """Parallel arrays holding each segment's text index, start offset in that text, window count and anchor.

    ``echoes`` is true if the anchor substring repeats, meaning the segment itself may contain duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span with each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 29) * 0x9E3779B97F4A7C15 + right


def split_into_segments(
    data: np.ndarray, bounds: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Assign each window in a block's texts to exactly one segment. Segments are under twice the window length."""
    hashes_per_window = window_bytes - anchor_bytes + 1
    hashes = _sliding_reduce(_BYTE_HASHES[data], anchor_bytes, _combine_hashes)
    anchors = _sliding_reduce(hashes, hashes_per_window, np.minimum)
    is_valid = valid_window_mask(bounds, window_bytes)[: len(anchors)]
    continues_run = np.zeros(len(anchors) + 1, bool)
    continues_run[1:-1] = is_valid[1:] & is_valid[:-1] & (anchors[1:] == anchors[:-1])
    continues_run[bounds[bounds < len(continues_run)]] = False
    run_starts = np.flatnonzero(is_valid & ~continues_run[:-1])
    run_ends = np.flatnonzero(is_valid & ~continues_run[1:]) + 1

    # If the anchor is unchanged after its substring slides out of the window, the substring occurs again.
    repeat_positions = np.flatnonzero(
        continues_run[1:] & (hashes[: len(anchors)] == anchors)
    )
    has_repeat = np.searchsorted(repeat_positions, run_ends) > np.searchsorted(
        repeat_positions, run_starts
    )

    segment_counts = -((run_starts - run_ends) // hashes_per_window)
    run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = (
        run_starts[run_ids]
        + (
            np.arange(len(run_ids))
            - (np.cumsum(segment_counts) - segment_counts)[run_ids]
        )
        * hashes_per_window
    )
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    window_counts = np.minimum(run_ends[run_ids] - starts, hashes_per_window)
    return Segments(
        text_ids,
        starts - bounds[text_ids],
        window_counts,
        anchors[starts].view(np.int64),
        has_repeat[run_ids],
    )
