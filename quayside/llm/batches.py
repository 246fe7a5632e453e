"""Helpers for splitting a task's Arrow batches into chunks that NumPy can process in bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of consecutive texts as ``(data, bounds)``, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

    Texts are never split, so a block exceeds ``block_bytes`` only if it holds a single oversized text. Nulls are
    treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1,
        )
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]
        start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_rows`` rows, keeping each key in one table."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            buffer.append(batch.slice(start, target_rows))
            if sum(map(len, buffer)) >= target_rows:
                table = pa.Table.from_batches(buffer)
                keys = table[key].to_numpy()
                if last_key_start := np.searchsorted(keys, keys[-1]):
                    yield table.slice(0, last_key_start)
                    buffer = table.slice(last_key_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def valid_window_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the block offsets where a window of ``width`` bytes fits within a single text."""
    lengths = np.diff(bounds)
    n_windows = np.maximum(lengths - width + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
