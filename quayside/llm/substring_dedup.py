"""Exact substring deduplication across the whole corpus, using suffix arrays.

A byte is removed if it lies in a byte window that also starts earlier in corpus order. Windows never cross
document boundaries and are matched against the original input.

A single suffix array over a large corpus does not fit in memory, and arbitrary sharding misses cross-shard
duplicates. Windows are therefore partitioned by a content-defined anchor, so identical windows share a shard.

1. Split texts into segments. Drop segments whose anchor occurs only once, as they cannot contain duplicates.
2. Join the remaining segments to their bytes and deduplicate them, keeping the earliest copy.
3. Split hot anchors (those with too many distinct segments) using longer anchors, up to the window size.
4. Use each shard's suffix array and LCP values to find the first occurrence of every distinct window. A segment
   that is the only one for its anchor after step 2 needs no comparison with other segments.
5. Mark every candidate window from step 2 that is not a first occurrence as a duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from quayside.llm.anchors import split_into_segments
from quayside.llm.batches import valid_window_mask, iter_text_blocks, rebatch_by_key
from quayside.llm.documents import (
    KEY,
    document_key_columns,
    read_documents,
    store,
    stored,
    unpack,
    pack_row,
)
from quayside.llm.expressions import let, integer_divide, text_or_empty
from quayside.llm.suffix_array import build_plcp_array, build_suffix_array
from quayside.operators.dedup import keep_first

WINDOW_BYTES = 100
SHARD_SEGMENTS = 6000

_POSITION = (*KEY, "start")
_RANGE_COLUMNS = "doc_rank long, text_hash long, start long, windows long"


def _segment_pieces(
    pieces: DataFrame, window: int, anchor_bytes: int, with_content: bool
) -> DataFrame:
    """Split each row's ``content`` into segments. ``start`` is the content's byte offset in its document."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = batch.select(_POSITION)
            for data, bounds in iter_text_blocks(batch["content"]):
                segments = split_into_segments(data, bounds, window, anchor_bytes)
                columns = {
                    name: positions[name].to_numpy()[segments.texts]
                    for name in _POSITION
                }
                columns["start"] += segments.starts
                columns |= {
                    "windows": segments.windows,
                    "anchor": segments.anchors,
                    "echoes": segments.echoes,
                }
                if with_content:
                    ranges = zip(
                        bounds[segments.texts] + segments.starts,
                        segments.windows + window - 1,
                        strict=True,
                    )
                    columns["content"] = pa.array(
                        [data[pos : pos + size].tobytes() for pos, size in ranges],
                        pa.binary(),
                    )
                yield pa.record_batch(columns)
                positions = positions.slice(len(bounds) - 1)

    return pieces.mapInArrow(
        segment_batches,
        f"{_RANGE_COLUMNS}, anchor long, echoes boolean"
        + ", content binary" * with_content,
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once in the corpus."""
    is_repeated = (count("*") > 1) | bool_or("echoes")
    segment_list = sort_array(
        collect_set(struct("start", "windows", "anchor", "echoes"))
    ).alias("segments")
    with stored(
        _segment_pieces(
            texts.withColumn("start", lit(0).cast("long")), window, anchor_bytes, False
        )
    ) as segments:
        repeated_anchors = store(
            segments.groupBy("anchor")
            .agg(is_repeated.alias("recurs"))
            .filter("recurs")
            .select("anchor")
        )
        return store(
            segments.join(repeated_anchors, "anchor", "left_semi")
            .repartition(*KEY)
            .groupBy(*KEY)
            .agg(segment_list)
        )


def _with_content(texts: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Return one row per candidate segment, with its bytes in ``content``."""

    def slice_segments(content: Column) -> Column:
        def slice_segment(segment: Column) -> Column:
            start = (segment["start"] + 1).cast("int")
            length = (segment["windows"] + window - 1).cast("int")
            return struct(
                segment.alias("segment"),
                substring(content, start, length).alias("content"),
            )

        return transform("segments", slice_segment)

    exploded = texts.join(candidates, list(KEY)).select(
        *KEY, inline(let(col("content"), slice_segments))
    )
    return exploded.select(*KEY, "segment.*", "content")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return store(keep_first(segments, ["anchor", "content"], _POSITION))


def _split_hot_anchors(
    segments: DataFrame, window: int, anchor_sizes: list[int], limit: int
) -> DataFrame:
    """Reduce skew by re-segmenting anchors with more than ``limit`` segments, using each larger anchor size in turn.

    Identical windows stay together because they also share the longer anchor. An anchor as long as the window has
    only one distinct window.
    """
    if not anchor_sizes:
        return segments
    hot_anchors = store(
        segments.groupBy("anchor").count().filter(col("count") > limit).select("anchor")
    )
    if hot_anchors.isEmpty():
        return segments
    resegmented = _deduplicate_segments(
        _segment_pieces(
            segments.join(hot_anchors, "anchor", "left_semi"),
            window,
            anchor_sizes[0],
            True,
        )
    )
    unskewed = segments.join(hot_anchors, "anchor", "left_anti")
    return unskewed.unionByName(
        _split_hot_anchors(resegmented, window, anchor_sizes[1:], limit)
    )


def find_first_occurrences(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and window count of each run of first-occurrence windows in a block."""
    num_texts = len(bounds) - 1
    symbols = np.insert(
        data.astype(np.min_scalar_type(num_texts + 255)) + num_texts,
        bounds[1:],
        np.arange(num_texts)[::-1],
    )
    bounds = bounds + np.arange(num_texts + 1)
    order = build_suffix_array(symbols)
    group_starts = np.flatnonzero(build_plcp_array(symbols, order)[order] < window)
    is_first = np.zeros(len(symbols), bool)
    is_first[np.minimum.reduceat(order, group_starts)] = True
    edges = np.flatnonzero(
        np.diff(is_first & valid_window_mask(bounds, window + 1), prepend=False)
    )
    starts, ends = edges[::2], edges[1::2]
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    return text_indices, starts - bounds[text_indices], ends - starts


def _find_first_windows(
    segments: DataFrame, window: int, shard_segments: int
) -> DataFrame:
    """Return the ranges of windows that are first occurrences in the corpus."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "anchor", shard_segments):
            anchors = shard["anchor"].to_numpy()
            peer_counts = (
                np.searchsorted(anchors, anchors, "right")
                - np.searchsorted(anchors, anchors)
                - 1
            )
            may_repeat = (peer_counts > 0) | shard["echoes"].to_numpy()
            yield from shard.select([*_POSITION, "windows"]).filter(
                ~may_repeat
            ).to_batches()
            if may_repeat.any():
                shard = shard.filter(may_repeat).sort_by(
                    [(name, "ascending") for name in _POSITION]
                )
                [block] = iter_text_blocks(
                    shard["content"].combine_chunks(), shard.nbytes
                )
                text_indices, starts, window_counts = find_first_occurrences(
                    *block, window
                )
                columns = {
                    name: shard[name].to_numpy()[text_indices] for name in _POSITION
                }
                yield pa.record_batch(
                    columns
                    | {"start": columns["start"] + starts, "windows": window_counts}
                )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_shards, _RANGE_COLUMNS)
    )


def _covered_spans(edges: Column, window: int) -> Column:
    """Merge runs of windows into maximal byte spans. ``edges`` holds alternating run start and end offsets."""

    def is_span_boundary(edge: Column, index: Column) -> Column:
        gap = when(index % 2 == 0, edge - get(edges, index - 1)).otherwise(
            get(edges, index + 1) - edge
        )
        return coalesce(gap >= window, lit(True))

    def to_spans(boundaries: Column) -> Column:
        def build_span(index: Column) -> Column:
            return struct(
                boundaries[2 * index].alias("start"),
                (boundaries[2 * index + 1] + window - 1).alias("end"),
            )

        return transform(
            sequence(lit(0), integer_divide(F.size(boundaries), 2) - 1), build_span
        )

    return let(F.filter(edges, is_span_boundary), to_spans)


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_segments: int = SHARD_SEGMENTS
) -> DataFrame:
    """Return the key and ``spans`` (maximal byte ranges to remove) of each document with duplicate content.

    ``shard_segments`` sets the size of each suffix array and does not affect the result.
    """
    if window < 1:
        raise ValueError("The window must be at least one byte")
    min_anchor_size, *larger_anchor_sizes = sorted(
        {-(-window // 3), -(-4 * window // 5), window}
    )
    texts = docs.select(
        *document_key_columns(), text_or_empty().cast("binary").alias("content")
    )
    candidates = _find_candidate_segments(texts, window, min_anchor_size)
    # Materialize between the text and segment shuffles so their files never occupy disk at the same time.
    with stored(_with_content(texts, candidates, window)) as all_segments:
        segments = _deduplicate_segments(all_segments)
    segments = _split_hot_anchors(
        segments, window, larger_anchor_sizes, limit=shard_segments // 4
    )
    first_occurrences = _find_first_windows(segments, window, shard_segments)

    # Sweep line: candidates count +1 and first occurrences -1, so the sum changes only at duplicate run boundaries.
    ranges = (
        candidates.select(*KEY, inline("segments"))
        .drop("anchor", "echoes")
        .withColumn("sign", lit(1))
    )
    ranges = ranges.unionByName(first_occurrences.withColumn("sign", lit(-1)))
    deltas = ranges.selectExpr(
        *KEY, "stack(2, start, sign, start + windows, -sign) AS (edge, step)"
    )
    edges = (
        deltas.groupBy(*KEY, "edge")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    spans = let(
        sort_array(collect_list("edge")),
        lambda sorted_edges: _covered_spans(sorted_edges, window),
    )
    return store(edges.groupBy(*KEY).agg(spans.alias("spans")))


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Slices are joined as strings, which Spark does not validate as UTF-8."""
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(F.length(content).cast("long")))

    def slice_content(start: Column, end: Column) -> Column:
        return substring(
            content, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return array_join(zip_with(starts, ends, slice_content), "").cast("binary")


def cut_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_segments: int = SHARD_SEGMENTS
) -> DataFrame:
    """Add the removed ``spans`` (end-exclusive byte offsets) and the remaining ``kept_bytes`` and ``kept_text``.

    If a span splits a character, its remaining bytes become U+FFFD in ``kept_text``. Null text is treated as empty,
    and text shorter than the window is unchanged. Duplicate rows count as one document and get the same result.
    """
    df = docs.select(pack_row(), *document_key_columns())
    df = df.join(find_duplicate_spans(docs, window, shard_segments), list(KEY), "left")
    spans = coalesce("spans", array().cast(df.schema["spans"].dataType))
    kept_bytes = let(
        coalesce("row.text", lit("")).cast("binary"),
        lambda content: _remove_spans(content, spans),
    )
    df = df.select("row", spans.alias("spans"), kept_bytes.alias("kept"))
    kept_text = make_valid_utf8(col("kept").cast("string"))
    return unpack(df, spans=col("spans"), kept_bytes=col("kept"), kept_text=kept_text)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the bytes removed from each document using 100-byte windows, and the SHA-256 of the remaining bytes."""
    deduplicated = cut_repeated_spans(
        read_documents(spark, source_dir).select("doc_id", "text")
    )
    num_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
