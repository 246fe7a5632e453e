"""K-d tree sharding: shards of nearly equal byte size, each covering a compact range of metadata values.

The tree is built level by level, splitting all nodes at once. Each node is split along its widest dimension at the
byte-weighted median, found with a range sort and prefix sums to avoid moving the node into a single task. A node is
identified by its shard range: the ``first`` shard and the shard count, ``leaves``. Only metadata is shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import NumericType

from quayside.llm.documents import read_documents, store, unpack, pack_row
from quayside.llm.expressions import integer_divide, text_or_empty
from quayside.operators.joins import lookup_join
from quayside.operators.running import number_rows, running_total

DIMENSIONS = ("lang", "source", "n_chars")


def _extents(points: DataFrame, axes: Sequence[str]) -> Column:
    """Aggregate the extent of each axis: its range if numeric, otherwise its approximate distinct count minus one."""

    def compute_extent(axis: str) -> Column:
        if isinstance(points.schema[axis].dataType, NumericType):
            return F.max(axis).cast("double") - F.min(axis).cast("double")
        return approx_count_distinct(xxhash64(axis)) - 1.0

    return array(*map(compute_extent, axes))


def _split_nodes(
    points: DataFrame, axes: Sequence[str], corpus_extents: Sequence[float | None]
) -> DataFrame:
    """Assign each point to a child of its node. Axis widths are relative to the corpus; ties go to the first axis."""
    widths = zip_with(
        _extents(points, axes),
        lit(list(corpus_extents)).cast("array<double>"),
        try_divide,
    )
    nodes = points.groupBy("first").agg(
        F.sum("bytes").alias("node_bytes"), widths.alias("widths")
    )
    split_axis = array_position("widths", array_max("widths"))
    with_stats = lookup_join(
        points,
        store(nodes.select("first", "node_bytes", split_axis.alias("widest"))),
        ["first"],
    )

    sort_keys = [when(col("widest") == i, col(axis)) for i, axis in enumerate(axes, 1)]
    cumulative = running_total(
        with_stats, ["first"], [*sort_keys, "point"], col("bytes"), "through"
    )
    first_shard = col("first")
    leaves = col("leaves")
    left_leaves = integer_divide(col("leaves"), 2)
    is_left = (col("through") - col("bytes") / 2) / col(
        "node_bytes"
    ) < left_leaves / leaves
    child_cols = {
        "first": when(is_left, first_shard).otherwise(first_shard + left_leaves),
        "leaves": when(is_left, left_leaves).otherwise(leaves - left_leaves),
    }
    return store(cumulative.withColumns(child_cols).select(points.columns))


def _with_points(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add the grouping key ``point``, shared by identical texts unless their total size exceeds ``max_group_bytes``."""
    groups = df.groupBy("text_hash").agg(
        (F.sum("size") > max_group_bytes).alias("heavy")
    )
    flagged = lookup_join(df, store(groups.filter("heavy")), ["text_hash"])
    row_key = when(col("heavy"), struct("doc_id", "row_id"))
    return flagged.withColumn(
        "point", struct("text_hash", row_key.alias("member"))
    ).drop("heavy")


def assign_shards(
    docs: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[Column | str] = DIMENSIONS,
    max_group_share: float = 0.1,
    columns: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return each document's ``columns`` (default: all), ``size``, ``shard`` and zero-based ``slot`` in the shard.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. A document's size is its UTF-8 byte
    length plus one, with null treated as empty. Identical texts stay in one shard unless together they exceed
    ``max_group_share`` of it, so each split is off its median by at most half of that limit or of one document.
    Null metadata sorts first, ties are broken by text hash, and each duplicate row gets its own slot.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError("Give either shards or target_bytes, as a positive number")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    projected = docs.select(
        pack_row() if columns is None else struct(*columns),
        monotonically_increasing_id(),
        "doc_id",
        xxhash64("text"),
        octet_length(text_or_empty()).cast("long") + 1,
        *dimensions,
    )
    stored = store(
        projected.toDF("row", "row_id", "doc_id", "text_hash", "size", *axes)
    )
    total_bytes, extents = stored.agg(
        coalesce(F.sum("size"), lit(1)), _extents(stored, axes)
    ).first()
    shards = shards or math.ceil(total_bytes / target_bytes)

    metadata = _with_points(stored.drop("row"), max_group_share * total_bytes / shards)
    grouped = metadata.groupBy("point").agg(
        F.sum("size").alias("bytes"), *(F.min(axis).alias(axis) for axis in axes)
    )
    points = store(grouped.withColumns({"first": lit(0), "leaves": lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(points, axes, extents)

    leaves = points.select("point", col("first").cast("int").alias("shard"))
    assigned = store(
        lookup_join(metadata, leaves, ["point"], "inner").select(
            "row_id", "shard", "text_hash", "doc_id"
        )
    )
    numbered = number_rows(
        assigned, ["shard"], ["text_hash", "doc_id", "row_id"], "number"
    )
    joined = stored.select("row", "row_id", "size").join(numbered, "row_id")
    return unpack(joined, size=col("size"), shard=col("shard"), slot=col("number") - 1)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, as one Parquet file per shard in slot order."""
    assigned.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign all documents to eight shards of nearly equal byte size."""
    output_cols = ["doc_id", crc32(text_or_empty()).alias("text_crc32")]
    assigned = assign_shards(
        read_documents(spark, source_dir), shards=8, columns=output_cols
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )
