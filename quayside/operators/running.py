"""Running aggregates that scale to arbitrarily large groups.

A plain window sorts an entire group in one task. These operators split each group into consecutive blocks,
apply a window within each block, and use a second window over per-block aggregates to include preceding blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from quayside.storage.scratch import materialize


def _with_preceding_block_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Add ``_block`` (the row's key and block number) and ``_earlier`` (the aggregate of preceding blocks)."""
    blocked_df = df.withColumn(
        "_block", struct(struct(*keys).alias("key"), block.alias("number"))
    )
    window = Window.partitionBy("_block.key").orderBy("_block.number")
    preceding_agg_df = (
        blocked_df.groupBy("_block")
        .agg(agg_func(value_col).alias("_own"))
        .select(
            "_block",
            agg_func("_own")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_earlier"),
        )
    )
    return blocked_df.join(
        preceding_agg_df.filter(col("_earlier").isNotNull()), "_block", "left"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per key, including the current row. Nulls count as 0.

    Each block is a range partition. Partition bounds are sampled, so the partitioned data is materialized
    to keep block assignments consistent across both passes and any task retries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": spark_partition_id(), "_value": coalesce(value, lit(0))}
        )
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("_value").over(window) + coalesce("_earlier", lit(0))
    blocked_df = _with_preceding_block_aggregate(
        partitioned_df, keys, col("_range"), F.sum, "_value"
    )
    return blocked_df.select(*df.columns, total.alias(output_col))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each key.

    For wide rows, pass ``block``: an expression that is non-decreasing in sort order and has a bounded number of rows
    per value. Only block sizes are then materialized, and rows are shuffled once with adjacent rows kept together.
    The input is read twice in this case, so it should come from a table.
    """
    if block is None:
        return running_total(df, keys, order_by, lit(1), output_col)
    blocked_df = df.withColumn("_run", struct(*keys, block.alias("_number")))
    block_sizes_df = materialize(
        blocked_df.groupBy(*keys, "_run").agg(count("*").alias("_size"))
    )
    end_offsets_df = running_total(block_sizes_df, keys, ["_run"], col("_size"), "_end")
    start_offsets_df = materialize(
        end_offsets_df.select("_run", (col("_end") - col("_size")).alias("_start"))
    )
    row_number = col("_start") + F.row_number().over(
        Window.partitionBy("_run").orderBy(*order_by)
    )
    return blocked_df.join(start_offsets_df, "_run").select(
        *df.columns, row_number.alias(output_col)
    )


def preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_size: int = 50_000,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over rows with the same key and a lower ``order_col``, if any.

    ``order_col`` must be an integer that is unique within each key, so no block exceeds ``block_size`` rows.
    ``df`` is read twice and should be cached or materialized.
    """
    window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocked_df = _with_preceding_block_aggregate(
        df, keys, floor(col(order_col) / block_size), F.max, value_col
    )
    return blocked_df.select(
        *df.columns,
        greatest(F.max(value_col).over(window), "_earlier").alias(output_col),
    )
