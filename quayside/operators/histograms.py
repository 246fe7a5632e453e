"""Exact percentiles and frequent-value detection for columns with many repeated values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from quayside.operators.partitioning import group_by_task_batch


def reaches_percentile(
    keys: Sequence[str], value_col: str, frequency_col: str, percent: int
) -> Column:
    """Return whether a value's cumulative frequency is at least ``percent`` % of its key's total.

    Expects a histogram with one row per key and value. The smallest matching value is the percentile. Null values
    are not counted. The window runs over the histogram only, not the raw rows, and uses integer arithmetic.
    """
    window = Window.partitionBy(*keys)
    frequency = when(col(value_col).isNotNull(), col(frequency_col))
    return (
        F.sum(frequency).over(window.orderBy(value_col)) * 100
        >= F.sum(frequency).over(window) * percent
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], k: int
) -> dict[str, list]:
    """Return up to ``k`` non-null values per column, including all whose share of rows exceeds ``1.5 / k``."""
    capacity = 8 * k
    sketches = (
        expr(f"approx_top_k_accumulate({name}, {capacity}) AS {name}")
        for name in columns
    )
    merged = (
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {capacity}), {k}).item"
        )
        for name in columns
    )
    # Group by a constant because Spark can't combine an empty set of sketches.
    results = (
        group_by_task_batch(df).agg(*sketches).groupBy(lit(True)).agg(*merged).collect()
    )
    return {
        name: [value for row in results for value in row[index] if value is not None]
        for index, name in enumerate(columns, 1)
    }
