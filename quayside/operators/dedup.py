"""Deduplication and top-k selection per key.

Spark plans a filter on ``row_number`` as a window group limit that runs both before and after the
shuffle. Each task therefore shuffles at most ``k`` rows per key, which avoids sending all rows of a
hot key to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys form one group."""
    return top_k(df, keys, order_by, 1, "_position").drop("_position")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Null keys form one group."""
    return keep_first(df, keys, [desc(name) for name in order_by])
