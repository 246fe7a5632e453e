"""Joins that handle key skew on the large side."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from quayside.operators.histograms import find_frequent_values


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join in a way that always lets adaptive query execution (AQE) split hot keys across tasks.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise AQE splits skewed partitions, but
    only when both sides come directly from a shuffle. A side just aggregated by the join key is not reshuffled,
    so the hot key would stay in one task. Adding a hash of the key to the join condition forces a shuffle on
    both sides. The hash is seeded per lookup, so this also holds for chained joins.
    """
    lookup_keys = [f"_lookup_{name}" for name in on]
    seed = lit(zlib.crc32(",".join(lookup_df.columns).encode()))
    conditions = [xxhash64(seed, *on) == xxhash64(seed, *lookup_keys)]
    for left_key, right_key in zip(map(col, on), map(col, lookup_keys), strict=True):
        conditions.append(
            left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        )
    if condition is not None:
        conditions.append(condition)
    renamed_lookup = lookup_df.withColumnsRenamed(
        dict(zip(on, lookup_keys, strict=True))
    )
    return df.join(renamed_lookup, conditions, how).drop(*lookup_keys)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return up to 50 non-null values of ``key``, including all that occur in more than 3% of rows."""
    return find_frequent_values(df, [key], 50)[key]


def with_salt(
    df: DataFrame, lookup_df: DataFrame, is_hot: Column, row_id: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join key to both sides, distributing hot-key rows across all cores by a hash of ``row_id``.

    ``is_hot`` is a predicate on the join keys, and only matching lookup rows are replicated. AQE only splits a
    partition once it is several times too large; salting balances a known hot key at any data size.
    """
    max_salt = when(
        is_hot, 4 * df.sparkSession.sparkContext.defaultParallelism - 1
    ).otherwise(0)
    salted_df = df.withColumn("_salt", pmod(F.hash(*row_id), max_salt + 1))
    return salted_df, lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def _is_hot(key: str, hot: Sequence) -> Column:
    return col(key).isin(*hot) | col(key).isNull()


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hot: Sequence, row_id: Sequence[str]
) -> DataFrame:
    """Left-join on ``key``, salting the ``hot`` and null keys."""
    return lookup_join(
        *with_salt(df, lookup_df, _is_hot(key, hot), row_id), [key, "_salt"]
    ).drop("_salt")


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
    bucket_days: int = 32,
    hot: Sequence = (),
) -> DataFrame:
    """Left-join each row to the interval with the same key where ``start <= at < end``.

    A time bucket is added to the join key, so each row is compared only with intervals that overlap its
    bucket, however long the key's history is. Both interval bounds must be non-null. The join is salted
    for the ``hot`` and null values of the first join key.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(unix_date(col(time_col).cast("date")) / bucket_days)

    bucketed_intervals = intervals.filter(col(start) < col(end)).withColumn(
        "_bucket", explode(sequence(time_bucket(start), time_bucket(end)))
    )
    in_interval = (col(start) <= col(at)) & (col(at) < col(end))
    salted_dfs = with_salt(
        df.withColumn("_bucket", time_bucket(at)),
        bucketed_intervals,
        _is_hot(on[0], hot),
        df.columns,
    )
    return lookup_join(
        *salted_dfs, [*on, "_bucket", "_salt"], condition=in_interval
    ).drop("_bucket", "_salt")
