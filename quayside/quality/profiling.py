"""Profile the order feed in bounded memory, regardless of its size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_union_agg,
    inline,
    length,
    lit,
    struct,
    when,
)

from quayside.functions.sketches import distinct_estimate, distinct_sketch
from quayside.functions.text import is_blank
from quayside.jobs import job
from quayside.operators.histograms import find_frequent_values
from quayside.operators.partitioning import group_by_task_batch
from quayside.sources.tables import read_order_lines


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, blank count, maximum length and approximate distinct count in one pass."""

    def build_profile(name: str, is_string: bool) -> Column:
        null_value = lit(None)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            (count_if(is_blank(name)) if is_string else null_value)
            .cast("long")
            .alias("blank_count"),
            (F.max(length(name)) if is_string else null_value)
            .cast("long")
            .alias("max_length"),
            distinct_sketch(name).alias("sketch"),
        )

    profiles = array(
        *(build_profile(name, dtype == "string") for name, dtype in df.dtypes)
    )
    partial_profiles_df = (
        group_by_task_batch(df)
        .agg(profiles.alias("profiles"))
        .select(inline("profiles"))
    )
    default_profiles_df = (
        df.limit(0).agg(profiles.alias("profiles")).select(inline("profiles"))
    )
    return (
        partial_profiles_df.union(default_profiles_df)
        .groupBy("column_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "blank_count")
            ),
            F.max("max_length").alias("max_length"),
            distinct_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find the values of string columns that occur in at least ``min_percent`` % of all rows.

    The first pass finds candidates using a few thousand counters per column, with no false negatives. The second
    counts only those candidates, so the long tail of rare values is never shuffled.
    """
    candidates = find_frequent_values(df, columns, 200 // min_percent + 2)
    total_rows = df.count()
    candidate_cols = [
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in candidates.items()
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(
            count("*").alias("estimated_lines"),
            lit(total_rows).cast("long").alias("total_lines"),
        )
        .filter(col("estimated_lines") * 100 >= total_rows * min_percent)
    )


@job
def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the order lines."""
    return profile_columns(read_order_lines(spark, source_dir))


@job
def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the customers, products and cities that account for at least one percent of all order lines."""
    return find_heavy_hitters(
        read_order_lines(spark, source_dir),
        ["order_customer_id", "product_card_id", "order_city"],
    )
