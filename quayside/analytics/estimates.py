"""Approximate reports that use fixed-size sketches at the cost of a small, bounded error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from quayside.analytics.inputs import read_all_lines, read_all_orders
from quayside.functions.dates import month_start
from quayside.functions.sketches import distinct_estimate, distinct_sketch
from quayside.jobs import job
from quayside.operators.partitioning import group_by_task_batch
from quayside.storage.lake import Lake

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_customer_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customer ids per market and month."""
    valid_lines = lines.dropna(subset=["customer_id", "market"])
    return (
        group_by_task_batch(
            valid_lines, "market", month_start("order_day").alias("month_start")
        )
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("customer_id").alias("customers"),
        )
        .groupBy("market", "month_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_union_agg("customers").alias("customers"),
        )
        .dropna()
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, year and ``all``, per market and overall (null ``market``)."""
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupingSets([["market", "period"], ["period"]], "market", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            distinct_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate sales percentiles per region. Each estimate is the value of an actual order."""
    estimates = percentile_approx(
        "sales", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    region_quantiles = (
        orders.dropna(subset="sales")
        .groupBy("order_region")
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("at"),
        )
    )
    return region_quantiles.select(
        "*", explode("at").alias("percentile", "sales_value")
    ).select(
        "order_region", col("percentile").cast("long"), "order_count", "sales_value"
    )


@job
def approx_active_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store a customer sketch per market and month, and merge them to estimate active customers per period."""
    sketches = build_customer_sketches(read_all_lines(spark, source_dir))
    return active_customers(
        Lake(spark, target_dir).replace("summaries/active_customers", sketches)
    )


@job
def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per region."""
    return estimate_order_value_quantiles(read_all_orders(spark, source_dir))
