"""Return rates, return reasons and refund exceptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    to_date,
    when,
)

from quayside.analytics.inputs import (
    read_all_orders,
    read_deduplicated_returns,
    read_orders_with_id,
)
from quayside.analytics.orders import compute_order_totals
from quayside.functions.dates import days_apart, week_start
from quayside.functions.measures import round_to_cents, safe_ratio, sum_or_zero
from quayside.functions.text import lower_label
from quayside.jobs import job
from quayside.operators.joins import lookup_join
from quayside.operators.running import running_total
from quayside.sources.tables import read_order_lines
from quayside.storage.scratch import materialize


def compute_weekly_return_rates(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each week's ratio of returns to orders, and the share of its orders that were ever returned."""
    returned_order_ids = (
        returns.select("order_id").distinct().withColumn("was_returned", lit(True))
    )
    weekly_orders = (
        orders.join(returned_order_ids, "order_id", "left")
        .groupBy(week_start("order_day").alias("week_start"))
        .agg(
            count("*").alias("order_count"),
            count("was_returned").alias("returned_orders"),
        )
    )
    weekly_returns = returns.groupBy(week_start("return_date").alias("week_start")).agg(
        count("*").alias("return_count"),
        F.sum("refund_amount").cast("double").alias("refund_total"),
    )
    weekly_totals = (
        weekly_orders.join(weekly_returns, "week_start", "full")
        .dropna(subset="week_start")
        .fillna(0)
    )
    return weekly_totals.select(
        "week_start",
        "order_count",
        "return_count",
        "refund_total",
        safe_ratio("return_count", "order_count").alias("return_rate"),
        "returned_orders",
        safe_ratio("returned_orders", "order_count").alias("returned_share"),
    )


def summarize_return_reasons(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate returns with a matching order by product category and reason."""
    reason_totals = materialize(
        lookup_join(returns, orders, ["order_id"], "inner")
        .groupBy("category_name", lower_label("return_reason").alias("reason"))
        .agg(
            count("*").alias("return_count"),
            count_if(col("late_delivery_risk") == 1).alias("after_late_delivery"),
            sum_or_zero("refund_amount").cast("double").alias("refund_total"),
            avg(days_apart("return_date", "order_day")).alias("avg_days_after_order"),
        )
    )
    # Reasons are free text, so a category may have too many distinct values for a single window partition.
    category_totals = reason_totals.groupBy("category_name").agg(
        F.sum("return_count").alias("category_returns")
    )
    return lookup_join(
        reason_totals, category_totals, ["category_name"], "inner", match_nulls=True
    ).select(
        "category_name",
        "reason",
        "return_count",
        "after_late_delivery",
        "refund_total",
        (col("return_count") / col("category_returns")).alias("reason_share"),
        "avg_days_after_order",
    )


def find_suspect_refunds(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Find returns that have no matching order, predate it, or have cumulative refunds above the order total."""
    orders = compute_order_totals(lines).select(
        "order_id",
        "order_day",
        round_to_cents(coalesce("total_sales", lit(0))).alias("order_total"),
    )
    sort_order = [asc_nulls_last("return_date"), asc("return_id")]
    running_refunds = running_total(
        returns, ["order_id"], sort_order, col("refund_amount"), "accrued"
    )
    refunded_to_date = when(
        col("order_total").isNotNull(), col("accrued").cast("double")
    )
    exception_reason = (
        when(col("order_total").isNull(), "no_order")
        .when(to_date("return_date") < col("order_day"), "before_order")
        .when(refunded_to_date > col("order_total"), "over_refund")
    )
    classified_returns = lookup_join(running_refunds, orders, ["order_id"]).select(
        "return_id",
        "order_id",
        exception_reason.alias("problem"),
        col("refund_amount").cast("double"),
        refunded_to_date.alias("refunded_so_far"),
        "order_total",
    )
    return classified_returns.dropna(subset="problem")


@job
def weekly_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly return rates, both by return week and by order week."""
    return compute_weekly_return_rates(
        read_all_orders(spark, source_dir), read_deduplicated_returns(spark, source_dir)
    )


@job
def return_reasons_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report return reasons and average days from order to return, by product category."""
    return summarize_return_reasons(
        read_orders_with_id(spark, source_dir),
        read_deduplicated_returns(spark, source_dir),
    )


@job
def refund_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List returns that need finance review: no matching order, dated before the order, or over-refunded."""
    return find_suspect_refunds(
        read_order_lines(spark, source_dir),
        read_deduplicated_returns(spark, source_dir),
    )
