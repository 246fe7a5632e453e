"""Complaint resolution metrics and complaint-to-order attribution."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    lead,
    least,
    lit,
    when,
)

from quayside.analytics.inputs import read_deduplicated_complaints, read_orders_with_id
from quayside.defaults import RUN_AT
from quayside.functions.dates import days_apart, month_start
from quayside.functions.text import lower_label
from quayside.jobs import job
from quayside.operators.dedup import keep_last
from quayside.operators.joins import find_hot_keys, interval_join

ATTRIBUTION_DAYS = 30


def summarize_monthly_resolution(complaints: DataFrame, as_of_date: date) -> DataFrame:
    """Compute complaint counts, resolution rate and average age of open complaints per month and type."""
    open_age = when(~col("resolved"), days_apart(lit(as_of_date), "complaint_day"))
    return complaints.groupBy(
        month_start("complaint_day").alias("month_start"),
        lower_label("complaint_type").alias("complaint_type"),
    ).agg(
        count("*").alias("complaint_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_if("resolved").alias("resolved_count"),
        (count_if("resolved") / count("*")).alias("resolved_share"),
        avg(open_age).alias("avg_open_age_days"),
    )


def attribute_to_orders(
    complaints: DataFrame, orders: DataFrame, lookback_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Join each complaint to the customer's latest order, if any, on that day or up to ``lookback_days`` earlier.

    An order's attribution interval ends no later than the customer's next order, so each complaint matches
    at most one order, even for high-volume resellers.
    """
    dedup_keys = ["customer_id", "order_day"]
    last_orders = keep_last(
        orders.dropna(subset=dedup_keys), dedup_keys, ["order_date", "line_no"]
    )
    next_order_day = lead("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    end_day = least(next_order_day, date_add("order_day", lookback_days + 1))
    ranges = last_orders.select(
        "customer_id",
        "order_id",
        "order_day",
        "shipping_delay_days",
        end_day.alias("until"),
    )
    hot_keys = find_hot_keys(complaints, "customer_id")
    return interval_join(
        complaints,
        ranges,
        ["customer_id"],
        "complaint_day",
        "order_day",
        "until",
        hot=hot_keys,
    ).select(
        "complaint_id",
        "customer_id",
        "complaint_day",
        "order_id",
        days_apart("complaint_day", "order_day").alias("days_since_order"),
        "shipping_delay_days",
    )


@job
def complaint_resolution_monthly(
    spark: SparkSession, source_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report complaint volume, resolution rate and the age of open complaints, by month and type."""
    return summarize_monthly_resolution(
        read_deduplicated_complaints(spark, source_dir), run_at.date()
    )


@job
def complaint_order_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute complaints to the customer's most recent order to identify those that follow a shipping delay."""
    return attribute_to_orders(
        read_deduplicated_complaints(spark, source_dir),
        read_orders_with_id(spark, source_dir),
    )
