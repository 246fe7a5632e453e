"""Delivery delay and in-transit shipment reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from quayside.analytics.inputs import read_all_orders
from quayside.functions.dates import month_start
from quayside.functions.measures import is_on_time, safe_ratio, sum_or_zero
from quayside.jobs import job
from quayside.operators.histograms import reaches_percentile


def summarize_country_delays(orders: DataFrame) -> DataFrame:
    """Compute delay and on-time metrics per destination country and order month."""
    group_keys = ["order_country", "month_start"]
    delay = col("shipping_delay_days")
    order_count = col("orders")
    histogram = (
        orders.groupBy(
            "order_country", month_start("order_day").alias("month_start"), delay
        )
        .agg(
            count("*").alias("orders"),
            count_if(is_on_time(col("delivery_status"))).alias("on_time"),
        )
        .withColumn(
            "reaches_p90",
            reaches_percentile(group_keys, "shipping_delay_days", "orders", 90),
        )
    )
    measured_count = sum_or_zero(when(delay.isNotNull(), order_count))
    delayed_count = sum_or_zero(when(delay > 0, order_count))
    return histogram.groupBy(*group_keys).agg(
        F.sum(order_count).alias("order_count"),
        measured_count.alias("measured_orders"),
        delayed_count.alias("delayed_orders"),
        safe_ratio(delayed_count, measured_count).alias("delayed_share"),
        safe_ratio(F.sum(delay.cast("double") * order_count), measured_count).alias(
            "avg_delay_days"
        ),
        F.min(when(col("reaches_p90"), delay)).alias("p90_delay_days"),
        F.max(delay).alias("max_delay_days"),
        (F.sum("on_time") / F.sum(order_count)).alias("on_time_share"),
    )


def count_orders_in_transit(orders: DataFrame) -> DataFrame:
    """Per day, region and shipping mode, the orders under way and those of them that are overdue.

    An order is not listed once per day. It gives a change on the day it leaves, falls due and arrives,
    and a running sum over each lane's daily changes yields the counts.
    """
    group_keys = ("order_region", "shipping_mode")
    duration = col("transit_days")
    scheduled_days = col("days_shipping_scheduled")
    # If an order is never overdue, use its arrival date as the due date so the two overdue deltas cancel out.
    due_offset = (
        when(scheduled_days < duration, greatest(scheduled_days, lit(0)))
        .otherwise(duration)
        .cast("int")
    )

    def delta(offset_days: Column, in_transit: int, overdue: int) -> Column:
        day = date_add("order_day", offset_days)
        return struct(
            day.alias("day"),
            lit(in_transit).alias("in_transit"),
            lit(overdue).alias("overdue"),
        )

    events = when(
        duration > 0,
        array(delta(lit(0), 1, 0), delta(due_offset, 0, 1), delta(duration, -1, -1)),
    )
    daily_deltas = (
        orders.withColumn("transit_days", datediff("shipping_date", "order_day"))
        .select(*group_keys, inline(events))
        .groupBy(*group_keys, "day")
        .agg(F.sum("in_transit").alias("in_transit"), F.sum("overdue").alias("overdue"))
    )
    window = Window.partitionBy(*group_keys).orderBy("day")
    running_counts = daily_deltas.withColumns(
        {
            "through": date_sub(lead("day").over(window), 1),
            "in_transit": F.sum("in_transit").over(window),
            "overdue": F.sum("overdue").over(window),
        }
    )
    return running_counts.filter(col("in_transit") > 0).select(
        explode(sequence("day", "through")).alias("transit_day"),
        *group_keys,
        "in_transit",
        "overdue"
    )


@job
def delivery_delay_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report delivery delay and on-time metrics per destination country and month."""
    return summarize_country_delays(read_all_orders(spark, source_dir))


@job
def shipments_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the shipments under way and overdue on each day, per region and shipping mode."""
    return count_orders_in_transit(read_all_orders(spark, source_dir))
