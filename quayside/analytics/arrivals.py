"""Late-arriving order data and order volume anomaly reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    get,
    greatest,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    weekday,
    when,
)

from quayside.analytics.inputs import read_all_orders, read_orders_with_id
from quayside.functions.dates import days_apart, month_start
from quayside.functions.measures import sum_or_zero
from quayside.jobs import job
from quayside.operators.histograms import reaches_percentile

# An order's file normally lands the day after the order.
USUAL_LAG_DAYS = 1

HISTORY_WEEKS = 8

# A count's standard deviation is roughly its square root. Flag days more than this many deviations from expected.
ANOMALY_THRESHOLD_DEVIATIONS = 4


def compute_arrival_lags(orders: DataFrame) -> DataFrame:
    """Compute late-arrival metrics per order month, including the p99 and maximum arrival lag."""
    month = month_start("order_day").alias("month_start")
    lag = days_apart("file_date", "order_day").alias("lag")
    histogram = (
        orders.groupBy(month, lag)
        .agg(count("*").alias("orders"), F.sum("sales").alias("sales"))
        .dropna(subset="month_start")
        .withColumn(
            "reaches_p99", reaches_percentile(["month_start"], "lag", "orders", 99)
        )
    )
    is_late = col("lag") > USUAL_LAG_DAYS
    late_orders = sum_or_zero(when(is_late, col("orders")))
    return histogram.groupBy("month_start").agg(
        F.sum("orders").alias("order_count"),
        late_orders.alias("late_orders"),
        (late_orders / F.sum("orders")).alias("late_share"),
        F.sum(when(is_late, col("sales"))).alias("late_sales"),
        F.min(when(col("reaches_p99"), col("lag"))).alias("p99_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def count_daily_market_orders(orders: DataFrame) -> DataFrame:
    """Return ``(market, order_day, order_count)`` for each market and day with at least one order."""
    return (
        orders.groupBy("market", "order_day")
        .agg(count("*").alias("order_count"))
        .dropna()
    )


def detect_volume_anomalies(orders: DataFrame) -> DataFrame:
    """Compare each market's daily order count with the same-weekday median over the previous eight weeks."""
    next_order_day = lead("order_day").over(
        Window.partitionBy("market").orderBy("order_day")
    )
    gap_filled_counts = (
        count_daily_market_orders(orders)
        .withColumn("through", coalesce(date_sub(next_order_day, 1), "order_day"))
        .withColumn("day", explode(sequence("order_day", "through")))
        .select(
            "market",
            "day",
            when(col("day") == col("order_day"), col("order_count")).otherwise(0),
        )
        .toDF("market", "order_day", "order_count")
    )
    weekday_window = Window.partitionBy("market", weekday("order_day")).orderBy(
        "order_day"
    )
    prior_counts = sort_array(
        collect_list("order_count").over(weekday_window.rowsBetween(-HISTORY_WEEKS, -1))
    )
    median = (
        get("past", (HISTORY_WEEKS - 1) // 2) + get("past", HISTORY_WEEKS // 2)
    ) / 2
    residual = col("order_count") - col("expected")
    anomaly_label = (
        when(
            residual * residual
            <= ANOMALY_THRESHOLD_DEVIATIONS**2 * greatest("expected", lit(1)),
            "normal",
        )
        .when(residual > 0, "spike")
        .otherwise("drop")
    )
    return (
        gap_filled_counts.withColumn("past", prior_counts)
        .filter(size("past") == HISTORY_WEEKS)
        .select(*gap_filled_counts.columns, median.alias("expected"))
        .withColumn("verdict", anomaly_label)
    )


@job
def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the arrival lag of order data, which determines how long daily reports stay incomplete."""
    return compute_arrival_lags(read_orders_with_id(spark, source_dir))


@job
def daily_order_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag anomalous daily order volumes per market, such as a missing feed or a demand spike."""
    return detect_volume_anomalies(read_all_orders(spark, source_dir))
