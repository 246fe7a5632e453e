"""Daily order forecast per market: the median weekly total multiplied by each weekday's share of orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from quayside.analytics.arrivals import count_daily_market_orders
from quayside.analytics.inputs import read_orders_with_id
from quayside.defaults import FORECAST_START
from quayside.functions.measures import sum_or_zero
from quayside.jobs import job
from quayside.storage.scratch import materialize

HORIZON_DAYS = 14
BASELINE_DAYS = 28

# Lookback for the median weekly total, long enough to be robust to a holiday season of several weeks.
LEVEL_WEEKS = 26


def _median_weekly_totals(history: DataFrame, level_weeks: int) -> DataFrame:
    """Return the median of each market's recent weekly totals, zero-filling empty weeks since its first order."""
    weeks_ago = floor((col("days_ago") - 1) / 7)
    lookback = history.groupBy("market").agg(
        least(F.max(weeks_ago), lit(level_weeks - 1)).alias("oldest")
    )
    week_spine = lookback.select(
        "market", explode(sequence(lit(0), "oldest")).alias("weeks_ago")
    )
    totals = history.groupBy("market", weeks_ago.alias("weeks_ago")).agg(
        F.sum("order_count").alias("orders")
    )
    filled = week_spine.join(totals, ["market", "weeks_ago"], "left").fillna(
        {"orders": 0}
    )
    return filled.groupBy("market").agg(median("orders").alias("usual_week"))


def forecast_demand(
    orders: DataFrame,
    start: date,
    horizon_days: int = HORIZON_DAYS,
    level_weeks: int = LEVEL_WEEKS,
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start`` using earlier orders, alongside actuals and a mean baseline."""
    daily_counts = materialize(count_daily_market_orders(orders))
    history = daily_counts.withColumn(
        "days_ago", datediff(lit(start), "order_day")
    ).filter(col("days_ago") > 0)
    recent_count = when(col("days_ago") <= BASELINE_DAYS, col("order_count"))
    weekday_counts = (
        when(weekday("order_day") == day, col("order_count")) for day in range(7)
    )
    markets = history.groupBy("market").agg(
        (sum_or_zero(recent_count) / BASELINE_DAYS).alias("baseline_orders"),
        # Add-one smoothing avoids a zero forecast for weekdays on which a new market has no orders yet.
        array(
            *(
                (sum_or_zero(count) + 1) / (F.sum("order_count") + 7)
                for count in weekday_counts
            )
        ).alias("shares"),
    )
    horizon = explode(sequence(lit(start), lit(start + timedelta(horizon_days - 1))))
    market_days = markets.join(
        _median_weekly_totals(history, level_weeks), "market"
    ).withColumn("order_day", horizon)
    return market_days.join(daily_counts, ["market", "order_day"], "left").select(
        "market",
        col("order_day").alias("forecast_day"),
        coalesce("order_count", lit(0)).alias("actual_orders"),
        "baseline_orders",
        (col("usual_week") * get("shares", weekday("order_day"))).alias(
            "forecast_orders"
        ),
    )


@job
def market_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    start: date = FORECAST_START,
    level_weeks: int = LEVEL_WEEKS,
) -> DataFrame:
    """Forecast each market's daily order count for two weeks, alongside the actual counts."""
    return forecast_demand(
        read_orders_with_id(spark, source_dir), start, level_weeks=level_weeks
    )
