"""Sales by day, region and country.

Windows run over daily, weekly or yearly aggregates, so their size depends on the date range, not order volume.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    grouping,
    lead,
    lit,
    rank,
    sequence,
    struct,
    when,
    year,
)

from quayside.analytics.inputs import read_all_orders
from quayside.defaults import RUN_AT
from quayside.functions.dates import month_start, week_start
from quayside.functions.measures import (
    round_to_cents,
    safe_money_ratio,
    safe_ratio,
    sum_or_zero,
)
from quayside.functions.text import upper_label
from quayside.jobs import job
from quayside.models.silver import convert_currencies, first_records, read_source_rates
from quayside.operators.joins import lookup_join
from quayside.sources.rates import FALLBACK_RATES, explode_rates, read_documents
from quayside.sources.tables import STORES, read_source
from quayside.storage.scratch import materialize

BASELINE_WEEKS = 4
GEO_LEVELS = ("market", "order_region", "order_country")


def _carry_forward(
    totals: DataFrame, date_col: str, periods: int, days_per_period: int
) -> DataFrame:
    """Explode each row into its own period and the next ``periods`` periods, with the offset in ``age``."""
    exploded = totals.withColumn("age", explode(sequence(lit(0), lit(periods))))
    return exploded.withColumn(
        date_col, date_add(date_col, col("age") * days_per_period)
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and sales per day, with rolling 7-day and month-to-date sales in USD."""
    daily_totals = orders.groupBy("order_day").agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        *(
            F.sum(f"order_value_{currency}").alias(f"sales_{currency}")
            for currency in ("usd", "gbp", "eur")
        ),
    )
    same_day_aggs = (
        F.max(when(col("age") == 0, col(name))).alias(name)
        for name in daily_totals.columns[1:]
    )
    has_order_day = col("order_day").isNotNull()
    mtd_window = Window.partitionBy(month_start("order_day")).orderBy("order_day")
    return (
        _carry_forward(daily_totals, "order_day", periods=6, days_per_period=1)
        .groupBy("order_day")
        .agg(
            *same_day_aggs,
            when(has_order_day, F.sum("sales_usd")).alias("sales_usd_7d"),
        )
        .filter(col("order_count") > 0)
        .withColumn(
            "sales_usd_month_to_date",
            when(has_order_day, F.sum("sales_usd").over(mtd_window)),
        )
    )


def rank_region_performance(orders: DataFrame) -> DataFrame:
    """Rank regions by the ratio of weekly sales to their previous four-week average, lowest first."""
    weekly_sales = materialize(
        orders.groupBy(week_start("order_day").alias("week_start"), "order_region")
        .agg(round_to_cents(sum_or_zero("sales")).alias("sales"))
        .dropna(subset=["week_start", "order_region"])
    )

    def sum_sales_if(condition: Column) -> Column:
        return round_to_cents(sum_or_zero(when(condition, col("sales"))))

    rank_window = Window.partitionBy("week_start").orderBy(F.round("performance", 6))
    return (
        _carry_forward(
            weekly_sales, "week_start", periods=BASELINE_WEEKS, days_per_period=7
        )
        .filter(col("week_start") <= weekly_sales.agg(F.max("week_start")).scalar())
        .groupBy("week_start", "order_region")
        .agg(
            sum_sales_if(col("age") == 0).alias("week_sales"),
            (sum_sales_if(col("age") > 0) / BASELINE_WEEKS).alias("baseline"),
        )
        .filter(col("baseline") > 0)
        .withColumn("performance", safe_ratio("week_sales", "baseline"))
        .withColumn("weakest_rank", rank().over(rank_window).cast("long"))
    )


def build_geo_rollup(orders: DataFrame) -> DataFrame:
    """Roll up yearly totals globally (level 0) and by market, region and country, with a year-over-year index."""
    with_year = orders.withColumn("order_year", year("order_day").cast("long")).dropna(
        subset="order_year"
    )
    grouping_sets = [
        ["order_year", *GEO_LEVELS[:depth]] for depth in range(len(GEO_LEVELS) + 1)
    ]
    geo_level = len(GEO_LEVELS) - sum(grouping(name) for name in GEO_LEVELS)
    totals = with_year.groupingSets(grouping_sets, "order_year", *GEO_LEVELS).agg(
        geo_level.cast("long").alias("geo_level"),
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("sales").alias("sales_total"),
        F.sum("profit").alias("profit_total"),
    )
    prior_year_window = (
        Window.partitionBy("geo_level", *GEO_LEVELS)
        .orderBy("order_year")
        .rangeBetween(-1, -1)
    )
    return totals.select(
        "order_year",
        "geo_level",
        *GEO_LEVELS,
        "order_count",
        "customer_count",
        "sales_total",
        "profit_total",
        safe_money_ratio(
            "sales_total", F.max("sales_total").over(prior_year_window)
        ).alias("sales_index"),
    )


def convert_at_historical_rates(
    orders: DataFrame,
    rate_documents: DataFrame,
    currencies: tuple[str, ...] = ("GBP", "EUR"),
) -> DataFrame:
    """Convert each order at the latest exchange rates as of its order date, or at fallback rates if none exist yet.

    Rates are forward-filled to one row per day, which turns the as-of lookup into an equi-join on date.
    """
    max_rate_date = lit(rate_documents.agg(F.max("run_date")).first()[0]).cast("date")
    next_rate_date = lead("run_date").over(
        Window.partitionBy("currency").orderBy("run_date")
    )
    quote = struct("run_date", "rate")
    daily_rates = materialize(
        explode_rates(rate_documents)
        .filter(col("currency").isin(*currencies))
        .withColumn("through", coalesce(date_sub(next_rate_date, 1), max_rate_date))
        .withColumn("rate_day", explode(sequence("run_date", "through")))
        .groupBy("rate_day")
        .agg(
            *(
                F.max(when(col("currency") == currency, quote)).alias(currency)
                for currency in currencies
            )
        )
    )
    conversion_cols = []
    for currency in currencies:
        rate = coalesce(f"{currency}.rate", lit(FALLBACK_RATES[currency]))
        conversion_cols.append(
            col(f"{currency}.run_date").alias(f"{currency.lower()}_rate_date")
        )
        conversion_cols.append(
            (col("sales") * rate).alias(f"order_value_{currency.lower()}")
        )
    rate_day = when(col("order_day") > max_rate_date, max_rate_date).otherwise(
        col("order_day")
    )
    orders_with_rates = lookup_join(
        orders.withColumn("rate_day", rate_day), daily_rates, ["rate_day"]
    )
    return orders_with_rates.select("order_id", "order_day", "sales", *conversion_cols)


def compute_country_coverage(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare store and order counts per country, ignoring case and surrounding whitespace in country names."""
    store_counts = stores.groupBy(upper_label("country").alias("country")).agg(
        count("*").alias("store_count")
    )
    order_totals = orders.groupBy(upper_label("order_country").alias("country")).agg(
        count("*").alias("order_count"), F.sum("sales").alias("sales_total")
    )
    coverage = (
        when(col("store_count") == 0, "no_store")
        .when(col("order_count") == 0, "no_orders")
        .otherwise("covered")
    )
    return (
        store_counts.join(order_totals, "country", "full")
        .filter(col("country") != "")
        .fillna(0)
        .withColumns(
            {
                "sales_per_store": safe_ratio("sales_total", "store_count"),
                "coverage": coverage,
            }
        )
    )


@job
def daily_global_sales(
    spark: SparkSession, source_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report daily sales in USD, GBP and EUR at the run date's exchange rates."""
    return daily_sales(
        convert_currencies(
            read_all_orders(spark, source_dir),
            read_source_rates(spark, source_dir, run_at),
        )
    )


@job
def region_underperformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify underperforming regions by ranking weekly sales relative to each region's previous four weeks."""
    return rank_region_performance(read_all_orders(spark, source_dir))


@job
def sales_geo_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report yearly sales and profit at every level from country to global, with year-over-year sales growth."""
    return build_geo_rollup(read_all_orders(spark, source_dir))


@job
def orders_at_historic_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each order using exchange rates as of the order date instead of the run date."""
    return convert_at_historical_rates(
        read_all_orders(spark, source_dir), read_documents(spark, source_dir)
    )


@job
def store_country_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag countries with orders but no store, and those with stores but no orders."""
    stores = first_records(STORES, read_source(spark, source_dir, STORES.source))
    return compute_country_coverage(read_all_orders(spark, source_dir), stores)
