"""Star schema with four dimension tables and three fact tables, built from the staging views."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, lit

from quayside.defaults import RUN_AT
from quayside.functions.dates import calendar_attributes, years_open
from quayside.functions.measures import is_on_time, price_tier, refund_rate_pct
from quayside.functions.parsing import parse_timestamp
from quayside.jobs import job
from quayside.models import staging
from quayside.models.silver import (
    build_silver,
    first_records,
    refine_orders,
    refine_returns,
    refine_stores,
    read_source_rates,
)
from quayside.operators.joins import find_hot_keys, lookup_join, salted_join
from quayside.operators.partitioning import wide_rows
from quayside.schemas import NUMBER, TEXT, TIME
from quayside.session import map_in_parallel, run_in_parallel
from quayside.sources.tables import (
    ORDERS,
    RETURNS,
    STORES,
    read_order_lines,
    read_source,
)
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialized

# Default range of the date dimension.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_DAYS = 3650

MARTS = (
    "dim_customers",
    "dim_products",
    "dim_stores",
    "dim_dates",
    "fct_orders",
    "fct_returns",
    "fct_shipping_performance",
)


def compute_customer_stats(orders: DataFrame) -> DataFrame:
    """Aggregate lifetime order metrics per customer."""
    return orders.groupBy("customer_id").agg(
        count("order_id").alias("total_orders"),
        F.sum("order_value_usd").alias("lifetime_value_usd"),
        avg("order_value_usd").alias("avg_order_value_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def build_customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Join lifetime metrics to each customer profile. Metrics are null if ``customer_id`` is null."""
    return lookup_join(customers, compute_customer_stats(orders), ["customer_id"])


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Add a price tier to each product listing."""
    return products.withColumn("price_tier", price_tier(col("product_price")))


def build_store_dimension(stores: DataFrame, run_at: datetime) -> DataFrame:
    """Add the number of years each store has been open as of ``run_at``."""
    return stores.drop("processed_at").withColumn(
        "years_open", years_open("open_date", run_at)
    )


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Generate consecutive dates with their calendar attributes."""
    date_spine = spark.range(0, days, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("date_id")
    )
    return date_spine.withColumns(calendar_attributes("date_id"))


def build_order_facts(
    orders: DataFrame, customers: DataFrame, hot_customer_ids: Sequence[str] = ()
) -> DataFrame:
    """Join customer segment and lifetime value to orders. An order fans out to one row per customer profile.

    ``hot_customer_ids`` lists the skewed join keys to salt; it doesn't affect the result.
    """
    return salted_join(
        orders.drop("order_state", "benefit_per_order", "processed_at"),
        customers.select("customer_id", "customer_segment", "lifetime_value_usd"),
        "customer_id",
        hot_customer_ids,
        row_id=["order_id"],
    )


def build_return_facts(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Left-join returns to orders and add the refund as a percentage of the order value."""
    order_lookup = orders.select(
        "order_id", "customer_id", "order_value_usd", "order_country", "order_region"
    )
    return lookup_join(
        returns.drop("processed_at"), order_lookup, ["order_id"]
    ).withColumn("refund_rate_pct", refund_rate_pct("refund_amount", "order_value_usd"))


def build_shipping_facts(shipping: DataFrame) -> DataFrame:
    """Add an on-time flag to each shipment."""
    return shipping.withColumn("is_on_time", is_on_time(col("delivery_status")))


def publish_marts(
    lake: Lake, views: Mapping[str, DataFrame], run_at: datetime
) -> dict[str, DataFrame]:
    """Overwrite all seven marts from the staging views and return the written tables by name."""
    orders = views["stg_orders"]
    marts: dict[str, DataFrame] = {}

    def write_mart(name: str, df: DataFrame) -> None:
        marts[name] = lake.replace(f"marts/{name}", df)

    def write_customers_then_orders() -> None:
        _, hot_customer_ids = run_in_parallel(
            lake.spark,
            lambda: write_mart(
                "dim_customers",
                build_customer_dimension(views["stg_customers"], orders),
            ),
            lambda: find_hot_keys(orders, "customer_id"),
        )
        write_mart(
            "fct_orders",
            build_order_facts(orders, marts["dim_customers"], hot_customer_ids),
        )

    run_in_parallel(
        lake.spark,
        write_customers_then_orders,
        lambda: write_mart(
            "dim_products", build_product_dimension(views["stg_products"])
        ),
        lambda: write_mart(
            "dim_stores", build_store_dimension(views["stg_store_regions"], run_at)
        ),
        lambda: write_mart("dim_dates", build_date_dimension(lake.spark)),
        lambda: write_mart(
            "fct_returns", build_return_facts(views["stg_order_returns"], orders)
        ),
        lambda: write_mart(
            "fct_shipping_performance", build_shipping_facts(views["stg_shipping"])
        ),
    )
    return marts


def read_marts(lake: Lake) -> dict[str, DataFrame]:
    """Read all marts from the lake, keyed by name."""
    return map_in_parallel(lake.spark, lambda name: lake.read(f"marts/{name}"), MARTS)


def build_star_schema(
    lake: Lake, source_dir: str, run_at: datetime
) -> dict[str, DataFrame]:
    """Build silver, staging and marts from the source tables. Return the staging views and the marts."""
    silver = build_silver(lake, source_dir, run_at)
    views = staging.stage_all({feed: table.rows for feed, table in silver.items()})
    return {**views, **publish_marts(lake, views, run_at)}


# Each job below rebuilds one mart. They skip writing silver, so each reads only the columns it needs, once.


def _read_enriched_orders(
    spark: SparkSession, source_dir: str, run_at: datetime
) -> DataFrame:
    return refine_orders(
        read_order_lines(spark, source_dir),
        run_at,
        read_source_rates(spark, source_dir, run_at),
    )


@job
def dim_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write the customer dimension, with order count, lifetime value and first and last order dates."""
    columns = staging.CUSTOMER_COLUMNS | {
        "order_id": TEXT,
        "order_value_usd": NUMBER,
        "order_date": TIME,
    }
    enriched_orders = staging.select_business_columns(
        _read_enriched_orders(spark, source_dir, run_at), **columns
    )
    with wide_rows(spark), materialized(enriched_orders) as orders:
        dimension = build_customer_dimension(staging.stage_customers(orders), orders)
        return Lake(spark, target_dir).replace("marts/dim_customers", dimension)


@job
def dim_products(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, with price tiers."""
    products = staging.stage_products(
        first_records(ORDERS, read_order_lines(spark, source_dir))
    )
    return Lake(spark, target_dir).replace(
        "marts/dim_products", build_product_dimension(products)
    )


@job
def dim_stores(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write the store dimension, with normalized regions and years open."""
    stores = staging.stage_stores(
        refine_stores(read_source(spark, source_dir, STORES.source), run_at)
    )
    return Lake(spark, target_dir).replace(
        "marts/dim_stores", build_store_dimension(stores, run_at)
    )


@job
def order_calendar(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write a date dimension for the full years spanned by the orders, which the fixed calendar may not cover."""
    year = F.year(parse_timestamp(col("order_date_dateorders")))
    min_year, max_year = (
        read_order_lines(spark, source_dir)
        .select(year.alias("year"))
        .agg(F.min("year"), F.max("year"))
        .first()
    )
    start = date(min_year, 1, 1) if min_year else CALENDAR_START
    days = (date(max_year, 12, 31) - start).days + 1 if max_year else 0
    return Lake(spark, target_dir).replace(
        "marts/order_calendar", build_date_dimension(spark, start, days)
    )


@job
def fct_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write the order fact table, with converted order values, customer segment and lifetime value."""
    columns = staging.ORDER_COLUMNS | staging.CUSTOMER_COLUMNS
    enriched_orders = staging.select_business_columns(
        _read_enriched_orders(spark, source_dir, run_at), **columns
    )
    with wide_rows(spark), materialized(enriched_orders) as orders:
        customers = build_customer_dimension(staging.stage_customers(orders), orders)
        facts = build_order_facts(
            staging.stage_orders(orders),
            customers,
            find_hot_keys(orders, "customer_id"),
        )
        return Lake(spark, target_dir).replace("marts/fct_orders", facts)


@job
def fct_returns(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write the return fact table, with order attributes and the refund rate."""
    returns = staging.stage_returns(
        refine_returns(read_source(spark, source_dir, RETURNS.source), run_at)
    )
    facts = build_return_facts(
        returns, staging.stage_orders(_read_enriched_orders(spark, source_dir, run_at))
    )
    return Lake(spark, target_dir).replace("marts/fct_returns", facts)


@job
def fct_shipping_performance(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the shipping fact table, with each order's delay and on-time flag."""
    shipping = staging.stage_shipping(
        first_records(ORDERS, read_order_lines(spark, source_dir))
    )
    return Lake(spark, target_dir).replace(
        "marts/fct_shipping_performance", build_shipping_facts(shipping)
    )
