"""Staging layer: views that apply business column names and types to silver or raw tables.

Each view returns the same rows for a typed silver table and for its all-string copy in the warehouse.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from quayside.defaults import RUN_AT
from quayside.functions.measures import safe_ratio, shipping_delay
from quayside.functions.text import upper_label
from quayside.jobs import job
from quayside.models.silver import build_silver
from quayside.operators.columns import with_types
from quayside.schemas import DATE, FLAG, NUMBER, TEXT, TIME, WHOLE
from quayside.sources.tables import COMPLAINTS, ORDERS, RETURNS, STORES, Feed
from quayside.storage.lake import Lake

# Maps business column names to source order columns, where the names differ.
SOURCE_COLUMN_MAP = {
    "customer_id": "order_customer_id",
    "order_date": "order_date_dateorders",
    "order_quantity": "order_item_quantity",
    "discount": "order_item_discount",
    "profit": "order_profit_per_order",
    "shipping_date": "shipping_date_dateorders",
    "days_shipping_real": "days_for_shipping_real",
    "days_shipping_scheduled": "days_for_shipment_scheduled",
    "first_name": "customer_fname",
    "last_name": "customer_lname",
    "email": "customer_email",
    "city": "customer_city",
    "state": "customer_state",
    "country": "customer_country",
    "zipcode": "customer_zipcode",
    "product_id": "product_card_id",
}

ORDER_COLUMNS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "order_status": TEXT,
    "order_region": TEXT,
    "order_country": TEXT,
    "order_city": TEXT,
    "order_state": TEXT,
    "market": TEXT,
    "sales": NUMBER,
    "order_quantity": WHOLE,
    "discount": NUMBER,
    "profit": NUMBER,
    "benefit_per_order": NUMBER,
    "order_value_usd": NUMBER,
    "order_value_gbp": NUMBER,
    "order_value_eur": NUMBER,
    "order_date": TIME,
    "order_month": WHOLE,
    "order_quarter": WHOLE,
    "order_year": WHOLE,
    "is_weekend": FLAG,
    "delivery_status": TEXT,
    "late_delivery_risk": WHOLE,
    "shipping_mode": TEXT,
    "processed_at": TIME,
}

CUSTOMER_COLUMNS = {
    "customer_id": TEXT,
    "first_name": TEXT,
    "last_name": TEXT,
    "email": TEXT,
    "customer_segment": TEXT,
    "city": TEXT,
    "state": TEXT,
    "country": TEXT,
    "zipcode": TEXT,
}

PRODUCT_COLUMNS = {
    "product_id": TEXT,
    "product_name": TEXT,
    "category_name": TEXT,
    "department_name": TEXT,
    "product_price": NUMBER,
    "product_status": TEXT,
}

SHIPPING_COLUMNS = {
    "order_id": TEXT,
    "shipping_mode": TEXT,
    "delivery_status": TEXT,
    "late_delivery_risk": WHOLE,
    "days_shipping_real": WHOLE,
    "days_shipping_scheduled": WHOLE,
}


def select_business_columns(orders: DataFrame, **columns: DataType) -> DataFrame:
    """Select and cast order columns by business name, falling back to ``SOURCE_COLUMN_MAP`` for missing names."""
    existing_columns = set(orders.columns)
    selected_df = orders.select(
        *(
            name if name in existing_columns else SOURCE_COLUMN_MAP[name]
            for name in columns
        )
    )
    return with_types(selected_df.toDF(*columns), **columns)


def stage_orders(orders: DataFrame) -> DataFrame:
    """Select and cast the order columns, one row per order."""
    return select_business_columns(orders, **ORDER_COLUMNS)


def stage_customers(orders: DataFrame) -> DataFrame:
    """Extract distinct customer profiles from orders. A customer whose details changed has multiple rows."""
    return select_business_columns(orders, **CUSTOMER_COLUMNS).distinct()


def stage_products(orders: DataFrame) -> DataFrame:
    """Extract distinct product listings from orders. A product whose details changed has multiple rows."""
    return select_business_columns(orders, **PRODUCT_COLUMNS).distinct()


def stage_shipping(orders: DataFrame) -> DataFrame:
    """Select each order's shipping times. The delay is derived from the recorded day counts, not the dates."""
    delay = shipping_delay("days_shipping_real", "days_shipping_scheduled")
    return select_business_columns(
        orders, **SHIPPING_COLUMNS, shipping_date=TIME, order_date=TIME
    ).select(
        *SHIPPING_COLUMNS,
        delay.alias("shipping_delay_days"),
        "shipping_date",
        "order_date",
    )


def stage_exchange_rates(orders: DataFrame, decimals: int | None = None) -> DataFrame:
    """Derive the exchange rates a run applied by dividing the converted order values by sales.

    Floating-point error can produce multiple rows per run; set ``decimals`` to round before deduplicating.
    """
    value_cols = {
        f"{code}_rate": f"order_value_{code}" for code in ("usd", "gbp", "eur")
    }
    typed_df = select_business_columns(
        orders,
        processed_at=TIME,
        sales=NUMBER,
        **dict.fromkeys(value_cols.values(), NUMBER),
    )
    rates = typed_df.filter(col("sales").isNotNull()).select(
        col("processed_at").alias("rate_date"),
        *(
            safe_ratio(value_col, "sales").alias(rate_col)
            for rate_col, value_col in value_cols.items()
        ),
    )
    if decimals is not None:
        rates = rates.withColumns(
            {rate_col: F.round(rate_col, decimals) for rate_col in value_cols}
        )
    return rates.distinct()


def stage_returns(returns: DataFrame) -> DataFrame:
    """Cast returns to their staging types, one row per return."""
    return with_types(
        returns,
        return_date=DATE,
        refund_amount=NUMBER,
        days_to_return=WHOLE,
        processed_at=TIME,
    )


def stage_complaints(complaints: DataFrame) -> DataFrame:
    """Cast complaints to their staging types, one row per complaint."""
    return with_types(complaints, complaint_date=DATE, resolved=FLAG, processed_at=TIME)


def stage_stores(stores: DataFrame) -> DataFrame:
    """Cast stores to their staging types and normalize the region, one row per store."""
    typed_df = with_types(stores.drop("sheet_row"), open_date=DATE, processed_at=TIME)
    return typed_df.withColumn("region", upper_label("region"))


VIEWS: dict[str, tuple[Feed, Callable[[DataFrame], DataFrame]]] = {
    "stg_orders": (ORDERS, stage_orders),
    "stg_customers": (ORDERS, stage_customers),
    "stg_products": (ORDERS, stage_products),
    "stg_shipping": (ORDERS, stage_shipping),
    "stg_exchange_rates": (ORDERS, stage_exchange_rates),
    "stg_order_returns": (RETURNS, stage_returns),
    "stg_customer_complaints": (COMPLAINTS, stage_complaints),
    "stg_store_regions": (STORES, stage_stores),
}


def publish_view(name: str, table: DataFrame) -> DataFrame:
    """Build a staging view from its feed's silver or raw table and register it as a temp view."""
    _, transform = VIEWS[name]
    view = transform(table)
    view.createOrReplaceTempView(name)
    return view


def stage_all(tables: Mapping[Feed, DataFrame]) -> dict[str, DataFrame]:
    """Build all eight staging DataFrames, keyed by view name."""
    return {name: transform(tables[feed]) for name, (feed, transform) in VIEWS.items()}


def _build_staging_view(
    name: str, lake: Lake, source_dir: str, run_at: datetime
) -> DataFrame:
    feed, _ = VIEWS[name]
    return publish_view(name, build_silver(lake, source_dir, run_at, [feed])[feed].rows)


@job
def stg_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the orders view, with business column names and types."""
    return _build_staging_view(
        "stg_orders", Lake(spark, target_dir), source_dir, run_at
    )


@job
def stg_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the view of distinct customer profiles extracted from orders."""
    return _build_staging_view(
        "stg_customers", Lake(spark, target_dir), source_dir, run_at
    )


@job
def stg_products(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the view of distinct product listings extracted from orders."""
    return _build_staging_view(
        "stg_products", Lake(spark, target_dir), source_dir, run_at
    )


@job
def stg_shipping(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the view of each order's shipping times and delay."""
    return _build_staging_view(
        "stg_shipping", Lake(spark, target_dir), source_dir, run_at
    )


@job
def stg_exchange_rates(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the view of exchange rates that the run applied to orders."""
    return _build_staging_view(
        "stg_exchange_rates", Lake(spark, target_dir), source_dir, run_at
    )


@job
def stg_order_returns(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the returns view, with typed dates and amounts."""
    return _build_staging_view(
        "stg_order_returns", Lake(spark, target_dir), source_dir, run_at
    )


@job
def stg_customer_complaints(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the complaints view, with a typed date and resolved flag."""
    return _build_staging_view(
        "stg_customer_complaints", Lake(spark, target_dir), source_dir, run_at
    )


@job
def stg_store_regions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Rebuild silver and publish the stores view, with normalized regions and typed dates."""
    return _build_staging_view(
        "stg_store_regions", Lake(spark, target_dir), source_dir, run_at
    )
