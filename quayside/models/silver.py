"""Silver layer: one typed row per business key, retaining all source columns.

Orders are deduplicated to their first line item, so an order's sales reflect only that item, both here and
in every downstream model. See ``order_totals_all_items`` for what this excludes.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from quayside.defaults import RUN_AT
from quayside.functions.dates import date_parts, days_from_run, is_weekend
from quayside.functions.measures import sum_or_zero
from quayside.functions.parsing import parse_flag, parse_timestamp
from quayside.jobs import job
from quayside.operators.columns import add_audit_timestamp, with_types
from quayside.operators.dedup import keep_first
from quayside.operators.partitioning import repartition_for_sort, wide_rows
from quayside.schemas import TIME
from quayside.session import map_in_parallel
from quayside.sources.rates import get_rates_for_day, read_documents
from quayside.sources.tables import (
    COMPLAINTS,
    FEEDS,
    ORDERS,
    RETURNS,
    STORES,
    Feed,
    read_source,
)
from quayside.storage.lake import Lake, write_and_count

log = logging.getLogger(__name__)


def first_records(feed: Feed, rows: DataFrame) -> DataFrame:
    """Deduplicate a feed, keeping the first record per key. Null keys form one group."""
    return keep_first(rows, [feed.key], [feed.position])


def convert_currencies(orders: DataFrame, rates: Mapping[str, float]) -> DataFrame:
    """Add an unrounded ``order_value_<currency>`` column per rate. No-op if there is no ``sales`` column."""
    if "sales" not in orders.columns:
        return orders
    return orders.withColumns(
        {
            f"order_value_{code.lower()}": col("sales") * rate
            for code, rate in rates.items()
        }
    )


def enrich_orders(
    orders: DataFrame, run_at: datetime, rates: Mapping[str, float]
) -> DataFrame:
    """Add date parts and converted order values, using the run's exchange rates regardless of order date."""
    parsed_df = orders.withColumn(
        "order_date", parse_timestamp(col("order_date_dateorders"))
    )
    enriched_df = parsed_df.withColumns(
        {**date_parts("order_date", "order"), "is_weekend": is_weekend("order_date")}
    )
    return add_audit_timestamp(convert_currencies(enriched_df, rates), run_at)


def refine_orders(
    order_lines: DataFrame, run_at: datetime, rates: Mapping[str, float]
) -> DataFrame:
    """Keep the first line item of each order and enrich it."""
    return enrich_orders(first_records(ORDERS, order_lines), run_at, rates)


def refine_returns(returns: DataFrame, run_at: datetime) -> DataFrame:
    """Deduplicate returns. ``days_to_return`` is relative to the run date, not the order date."""
    typed_df = with_types(first_records(RETURNS, returns), return_date=TIME)
    return add_audit_timestamp(
        typed_df.withColumn(
            "days_to_return", days_from_run(col("return_date"), run_at)
        ),
        run_at,
    )


def refine_complaints(complaints: DataFrame, run_at: datetime) -> DataFrame:
    """Deduplicate complaints and parse ``resolved`` as a non-null boolean."""
    typed_df = with_types(first_records(COMPLAINTS, complaints), complaint_date=TIME)
    return add_audit_timestamp(
        typed_df.withColumn("resolved", parse_flag(col("resolved"))), run_at
    )


def refine_stores(stores: DataFrame, run_at: datetime) -> DataFrame:
    """Deduplicate stores, keeping the first spreadsheet row for each."""
    return add_audit_timestamp(
        with_types(first_records(STORES, stores), open_date=TIME), run_at
    )


def refine_feed(
    feed: Feed, rows: DataFrame, run_at: datetime, rates: Mapping[str, float]
) -> DataFrame:
    """Apply the silver transformation for the given feed."""
    if feed == ORDERS:
        return refine_orders(rows, run_at, rates)
    return {
        RETURNS: refine_returns,
        COMPLAINTS: refine_complaints,
        STORES: refine_stores,
    }[feed](rows, run_at)


@dataclass(frozen=True)
class SilverTable:
    """A written silver table and the row counts from the step that wrote it."""

    rows: DataFrame
    rows_read: int
    null_key_rows: int
    rows_written: int


def _count_input(feed: Feed, source: DataFrame) -> Row:
    """Count total rows, rows with a non-null key and rows in the largest partition. Read only the key column."""
    keys = source.select(feed.key, spark_partition_id().alias("task"))
    task_counts = keys.groupBy("task").agg(
        count("*").alias("read"), count(feed.key).alias("keyed")
    )
    return task_counts.agg(
        sum_or_zero("read"), sum_or_zero("keyed"), coalesce(F.max("read"), lit(0))
    ).first()


def write_silver(
    lake: Lake,
    feed: Feed,
    source: DataFrame,
    run_at: datetime,
    rates: Mapping[str, float],
) -> SilverTable:
    """Overwrite a feed's silver table, reporting the row counts before and after deduplication."""
    name = f"silver/{feed.table}"
    # Count input rows in a separate job: a metric collected before the shuffle would double-count
    # if Spark retried the stage after losing an executor.
    with wide_rows(lake.spark):
        rows_read, non_null_key_rows, max_partition_rows = _count_input(feed, source)
        records = repartition_for_sort(
            source, rows_read, max_partition_rows, feed.key, feed.position
        )
        rows_written = write_and_count(
            refine_feed(feed, records, run_at, rates), lambda df: lake.write(name, df)
        )
    log.info("Deduplicated %s from %d to %d rows", feed.table, rows_read, rows_written)
    return SilverTable(
        lake.read(name), rows_read, rows_read - non_null_key_rows, rows_written
    )


def read_silver(lake: Lake, feed: Feed) -> DataFrame:
    """Read a feed's silver table, which must already exist."""
    return lake.read(f"silver/{feed.table}")


def read_source_rates(
    spark: SparkSession, source_dir: str, run_at: datetime
) -> dict[str, float]:
    """Read the exchange rates for the run date directly from the source."""
    return get_rates_for_day(read_documents(spark, source_dir), run_at.date())


def build_silver(
    lake: Lake, source_dir: str, run_at: datetime, feeds: Iterable[Feed] = FEEDS
) -> dict[Feed, SilverTable]:
    """Rebuild silver tables directly from the source tables, bypassing the landing and bronze layers."""

    def build_table(feed: Feed) -> SilverTable:
        rates = (
            read_source_rates(lake.spark, source_dir, run_at) if feed == ORDERS else {}
        )
        return write_silver(
            lake, feed, read_source(lake.spark, source_dir, feed.source), run_at, rates
        )

    return map_in_parallel(lake.spark, build_table, feeds)


def _build_silver_table(
    lake: Lake, source_dir: str, run_at: datetime, feed: Feed
) -> DataFrame:
    silver_df = build_silver(lake, source_dir, run_at, [feed])[feed].rows
    return silver_df.select(
        feed.key, *(name for name in silver_df.columns if name != feed.key)
    )


@job
def silver_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write one row per order with date parts and three currencies. Return the keys, sales and derived columns."""
    silver_df = _build_silver_table(Lake(spark, target_dir), source_dir, run_at, ORDERS)
    return silver_df.drop(*set(ORDERS.schema.names) - {"order_id", "line_no", "sales"})


@job
def silver_returns(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write deduplicated returns, with a parsed return date and its age in days."""
    return _build_silver_table(Lake(spark, target_dir), source_dir, run_at, RETURNS)


@job
def silver_complaints(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write deduplicated complaints, with a parsed date and a resolved flag."""
    return _build_silver_table(Lake(spark, target_dir), source_dir, run_at, COMPLAINTS)


@job
def silver_stores(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Write the first spreadsheet row for each store, with a parsed opening date."""
    return _build_silver_table(Lake(spark, target_dir), source_dir, run_at, STORES)
