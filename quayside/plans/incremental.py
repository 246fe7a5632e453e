"""Incremental loads that merge each run's batch of order lines into a table instead of rebuilding it.

Each run commits one increment per table, identified by its run time. Runs are therefore idempotent,
and an interrupted run leaves the previous state readable and can safely be retried.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, to_date

from quayside.defaults import RUNS
from quayside.functions.dates import time_literal
from quayside.functions.parsing import parse_date
from quayside.jobs import job
from quayside.models.silver import enrich_orders, first_records
from quayside.operators.partitioning import wide_rows
from quayside.sources.rates import get_rates_for_day, read_documents
from quayside.sources.tables import ORDERS, deliveries, read_order_lines
from quayside.storage.increments import (
    AppendTable,
    KeyedTable,
    to_increment_number,
    build_range_filter,
)
from quayside.storage.lake import Lake

_ITEM_STATE_COLUMNS = ("line_no", "order_id", "order_status", "sales")


def find_new_orders(
    table: AppendTable, batch_df: DataFrame, increment_no: int
) -> DataFrame:
    """Return the first line of each order in the batch that was not in the table before ``increment_no``.

    Existing IDs are unioned in with a null ``line_no``, so they sort first during deduplication and their
    orders are then filtered out. This adds no shuffle beyond the one needed to deduplicate the batch.
    """
    if table.has_increments(before=increment_no):
        existing_df = (
            table.read(before=increment_no)
            .filter(build_range_filter(batch_df, "order_id"))
            .select("order_id")
        )
        batch_df = batch_df.unionByName(existing_df, allowMissingColumns=True)
    return first_records(ORDERS, batch_df).filter(col("line_no").isNotNull())


def insert_new_orders(
    table: AppendTable,
    batch_df: DataFrame,
    run_at: datetime,
    rates: Mapping[str, float],
) -> None:
    """Append silver rows for orders in the batch that are not already in the table."""
    increment_no = to_increment_number(run_at)
    with wide_rows(table.spark):
        table.append(
            increment_no,
            enrich_orders(
                find_new_orders(table, batch_df, increment_no), run_at, rates
            ),
        )


@job
def silver_orders_incremental(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[datetime] = RUNS,
) -> DataFrame:
    """Insert each run's new orders into a silver table, using the exchange rates for the run date."""
    table = Lake(spark, target_dir).append_table("incremental/orders")
    rate_documents = read_documents(spark, source_dir)
    for run_at, batch_df in deliveries(read_order_lines(spark, source_dir), runs):
        insert_new_orders(
            table, batch_df, run_at, get_rates_for_day(rate_documents, run_at.date())
        )
    return table.read().select(
        "order_id",
        "line_no",
        "sales",
        "order_date",
        "order_value_gbp",
        "order_value_eur",
        "processed_at",
    )


def _get_latest_item_state(states: DataFrame) -> DataFrame:
    merged_df = states.groupBy("order_item_id").agg(
        max_by(struct(*_ITEM_STATE_COLUMNS, "updated_at"), "line_no").alias("newest"),
        F.min("inserted_at").alias("inserted_at"),
        F.sum("times_seen").alias("times_seen"),
    )
    state_cols = (f"newest.{name}" for name in _ITEM_STATE_COLUMNS)
    return merged_df.select(
        "order_item_id", *state_cols, "inserted_at", "newest.updated_at", "times_seen"
    )


def upsert_items(table: KeyedTable, batch_df: DataFrame, run_at: datetime) -> None:
    """Insert new line items, and replace an existing item's full state when the batch has a later line for it."""
    updates_df = batch_df.dropna(subset="order_item_id").select(
        "order_item_id",
        *_ITEM_STATE_COLUMNS,
        time_literal(run_at).alias("inserted_at"),
        time_literal(run_at).alias("updated_at"),
        lit(1).alias("times_seen"),
    )
    table.fold(to_increment_number(run_at), updates_df, _get_latest_item_state)


@job
def order_items_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[datetime] = RUNS,
) -> DataFrame:
    """Upsert the latest state of every line item, so that corrections replace earlier values."""
    table = Lake(spark, target_dir).keyed_table(
        "incremental/order_items", ["order_item_id"]
    )
    for run_at, batch_df in deliveries(read_order_lines(spark, source_dir), runs):
        upsert_items(table, batch_df, run_at)
    return table.read()


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("order_day").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("sales_total").alias("sales_total"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        min_by("first_order_count", "first_run").alias("first_order_count"),
        (F.sum(col("restatements") + 1) - 1).alias("restatements"),
    )


def restate_daily_sales(
    days: KeyedTable,
    processed_orders: AppendTable,
    batch_df: DataFrame,
    run_at: datetime,
) -> None:
    """Merge the batch's new orders into the daily totals, writing only the affected days."""
    increment_no = to_increment_number(run_at)
    new_orders_df = find_new_orders(
        processed_orders, batch_df.dropna(subset="order_id"), increment_no
    ).select(
        "order_id", parse_date(col("order_date_dateorders")).alias("order_day"), "sales"
    )
    daily_deltas_df = (
        processed_orders.append(increment_no, new_orders_df)
        .dropna(subset="order_day")
        .groupBy("order_day")
        .agg(
            count("*").alias("order_count"),
            F.sum("sales").alias("sales_total"),
            time_literal(run_at).alias("first_run"),
            time_literal(run_at).alias("last_run"),
            count("*").alias("first_order_count"),
            lit(0).cast("long").alias("restatements"),
        )
    )
    days.fold(increment_no, daily_deltas_df, _merge_daily_totals)


@job
def daily_sales_restatement(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[datetime] = RUNS,
) -> DataFrame:
    """Update daily sales with late-arriving orders, and count how often each day was restated."""
    lake = Lake(spark, target_dir)
    daily_totals = lake.keyed_table("incremental/daily_sales", ["order_day"])
    processed_orders = lake.append_table("incremental/daily_sales_orders")
    for run_at, batch_df in deliveries(read_order_lines(spark, source_dir), runs):
        restate_daily_sales(daily_totals, processed_orders, batch_df, run_at)
    return daily_totals.read().withColumns(
        {name: to_date(name) for name in ("first_run", "last_run")}
    )
