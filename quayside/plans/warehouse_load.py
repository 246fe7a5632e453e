"""Load the silver tables into the warehouse's string-typed raw tables and audit row counts."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from quayside.defaults import RUN_AT
from quayside.functions.parsing import parse_number
from quayside.jobs import job
from quayside.models.silver import build_silver, read_silver
from quayside.operators.columns import add_audit_timestamp
from quayside.operators.literals import create_literal_df
from quayside.session import map_in_parallel
from quayside.sources.database import Database
from quayside.sources.tables import COMPLAINTS, FEEDS, ORDERS, RETURNS, STORES, Feed
from quayside.storage.increments import to_increment_number
from quayside.storage.lake import Lake
from quayside.storage.warehouse import Warehouse

# One sample column per data type for each feed, to show how the load serializes that type as a string.
_OUTPUT_COLUMNS = {
    ORDERS: {
        "time_text": "order_date",
        "flag_text": "is_weekend",
        "whole_text": "order_year",
        "amount": "order_value_gbp",
    },
    RETURNS: {
        "time_text": "return_date",
        "whole_text": "days_to_return",
        "amount": "refund_amount",
    },
    COMPLAINTS: {"time_text": "complaint_date", "flag_text": "resolved"},
    STORES: {"time_text": "open_date"},
}


def load_raw(warehouse: Warehouse, feed: Feed) -> int:
    """Overwrite a feed's raw table with its silver table, which must exist, and return the loaded row count."""
    return warehouse.reload(feed.raw_table, read_silver(warehouse.lake, feed))


def load_all_raw(warehouse: Warehouse) -> dict[Feed, int]:
    """Reload the four raw tables in parallel."""
    return map_in_parallel(warehouse.spark, partial(load_raw, warehouse), FEEDS)


def _read_raw_records(warehouse: Warehouse) -> DataFrame:
    raw_dfs = (
        warehouse.read(feed.raw_table)
        .select(lit(feed.raw_table), feed.key, *column_map.values())
        .toDF("table_name", "record_id", *column_map)
        for feed, column_map in _OUTPUT_COLUMNS.items()
    )
    truncated_timestamp = substring_index("time_text", ".", 1)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), raw_dfs
    ).withColumns(
        {"time_text": truncated_timestamp, "amount": parse_number(col("amount"))}
    )


@job
def warehouse_raw_reload(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Run a warehouse acceptance check: build silver, load it twice, and return the stored records.

    The first load creates the tables and the second overwrites their rows, so both paths are exercised.
    Each record must appear exactly once, with its timestamp, boolean, integer and amount values intact.
    """
    warehouse = Warehouse(Lake(spark, target_dir))
    build_silver(warehouse.lake, source_dir, run_at)
    load_all_raw(warehouse)
    load_all_raw(warehouse)
    return _read_raw_records(warehouse)


@job
def load_raw_database(
    spark: SparkSession, target_dir: str, database: Database
) -> DataFrame:
    """Reload the lake's existing silver tables into string-typed tables in an external warehouse over JDBC."""
    lake = Lake(spark, target_dir)
    load_counts = [
        {
            "table_name": feed.raw_table,
            "rows_loaded": database.reload(feed.raw_table, read_silver(lake, feed)),
        }
        for feed in FEEDS
    ]
    return create_literal_df(
        spark, load_counts, "table_name string, rows_loaded bigint"
    )


@job
def row_count_audit(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Build silver, load the warehouse, and record the rows read, dropped, written and loaded per table.

    The metrics table keeps one set of counts per run timestamp.
    """
    lake = Lake(spark, target_dir)
    silver_results = build_silver(lake, source_dir, run_at)
    load_counts = load_all_raw(Warehouse(lake))
    counts_df = create_literal_df(
        spark,
        (
            {
                "table_name": feed.table,
                "rows_read": result.rows_read,
                "null_key_rows": result.null_key_rows,
                "duplicates_dropped": result.rows_read - result.rows_written,
                "rows_written": result.rows_written,
                "rows_loaded": load_counts[feed],
            }
            for feed, result in silver_results.items()
        ),
        "table_name string, rows_read bigint, null_key_rows bigint, duplicates_dropped bigint, "
        "rows_written bigint, rows_loaded bigint",
    )
    run_id = to_increment_number(run_at)
    audit_df = add_audit_timestamp(counts_df, run_at, "run_at").withColumn(
        "run", lit(run_id)
    )
    return (
        lake.replace_partitions("metrics/row_counts", audit_df, ["run"])
        .filter(col("run") == run_id)
        .drop("run")
    )
