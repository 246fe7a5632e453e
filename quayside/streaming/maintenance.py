"""Stream table maintenance: warehouse loading, auditing and compaction."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    from_json,
    pmod,
)

from quayside.jobs import job
from quayside.operators.columns import with_types
from quayside.operators.literals import create_literal_df
from quayside.operators.partitioning import wide_rows
from quayside.schemas import NUMBER, WHOLE
from quayside.storage import files
from quayside.storage.increments import INCREMENT, AppendTable
from quayside.storage.lake import Lake
from quayside.storage.warehouse import Warehouse
from quayside.streaming.ingest import BATCH_KEY, OrderIngest, batch_no
from quayside.streaming.messages import EXTRA_FIELDS, POSITION_COLUMNS
from quayside.streaming.topics import Topic, resolve_order_topic

log = logging.getLogger(__name__)

RAW_STREAM_TABLE = "RAW_STREAM_ORDERS"
TARGET_FILE_BYTES = 128 * 2**20


def _run_order_ingest(lake: Lake, topic: Topic) -> OrderIngest:
    ingest = OrderIngest(lake, topic)
    ingest.run()
    return ingest


def load_new_micro_batches(table: AppendTable, warehouse: Warehouse) -> int:
    """Incrementally load new micro-batches into the warehouse and return the number of rows loaded.

    Each micro-batch is a partition of the warehouse table, which makes the load idempotent: if it fails
    before recording its progress, the next run overwrites the same partitions.
    """
    last_increment = table.last_increment()
    marker_path = warehouse.lake.path(f"warehouse/_loads/{RAW_STREAM_TABLE.lower()}")
    last_loaded = int(
        files.exists(table.spark, marker_path)
        and files.read_marker(table.spark, marker_path)
        or -1
    )
    if last_increment >= 0:
        log.info(
            "The stream table's folder has %d files",
            files.count_files(table.spark, table.path),
        )
    if last_increment <= last_loaded:
        return 0
    new_rows = table.read_increments(last_loaded + 1, last_increment + 1)
    with wide_rows(table.spark):
        loaded_count = warehouse.load_partitions(RAW_STREAM_TABLE, new_rows, INCREMENT)
    files.write_marker(table.spark, marker_path, str(last_increment), replace=True)
    return loaded_count


def _load_raw_stream_table(lake: Lake, topic: Topic) -> DataFrame:
    warehouse = Warehouse(lake)
    load_new_micro_batches(_run_order_ingest(lake, topic).orders, warehouse)
    return warehouse.read(RAW_STREAM_TABLE)


@job
def stream_warehouse_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Run the 15-minute refresh: consume new messages and load them into a dedicated all-string warehouse table."""
    raw_orders = _load_raw_stream_table(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).select(
        *POSITION_COLUMNS,
        "order_id",
        "customer_zipcode",
        "order_date_dateorders",
        "order_item_quantity",
        "sales",
    )
    return with_types(
        raw_orders, topic_partition=WHOLE, topic_offset=WHOLE, sales=NUMBER
    )


@job
def stream_schema_evolution(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Consume and load new messages, and list each message's fields that are not in the declared schema.

    Extra fields are stored in one column, as JSON in the warehouse, so a new key never changes a table's schema.
    """
    exploded = _load_raw_stream_table(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).select(
        *POSITION_COLUMNS,
        explode_outer(from_json(EXTRA_FIELDS, "map<string, string>")).alias(
            "field_name", "field_value"
        ),
        "order_id",
        "shipping_mode",
    )
    return with_types(exploded, topic_partition=WHOLE, topic_offset=WHOLE)


def audit_batches(ingest: OrderIngest) -> DataFrame:
    """Reconcile each batch's message count in the topic with its dead letters and its rows in the stream table."""
    group_columns = ("topic_partition", batch_no())
    messages = ingest.topic.scan(ingest.spark)
    received = messages.groupBy(*group_columns).agg(
        count("*").alias("message_count"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.max("sent_at").alias("last_sent_at"),
    )
    rejected = (
        ingest.dead_letters.read()
        .groupBy(*group_columns)
        .agg(count("*").alias("dead_letters"))
    )
    rows_per_file = (
        ingest.orders.read_with_files()
        .groupBy(*BATCH_KEY, "file_path", "file_size")
        .count()
    )
    written = rows_per_file.groupBy(*BATCH_KEY).agg(
        F.sum("count").alias("rows_written"),
        count("*").alias("file_count"),
        F.sum("file_size").alias("byte_count"),
    )
    batches = (
        received.join(rejected, list(BATCH_KEY), "left")
        .join(written, list(BATCH_KEY), "left")
        .fillna(0)
    )
    return batches.select(
        *BATCH_KEY,
        "message_count",
        "dead_letters",
        (col("message_count") - col("dead_letters") - col("rows_written")).alias(
            "duplicates_dropped"
        ),
        "rows_written",
        "first_offset",
        "last_offset",
        "last_sent_at",
        "file_count",
        "byte_count",
    )


@job
def stream_sink_audit(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Consume new messages, then report received, rejected, duplicate and written counts per batch."""
    return audit_batches(
        _run_order_ingest(
            Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
        )
    )


def summarize_files_by_day(rows_with_files: DataFrame) -> DataFrame:
    """Return each day's file count (``files``) and size (``bytes``), prorating shared files by row count."""
    rows_per_file = rows_with_files.groupBy(
        "sent_day", "file_path", "file_size"
    ).count()
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    return (
        rows_per_file.withColumn("bytes", col("file_size") * row_fraction)
        .groupBy("sent_day")
        .agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))
    )


def compact_by_day(
    table: AppendTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each day with new rows into its own directory, and return every day's file count before compaction.

    A day's output file count is based on its size and capped at its current count. Each file is written by
    a separate task. The compaction plan has one row per calendar day.
    """
    changed_days = {
        row.sent_day
        for row in table.read_uncompacted().select("sent_day").distinct().collect()
    }
    plan_rows, total_files = [], 0
    for day, files_before, size_bytes in summarize_files_by_day(
        table.read_with_files()
    ).collect():
        target_files = (
            min(files_before, math.ceil(size_bytes / target_file_bytes))
            if day in changed_days
            else 0
        )
        plan_rows.append(
            {
                "sent_day": day,
                "files_before": files_before,
                "first_file": total_files,
                "wanted": target_files,
            }
        )
        total_files += target_files
    plan = create_literal_df(
        table.spark,
        plan_rows,
        "sent_day date, files_before bigint, first_file int, wanted int",
    )

    def repartition_by_file(df: DataFrame) -> DataFrame:
        partition_id = col("first_file") + pmod(F.hash(*POSITION_COLUMNS), "wanted")
        return (
            df.join(plan, "sent_day", "left")
            .repartitionById(total_files, partition_id)
            .select(*df.columns)
        )

    if changed_days:
        table.compact_days("sent_day", changed_days, repartition_by_file)
    return plan.select("sent_day", "files_before")


@job
def stream_table_compaction(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Consume new messages, compact the stream table by day, and return daily totals and file counts."""
    table = _run_order_ingest(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).orders
    files_before = compact_by_day(table, target_file_bytes)
    compacted = table.read_with_files()
    files_after = summarize_files_by_day(compacted).select(
        "sent_day", col("files").alias("files_after")
    )
    daily_totals = compacted.groupBy("sent_day").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        count_distinct(*BATCH_KEY).alias("batch_count"),
        F.sum("sales").alias("sales_total"),
    )
    return daily_totals.join(files_before, "sent_day", "left").join(
        files_after, "sent_day", "left"
    )
