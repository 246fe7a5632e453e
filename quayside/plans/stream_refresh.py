"""End-to-end streaming job: publish new order lines, consume them, and load the warehouse."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, to_date

from quayside.defaults import RUNS
from quayside.functions.dates import time_literal
from quayside.jobs import job
from quayside.operators.columns import add_audit_timestamp, with_types
from quayside.operators.literals import create_literal_df
from quayside.operators.partitioning import wide_rows
from quayside.operators.running import number_rows
from quayside.schemas import NUMBER, TIME, WHOLE
from quayside.sources.tables import read_order_lines
from quayside.storage.increments import to_increment_number
from quayside.storage.lake import Lake
from quayside.storage.warehouse import Warehouse
from quayside.streaming.ingest import OrderIngest
from quayside.streaming.maintenance import RAW_STREAM_TABLE, load_new_micro_batches
from quayside.streaming.messages import INGESTED_AT
from quayside.streaming.publish import TOPIC_FOLDER, publish_lines, to_messages
from quayside.streaming.topics import FolderTopic, Topic

RUN_COUNTS_TABLE = "metrics/stream_runs"
_BLOCK_BITS = 12


def _to_sequenced_messages(lines_df: DataFrame, run_at: datetime) -> DataFrame:
    """Convert order lines to messages with contiguous offsets, so that a batch holds 100 messages, as on a broker.

    Adjacent lines are kept together, which improves compression and lets the consumer deduplicate before its shuffle.
    """
    numbered_df = number_rows(
        lines_df, [], ["line_no"], "number", block=shiftright("line_no", _BLOCK_BITS)
    )
    return to_messages(numbered_df, run_at, place=col("number") - 1)


@job
def refresh_stream(
    spark: SparkSession,
    source_dir: str,
    topic: Topic,
    target_dir: str,
    run_at: datetime,
) -> DataFrame:
    """Publish, consume and load order lines with a file date after the last run, and return the counts for all runs.

    Each step is idempotent, so an interrupted run can safely be retried. Rerunning a finished run is a no-op.
    """
    lake = Lake(spark, target_dir)
    metrics_table = lake.append_table(RUN_COUNTS_TABLE)
    if to_increment_number(run_at) <= metrics_table.last_increment():
        return metrics_table.read()

    lines_df = read_order_lines(spark, source_dir).filter(
        col("file_date") <= run_at.date()
    )
    if metrics_table.has_increments():
        lines_df = lines_df.filter(
            col("file_date")
            > metrics_table.read().agg(F.max(to_date("run_at"))).first()[0]
        )
    with wide_rows(spark):
        report = publish_lines(
            lake, topic, _to_sequenced_messages(lines_df, run_at), run_at
        )
        consumer = OrderIngest(lake, topic)
        ingested_count = (
            consumer.catch_up().filter(col(INGESTED_AT) == time_literal(run_at)).count()
        )
        loaded_count = load_new_micro_batches(consumer.orders, Warehouse(lake))

    counts = {
        **asdict(report),
        "dropped": report.sent - ingested_count,
        "loaded": loaded_count,
    }
    metrics_df = create_literal_df(
        spark, [counts], "sent bigint, failed bigint, dropped bigint, loaded bigint"
    )
    metrics_table.append(
        to_increment_number(run_at), add_audit_timestamp(metrics_df, run_at, "run_at")
    )
    return metrics_table.read()


@job
def stream_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    runs: Sequence[datetime] = RUNS[-2:],
) -> DataFrame:
    """Run the streaming job for each run time using a file-based topic in the lake, and return the loaded messages."""
    lake = Lake(spark, target_dir)
    for run_at in sorted(runs):
        refresh_stream(
            spark, source_dir, FolderTopic(lake.path(TOPIC_FOLDER)), lake.root, run_at
        )
    loaded_df = Warehouse(lake).read(RAW_STREAM_TABLE)
    fields = (
        "order_id",
        "order_item_id",
        "order_city",
        "order_date_dateorders",
        "sales",
    )
    result_df = loaded_df.selectExpr(
        "topic_offset AS message_no",
        "batch_no",
        *fields,
        f"{INGESTED_AT} AS ingested_at",
    )
    return with_types(
        result_df, message_no=WHOLE, batch_no=WHOLE, sales=NUMBER, ingested_at=TIME
    )
