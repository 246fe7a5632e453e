"""Publish order lines and order files to the topic, and replay the lines that failed to send."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, to_json, when

from quayside.defaults import RUN_AT
from quayside.functions.dates import time_literal
from quayside.functions.parsing import from_text
from quayside.jobs import job
from quayside.operators.literals import create_literal_df
from quayside.operators.partitioning import spread
from quayside.sources.order_files import ORDER_FILE_ENCODING, read_order_records
from quayside.sources.tables import read_order_lines, read_source
from quayside.storage.increments import to_increment_number
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialize
from quayside.streaming.messages import (
    INGESTED_AT,
    FIELD_TO_PAYLOAD_KEY,
    MESSAGE_FIELDS,
    decode_payload_as_map,
    encode_line,
)
from quayside.streaming.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

TOPIC_FOLDER = "topics/orders"
SEND_FAILURES_TABLE = "topics/send_failures"


@dataclass(frozen=True)
class SendReport:
    """Counts of the lines a publisher sent and dead-lettered."""

    sent: int
    failed: int

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the counts as a single-row DataFrame."""
        return create_literal_df(spark, [asdict(self)], "sent bigint, failed bigint")


def run_name(prefix: str, run_at: datetime) -> str:
    """Build the run id that identifies one publisher run's messages in a topic."""
    return f"{prefix}-{to_increment_number(run_at)}"


def to_messages(
    lines: DataFrame, sent_at: datetime, place: Column | str = "line_no"
) -> DataFrame:
    """Build one message per order line. ``place`` sets the send order and defaults to the line number."""
    messages = lines.select(
        "line_no", place, time_literal(sent_at), encode_line(sent_at)
    )
    return messages.toDF("line_no", "place", "sent_at", "payload")


def decode_published_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``key_count`` and the requested fields as they appear in the payload; the inverse of encoding."""
    body = col("body")
    values = (
        from_text(body[FIELD_TO_PAYLOAD_KEY[name]], MESSAGE_FIELDS[name]).alias(name)
        for name in fields
    )
    return decode_payload_as_map(messages).select(
        *messages.columns, size(body).cast("long").alias("key_count"), *values
    )


def publish(
    topic: Topic,
    messages: DataFrame,
    run_id: str,
    on_failure: Callable[[DataFrame], object],
) -> SendReport:
    """Send the messages whose ``error`` is null, and pass the rest to ``on_failure`` with their error.

    Messages the topic rejects also get an error. If the send itself fails, every message is marked as failed.
    """
    validated = messages.withColumn("error", coalesce("error", topic.refusal()))
    try:
        topic.send(validated.filter("error IS NULL").drop("error"), run_id)
    except (PySparkException, Py4JJavaError) as error:
        log.exception("Sending to %s failed", topic)
        validated = validated.fillna(
            {"error": f"The send failed: {' '.join(str(error).splitlines()[:2])}"}
        )
    total_count, failed_count = validated.agg(count("*"), count("error")).first()
    if failed_count:
        on_failure(validated.filter("error IS NOT NULL"))
    log.info("Sent %d messages; %d failed", total_count - failed_count, failed_count)
    return SendReport(total_count - failed_count, failed_count)


def publish_lines(
    lake: Lake, topic: Topic, messages: DataFrame, run_at: datetime
) -> SendReport:
    """Publish order line messages, storing dead letters in the lake for replay."""

    def write_dead_letters(failed: DataFrame) -> None:
        lake.append_table(SEND_FAILURES_TABLE).append_next(
            failed.select("line_no", col("error").alias("error_text"))
        )

    return publish(
        topic,
        messages.withColumn("error", lit(None)),
        run_name("lines", run_at),
        write_dead_letters,
    )


@job
def publish_orders(
    spark: SparkSession,
    source_dir: str,
    topic: Topic,
    target_dir: str,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish every order line to a topic as a JSON message, and return the sent and failed counts."""
    messages = to_messages(
        spread(read_order_lines(spark, source_dir), "line_no"), run_at
    )
    return publish_lines(Lake(spark, target_dir), topic, messages, run_at).as_table(
        spark
    )


@job
def stream_publish(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Publish the order lines to a topic folder in the lake, then read back and decode this run's messages."""
    lake = Lake(spark, target_dir)
    topic = FolderTopic(lake.path(TOPIC_FOLDER))
    publish_orders(spark, source_dir, topic, lake.root, run_at)
    published = topic.sent(
        spark, run_name("lines", run_at), "line_no bigint, payload string"
    )
    fields = ("order_id", "order_city", "product_description", "sales", INGESTED_AT)
    return decode_published_messages(published, fields).withColumnRenamed(
        INGESTED_AT, "ingested_at"
    )


@job
def publish_order_files(
    spark: SparkSession,
    order_files: str,
    topic: Topic,
    dead_letter_topic: Topic,
    run_at: datetime = RUN_AT,
    encoding: str = ORDER_FILE_ENCODING,
) -> DataFrame:
    """Publish each order file record, route failures to the dead-letter topic, and return the sent and failed counts.

    A dead letter is a JSON object with the ``error``, the ``file_name`` and the record's ``index`` in its file.
    """
    run_id = run_name("files", run_at)
    messages = read_order_records(spark, order_files, encoding).select(
        "file_name",
        "record_index",
        col("record_no").alias("place"),
        time_literal(run_at).alias("sent_at"),
        encode_line(run_at, col("fields")).alias("payload"),
        when(
            col("malformed").isNotNull(),
            "The record has more or fewer fields than its header",
        ).alias("error"),
    )

    def send_dead_letters(failed: DataFrame) -> None:
        payload = to_json(
            struct("error", "file_name", col("record_index").alias("index"))
        )
        dead_letter_topic.send(
            failed.withColumn("payload", payload).drop("error"), run_id
        )

    return publish(topic, messages, run_id, send_dead_letters).as_table(spark)


def summarize_failures(failures: DataFrame) -> DataFrame:
    """Return each line's failure count and most frequent error, breaking ties by ascending error text."""
    error_counts = failures.groupBy("line_no", "error_text").agg(
        count("*").alias("times")
    )
    return error_counts.groupBy("line_no").agg(
        F.sum("times").alias("failure_count"),
        F.min(struct(-col("times"), "error_text"))["error_text"].alias("main_error"),
    )


def replay_lines(
    lake: Lake, topic: Topic, lines: DataFrame, replay_keys: DataFrame, run_at: datetime
) -> DataFrame:
    """Republish the lines in ``replay_keys`` that no earlier replay has sent, and return the full replay log.

    Delivery is at-least-once: a message is logged after it is sent, so a crash in between resends it. A line
    that the broker rejects again stays pending and is not dead-lettered again.
    """
    replay_log = lake.keyed_table("topics/replayed", ["line_no"])
    if increment := replay_log.last_increment() + 1:
        replay_keys = replay_keys.join(
            replay_log.read().filter("was_sent"), "line_no", "left_anti"
        )
    pending = to_messages(lines.join(replay_keys, "line_no", "left_semi"), run_at)
    messages = materialize(pending.withColumn("was_sent", topic.refusal().isNull()))
    topic.send(
        messages.filter("was_sent").drop("was_sent"),
        f"{run_name('replay', run_at)}-{increment}",
    )
    replay_log.append(increment, messages)
    return replay_log.read()


@job
def send_failure_replay(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    run_at: datetime = RUN_AT,
    topic: Topic | None = None,
) -> DataFrame:
    """Republish each failed order line once, based on the dead letters in the source and in the lake."""
    lake = Lake(spark, target_dir)
    lines = read_order_lines(spark, source_dir)
    failures = read_source(spark, source_dir, "send_failures")
    lake_failures = lake.append_table(SEND_FAILURES_TABLE)
    if lake_failures.has_increments():
        failures = failures.unionByName(lake_failures.read())
    failure_summary = materialize(summarize_failures(failures))
    messages = replay_lines(
        lake,
        topic or FolderTopic(lake.path(TOPIC_FOLDER)),
        lines,
        failure_summary,
        run_at,
    )
    fields = ("order_id", "order_item_id", "sales")
    was_sent = col("was_sent")
    outcome = (
        when(was_sent, "republished")
        .when(~was_sent, "refused")
        .otherwise("line_missing")
    )
    replayed = failure_summary.join(
        decode_published_messages(messages, fields), "line_no", "left"
    )
    return replayed.select(*failure_summary.columns, outcome.alias("outcome"), *fields)
