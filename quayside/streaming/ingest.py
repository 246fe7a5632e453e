"""Consumers that ingest orders into the stream table and route undecodable messages to a dead-letter table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, rank, to_date

from quayside.functions.dates import time_literal, utc_now
from quayside.jobs import job
from quayside.operators.dedup import keep_first
from quayside.operators.joins import lookup_join
from quayside.session import run_in_parallel
from quayside.storage.lake import Lake
from quayside.storage.scratch import cached
from quayside.streaming.consumer import Consumer, OrderedConsumer
from quayside.streaming.messages import (
    ENVELOPE_COLUMNS,
    INGESTED_AT,
    POSITION_COLUMNS,
    dead_letters,
    decode,
    with_extra_fields,
)
from quayside.streaming.topics import Topic, resolve_order_topic

BATCH_SIZE = 100
BATCH_KEY = ("topic_partition", "batch_no")
_BATCH_ORDER_KEY = (*BATCH_KEY, "order_id")


def batch_no() -> Column:
    """Return the batch number. A batch spans ``BATCH_SIZE`` offsets of a partition, regardless of micro-batch boundaries."""
    return expr(
        f"(topic_offset - pmod(topic_offset, {BATCH_SIZE})) div {BATCH_SIZE}"
    ).alias("batch_no")


class OrderIngest(OrderedConsumer):
    """Appends the first message per order and batch to the stream table, with declared and extra fields.

    Only a partition's latest batch can still receive messages. The order ids seen in these few open batches are kept
    as state between micro-batches, so deduplication never scans the stream table.
    """

    name = "ingest"

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake, topic)
        self.orders = self.append_table("orders")
        self.dead_letters = self.append_table("dead_letters")
        self._open_batches = self.append_table("open_batches")

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        # Decode only the order id up front; the other fields are decoded after deduplication.
        # Dead letters are written in a separate pass, because a cache would hold every payload uncompressed.
        decoded = decode(messages, ["order_id"])
        deduped = keep_first(
            decoded.filter("decodable").select("*", batch_no()),
            _BATCH_ORDER_KEY,
            ["topic_offset"],
        )
        if micro_batch_id:
            seen_keys = self._open_batches.read_increments(
                micro_batch_id - 1, micro_batch_id
            ).select(*_BATCH_ORDER_KEY)
            deduped = lookup_join(
                deduped, seen_keys, _BATCH_ORDER_KEY, "left_anti", match_nulls=True
            )
        rows = decode(
            with_extra_fields(deduped.select(*ENVELOPE_COLUMNS, "batch_no", "payload"))
        ).withColumns(
            {
                "sent_day": to_date("sent_at"),
                "stream_processed_at": time_literal(utc_now()),
            }
        )
        written, _ = run_in_parallel(
            self.spark,
            lambda: self.orders.append(
                micro_batch_id, rows.drop("decodable", "payload")
            ),
            lambda: self.dead_letters.append(micro_batch_id, dead_letters(decoded)),
        )
        keys = written.select(*_BATCH_ORDER_KEY)
        self._open_batches.append(
            micro_batch_id,
            self._in_newest_batches(keys.union(seen_keys) if micro_batch_id else keys),
        )

    def result(self) -> DataFrame:
        return self.orders.read()

    @staticmethod
    def _in_newest_batches(keys: DataFrame) -> DataFrame:
        batch_rank = rank().over(
            Window.partitionBy("topic_partition").orderBy(desc("batch_no"))
        )
        return keys.withColumn("age", batch_rank).filter("age = 1").drop("age")


class DeadLetterSplitter(Consumer):
    """Passes decodable messages through unchanged and routes the rest to a dead-letter table for inspection."""

    name = "split"

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake, topic)
        self.decodable = self.append_table("decodable")
        self.dead_letters = self.append_table("dead_letters")

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        with cached(decode(messages, [])) as decoded:
            run_in_parallel(
                self.spark,
                lambda: self.decodable.append(
                    micro_batch_id, decoded.filter("decodable").drop("decodable")
                ),
                lambda: self.dead_letters.append(micro_batch_id, dead_letters(decoded)),
            )

    def result(self) -> DataFrame:
        return self.dead_letters.read()


@job
def stream_order_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Append new messages to the stream table, deduplicating orders within each batch of 100 offsets."""
    orders = OrderIngest(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()
    return orders.select(
        *POSITION_COLUMNS,
        "batch_no",
        "order_id",
        "order_item_id",
        col("order_customer_id").alias("customer_id"),
        "order_status",
        "sales",
        col("order_date_dateorders").alias("order_date_text"),
        col(INGESTED_AT).alias("ingested_at"),
        "stream_processed_at",
    )


@job
def consume_orders(
    spark: SparkSession, topic: Topic, target_dir: str, every: str = "1 minute"
) -> DataFrame:
    """Continuously append a topic's messages to the stream table until the application is stopped."""
    consumer = OrderIngest(Lake(spark, target_dir), topic)
    consumer.run(every)
    return consumer.result()


@job
def stream_dead_letters(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Route undecodable messages to the dead-letter table and return them with the failure reason."""
    return DeadLetterSplitter(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()
