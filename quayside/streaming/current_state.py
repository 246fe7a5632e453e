"""Consumers that maintain one current row per order or per line item.

State lives in a keyed table rather than a watermarked state store: a duplicate may arrive days later,
and a late message may still be the earliest or the latest for its key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quayside.jobs import job
from quayside.storage.increments import KeyedTable
from quayside.storage.lake import Lake
from quayside.streaming.consumer import Consumer
from quayside.streaming.messages import (
    MESSAGE_SORT_COLUMNS,
    decode,
    get_earliest_messages,
)
from quayside.streaming.topics import Topic, resolve_order_topic


def _filter_earlier_than_stored(candidates: DataFrame, held: DataFrame) -> DataFrame:
    stored = held.select(
        col("order_id").alias("rival"),
        struct(*MESSAGE_SORT_COLUMNS).alias("rival_place"),
    )
    is_duplicate = (col("order_id") == col("rival")) & (
        struct(*MESSAGE_SORT_COLUMNS) >= col("rival_place")
    )
    return candidates.join(stored, is_duplicate, "left_anti")


def merge_first_messages(
    orders: KeyedTable, messages: DataFrame, micro_batch_id: int, fields: Sequence[str]
) -> DataFrame:
    """Upsert each order's earliest message into ``orders`` and return the rows this micro-batch wrote.

    These are the new orders, plus the few whose incoming message is earlier than the stored one.
    """
    return orders.merge(
        micro_batch_id,
        get_earliest_messages(messages, "order_id", fields),
        _filter_earlier_than_stored,
    )


class OrderDeduplicator(Consumer):
    """Deduplicates orders across batches and partitions, keeping the earliest message of each."""

    name = "unique_orders"
    fields = ("order_item_id", "order_customer_id", "order_status", "sales")

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake, topic)
        self.orders = self.keyed_table("orders", ["order_id"])

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        merge_first_messages(self.orders, messages, micro_batch_id, self.fields)

    def result(self) -> DataFrame:
        return self.orders.read().withColumnRenamed("order_customer_id", "customer_id")


class ItemStatus(Consumer):
    """Tracks each line item's latest message, first send time and message count."""

    name = "item_status"
    fields = ("order_id", "order_status", "sales")

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake, topic)
        self.items = self.keyed_table("items", ["order_item_id"])

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        decoded = decode(messages, ["order_item_id", *self.fields])
        states = decoded.dropna(subset="order_item_id").select(
            "order_item_id",
            struct(*MESSAGE_SORT_COLUMNS, *self.fields).alias("last"),
            col("sent_at").alias("first_sent_at"),
            lit(1).alias("message_count"),
        )
        self.items.fold(micro_batch_id, states, self._combine)

    def result(self) -> DataFrame:
        return self.items.read().select(
            "order_item_id",
            *(f"last.{name}" for name in self.fields),
            "first_sent_at",
            col("last.sent_at").alias("updated_at"),
            "message_count",
        )

    @staticmethod
    def _combine(states: DataFrame) -> DataFrame:
        return states.groupBy("order_item_id").agg(
            F.max("last").alias("last"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.sum("message_count").alias("message_count"),
        )


@job
def stream_unique_orders(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Deduplicate streamed orders across all partitions, with no limit on how late a duplicate can arrive."""
    return OrderDeduplicator(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()


@job
def stream_item_status_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Upsert streamed corrections into a table of each line item's current status."""
    return ItemStatus(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()
