"""Base classes for checkpointed streaming consumers that write each micro-batch idempotently."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.partitioning import spread, wide_rows
from quayside.session import run_in_parallel
from quayside.storage import files
from quayside.storage.increments import AppendTable, KeyedTable
from quayside.storage.lake import Lake
from quayside.streaming.messages import POSITION_COLUMNS
from quayside.streaming.topics import Topic


class Consumer(ABC):
    """A streaming job that stores its tables and checkpoint under ``streams/<name>`` in a lake.

    ``delivery`` is the micro-batch ID. Spark replays an incomplete micro-batch with the same ID and messages,
    and each table commits an ID only once, so a restart neither loses nor duplicates rows.
    """

    name: ClassVar[str]
    record_key: ClassVar[tuple[str, ...]] = POSITION_COLUMNS

    def __init__(self, lake: Lake, topic: Topic):
        self.lake = lake
        self.spark = lake.spark
        self.topic = topic

    @abstractmethod
    def process(self, batch_df: DataFrame, delivery: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def source(self) -> DataFrame:
        """Return the streaming DataFrame to consume."""
        return self.topic.subscribe(self.spark)

    def deliver(self, batch_df: DataFrame, delivery: int) -> None:
        """Handle one micro-batch as the ``foreachBatch`` callback."""
        self.process(spread(batch_df, *self.record_key), delivery)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        stream_dir = self.lake.path(f"streams/{self.name}")
        entries = files.list_names(self.spark, stream_dir)
        if entries and "checkpoint" not in entries:
            raise RuntimeError(
                f"{stream_dir} has tables but no checkpoint; new deliveries would be taken for replays"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source()
            .writeStream.foreachBatch(self.deliver)
            .option("checkpointLocation", f"{stream_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, every: str | None = None) -> None:
        """Call :meth:`start` and await termination. Large micro-batches use more tasks rather than larger ones."""
        with wide_rows(self.spark):
            self.start(every).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Consume all messages that arrived since the last run, and return the result."""
        self.run()
        return self.result()

    def append_table(self, table: str) -> AppendTable:
        """Return a handle to one of the job's append-only tables."""
        return self.lake.append_table(f"streams/{self.name}/{table}")

    def keyed_table(
        self, table: str, keys: Sequence[str], clustered: bool = True
    ) -> KeyedTable:
        """Return a handle to one of the job's upsert tables."""
        return self.lake.keyed_table(f"streams/{self.name}/{table}", keys, clustered)


class OffsetRegressionError(Exception):
    """Raised when an offset is at or below the highest offset already consumed from its partition."""


class OrderedConsumer(Consumer):
    """A consumer that fails on out-of-order offsets, since they would invalidate its earlier output."""

    def source(self) -> DataFrame:
        return self.topic.subscribe(self.spark, in_order=True)

    def deliver(self, batch_df: DataFrame, delivery: int) -> None:
        offsets = self.keyed_table("offsets", ["topic_partition"])
        by_partition = batch_df.groupBy("topic_partition")
        if offsets.has_increments(before=delivery):
            min_df = by_partition.agg(F.min("topic_offset").alias("lowest"))
            if (
                late := min_df.join(offsets.read(before=delivery), "topic_partition")
                .filter("lowest <= reached")
                .first()
            ):
                raise OffsetRegressionError(
                    f"Partition {late.topic_partition} delivered offset {late.lowest} after {late.reached}. "
                    "Consume the log again into a new lake"
                )
        process_batch = super().deliver
        run_in_parallel(
            self.spark,
            lambda: process_batch(batch_df, delivery),
            lambda: offsets.append(
                delivery, by_partition.agg(F.max("topic_offset").alias("reached"))
            ),
        )
