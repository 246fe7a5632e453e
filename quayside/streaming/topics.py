"""Topics for order messages, backed by Kafka or by a directory of Parquet files.

Both expose messages as ``(topic_partition, topic_offset, sent_at, payload)``. Per-trigger limits scale with the
cluster size, so that no single micro-batch has to process or retry an entire backlog.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    format_string,
    lag,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StructType

from quayside.schemas import SOURCE_SCHEMAS
from quayside.sources.tables import source_path
from quayside.storage import files

_LOG_SCHEMA = SOURCE_SCHEMAS["order_messages"]

BYTES_PER_CORE_AND_TRIGGER = 32 * 2**20
MESSAGES_PER_CORE_AND_TRIGGER = 200_000

# Payloads repeat the same keys, which zstd compresses well. Row groups aren't splittable, so keep them small.
_LOG_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 2**20)}

# Kafka's default max.request.size, and an allowance for each payload's framing and header overhead.
_KAFKA_REQUEST_BYTES = 2**20
_KAFKA_FRAMING_BYTES = 1024


class Topic(ABC):
    """An append-only message log that supports batch and streaming reads."""

    @abstractmethod
    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    @abstractmethod
    def subscribe(self, spark: SparkSession, in_order: bool = False) -> DataFrame:
        """Stream messages from the earliest offset. With ``in_order``, micro-batch boundaries respect offset order."""

    @abstractmethod
    def send(self, messages: DataFrame, run_id: str) -> None:
        """Publish a run's ``(place, sent_at, payload)`` rows as unkeyed messages.

        ``place`` is a unique integer sequence number that orders the messages. Any additional columns identify a
        message's origin and become its headers.
        """

    def refusal(self) -> Column:
        """Return the reason the topic would reject a ``payload``, or null if it would be accepted."""
        return lit(None).cast("string")


def _header_columns(messages: DataFrame) -> list[str]:
    return messages.drop("place", *_LOG_SCHEMA.names).columns


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files, which are consumed oldest first.

    Each send atomically commits one subdirectory, named after the next available offset and the run ID. Offsets
    within a send are determined solely by ``place``. Sends are idempotent: a rerun skips messages it already sent.
    """

    path: str
    max_bytes_per_trigger: int | None = None

    def scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_LOG_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(self, spark: SparkSession, in_order: bool = False) -> DataFrame:
        reader = spark.readStream.schema(_LOG_SCHEMA)
        max_bytes = (
            self.max_bytes_per_trigger
            or BYTES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
        )
        if (
            not in_order
            or files.total_bytes(spark, self.path) > max_bytes
            and self._files_follow_offsets(spark)
        ):
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(
            to_stream_path(spark, self.path), recursiveFileLookup=True
        )

    def sent(
        self, spark: SparkSession, run_id: str, schema: StructType | str
    ) -> DataFrame:
        """Read the messages already sent by a run using ``schema``, which may include header columns."""
        run_paths = (
            f"{self.path}/{end_offset}_{name}"
            for end_offset, name in self._sends(spark)
            if name == run_id
        )
        return spark.read.schema(schema).parquet(*run_paths)

    def send(self, messages: DataFrame, run_id: str) -> None:
        spark = messages.sparkSession
        offset_shift = 0
        next_offset = 0
        if commits := self._sends(spark):
            header_schema = messages.select(_header_columns(messages)).schema
            messages = messages.join(
                self.sent(spark, run_id, header_schema),
                header_schema.names,
                "left_anti",
            )
            if (min_sequence := messages.agg(F.min("place")).first()[0]) is None:
                return
            offset_shift = (next_offset := max(commits)[0]) - min_sequence
        position = {
            "topic_partition": lit(0).cast("long"),
            "topic_offset": col("place").cast("long") + offset_shift,
        }
        observation = Observation()
        staging_dir = files.TemporaryFolder(spark, f"{self.path}/_drafts")
        end_offset = coalesce(F.max("topic_offset") + 1, lit(next_offset)).alias("end")
        records = (
            messages.withColumns(position)
            .drop("place")
            .observe(observation, end_offset)
        )
        records.write.options(**_LOG_FILE_OPTIONS).parquet(
            staging_dir.path, mode="append"
        )
        staging_dir.keep_as(f"{self.path}/{observation.get['end']}_{run_id}")

    def _sends(self, spark: SparkSession) -> list[tuple[int, str]]:
        name_parts = (
            name.partition("_") for name in files.list_names(spark, self.path)
        )
        return [
            (int(offset), run_id)
            for offset, _, run_id in name_parts
            if offset.removeprefix("-").isdigit()
        ]

    def _files_follow_offsets(self, spark: SparkSession) -> bool:
        """Return whether, per partition, each file's offsets exceed those of all other files at least as old."""
        offset_ranges = (
            self.scan(spark)
            .groupBy(
                "topic_partition",
                "_metadata.file_modification_time",
                "_metadata.file_path",
            )
            .agg(
                F.min("topic_offset").alias("lowest"),
                F.max("topic_offset").alias("highest"),
            )
        )
        window = Window.partitionBy("topic_partition").orderBy(
            "file_modification_time", desc("lowest")
        )
        return (
            offset_ranges.withColumn("reached", lag("highest").over(window))
            .filter("lowest <= reached")
            .isEmpty()
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Spark's Kafka connector must be on the classpath; ``options`` are passed to it.

    Kafka assigns partitions and offsets. Sends are not idempotent: a rerun publishes its messages again.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def scan(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", subscribe=self.name, **self._options())
        )

    def subscribe(self, spark: SparkSession, in_order: bool = False) -> DataFrame:
        max_offsets = (
            MESSAGES_PER_CORE_AND_TRIGGER * spark.sparkContext.defaultParallelism
        )
        options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(max_offsets),
            **self._options(),
        }
        return from_kafka_records(
            spark.readStream.load(format="kafka", subscribe=self.name, **options)
        )

    def send(self, messages: DataFrame, run_id: str) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", topic=self.name, **self._options()
        )

    def refusal(self) -> Column:
        limit = int(self.options.get("kafka.max.request.size", _KAFKA_REQUEST_BYTES))
        size = octet_length("payload") + _KAFKA_FRAMING_BYTES
        return when(
            size > limit,
            format_string(f"A request of %d bytes exceeds the limit of {limit}", size),
        )

    def _options(self) -> dict[str, str]:
        # Split a hot partition's offset range across multiple tasks.
        max_records = str(MESSAGES_PER_CORE_AND_TRIGGER)
        return {
            "kafka.bootstrap.servers": self.servers,
            "maxRecordsPerPartition": max_records,
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, with UTC timestamps regardless of the session time zone."""
    sent_at = expr(
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(timestamp) * INTERVAL '0.000001' SECOND"
    )
    messages = records.select(
        col("partition").cast("long"), "offset", sent_at, col("value").cast("string")
    )
    return messages.toDF(*_LOG_SCHEMA.names)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the ``value`` and ``headers`` columns expected by the Kafka sink."""
    headers = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _header_columns(messages)
    )
    return messages.select(
        col("payload").alias("value"), array(*headers).alias("headers")
    )


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path the file stream source accepts, converting a single file to a glob that matches only that file."""
    return f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path


def resolve_order_topic(source_dir: str, topic: Topic | None = None) -> Topic:
    """Return ``topic`` if given, otherwise a topic backed by the ``order_messages`` source table."""
    return topic or FolderTopic(source_path(source_dir, "order_messages"))
