"""Consumers that monitor the order stream for late messages and data quality issues."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from quayside.functions.parsing import parse_timestamp
from quayside.jobs import job
from quayside.operators.running import preceding_max
from quayside.quality.rules import flag_violations
from quayside.quality.suites import ORDER_RULES
from quayside.session import run_in_parallel
from quayside.storage.lake import Lake
from quayside.storage.scratch import cached
from quayside.streaming.consumer import Consumer, OrderedConsumer
from quayside.streaming.messages import POSITION_COLUMNS, dead_letters, decode
from quayside.streaming.topics import Topic, resolve_order_topic

LATENESS_THRESHOLD = timedelta(hours=1)


class LateMessageMonitor(OrderedConsumer):
    """Copies messages to a side table when their order time lags their partition's maximum by more than the threshold.

    The only state kept between micro-batches is that maximum order time, one row per partition.
    """

    name = "late_messages"

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake, topic)
        self.late = self.append_table("late")
        self._newest = self.keyed_table("newest", ["topic_partition"], clustered=False)

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        event_times = decode(messages, ["order_id", "order_date_dateorders"]).select(
            *POSITION_COLUMNS,
            "order_id",
            parse_timestamp(col("order_date_dateorders")).alias("order_date"),
        )
        with cached(event_times):
            previous_max = self._newest.lookup(
                self._newest_per_partition(event_times), before=micro_batch_id
            )
            # Each partition's maximum from earlier micro-batches is added as a row with a null offset, which sorts first.
            combined = event_times.unionByName(previous_max, allowMissingColumns=True)
            lateness = col("newest_seen") - col("order_date")
            late_messages = (
                preceding_max(
                    combined,
                    ["topic_partition"],
                    "topic_offset",
                    "order_date",
                    "newest_seen",
                )
                .filter(lateness > lit(LATENESS_THRESHOLD))
                .withColumn("seconds_behind", lateness.cast("long"))
            )
            run_in_parallel(
                self.spark,
                lambda: self.late.append(micro_batch_id, late_messages),
                lambda: self._newest.fold(
                    micro_batch_id, event_times, self._newest_per_partition
                ),
            )

    def result(self) -> DataFrame:
        return self.late.read()

    @staticmethod
    def _newest_per_partition(event_times: DataFrame) -> DataFrame:
        return event_times.groupBy("topic_partition").agg(
            F.max("order_date").alias("order_date")
        )


class QualityMonitor(Consumer):
    """Classifies messages as accepted, rejected or undecodable using the order rules, and counts them per day."""

    name = "quality"

    def __init__(self, lake: Lake, topic: Topic):
        super().__init__(lake, topic)
        self.accepted = self.append_table("accepted")
        self.rejected = self.append_table("rejected")
        self.dead_letters = self.append_table("dead_letters")
        self.daily_counts = self.keyed_table("daily_counts", ["sent_day"])

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        rules = list(ORDER_RULES.values())
        decoded = decode(messages, sorted({rule.column for rule in rules}))
        is_decodable = col("decodable")
        is_valid = col("broken_rules").isNull()
        metric_conditions = {
            "message_count": lit(True),
            "undecodable": ~is_decodable,
            **{
                name: is_decodable & rule.is_broken()
                for name, rule in ORDER_RULES.items()
            },
            "rejected": is_decodable & ~is_valid,
            "accepted": is_decodable & is_valid,
        }
        with cached(flag_violations(decoded, rules)) as flagged:
            accepted = flagged.filter(metric_conditions["accepted"]).select(
                *messages.columns
            )
            rejected = flagged.filter(metric_conditions["rejected"]).select(
                *messages.columns, "broken_rules"
            )
            counts = flagged.select(
                to_date("sent_at").alias("sent_day"),
                *(
                    condition.cast("long").alias(name)
                    for name, condition in metric_conditions.items()
                ),
            )
            run_in_parallel(
                self.spark,
                lambda: self.accepted.append(micro_batch_id, accepted),
                lambda: self.rejected.append(micro_batch_id, rejected),
                lambda: self.dead_letters.append(micro_batch_id, dead_letters(flagged)),
                lambda: self.daily_counts.fold(
                    micro_batch_id, counts, self._sum_per_day
                ),
            )

    def result(self) -> DataFrame:
        return self.daily_counts.read()

    @staticmethod
    def _sum_per_day(counts: DataFrame) -> DataFrame:
        return counts.groupBy("sent_day").sum().toDF(*counts.columns)


@job
def stream_late_messages(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Report messages that are more than an hour behind the latest order time seen in their partition."""
    return LateMessageMonitor(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()


@job
def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Validate the stream against the order rules, quarantine invalid messages, and return daily counts."""
    return QualityMonitor(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic)
    ).catch_up()
