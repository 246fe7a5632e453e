"""Batch reports that check the topic for schema drift and reconcile it with the daily files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lower,
    map_keys,
    sort_array,
    struct,
    when,
)

from quayside.functions.parsing import parse_date, parse_timestamp
from quayside.functions.text import clean_name_column
from quayside.jobs import job
from quayside.operators.dedup import keep_first
from quayside.operators.partitioning import spread
from quayside.sources.tables import read_order_lines
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialize
from quayside.streaming.messages import (
    FIELD_TO_PAYLOAD_KEY,
    POSITION_COLUMNS,
    decode_payload_as_map,
    get_earliest_messages,
)
from quayside.streaming.topics import Topic, resolve_order_topic


def _scan(spark: SparkSession, source_dir: str, topic: Topic | None) -> DataFrame:
    return spread(resolve_order_topic(source_dir, topic).scan(spark), *POSITION_COLUMNS)


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Return the frequency, first and last timestamps and normalized name of each key in the decodable messages."""
    # Nearly all messages have the same keys, so aggregate by key set before exploding.
    key_set_stats = materialize(
        decode_payload_as_map(messages)
        .filter(col("body").isNotNull())
        .groupBy(sort_array(map_keys("body")).alias("keys"))
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
    )
    field_stats = (
        key_set_stats.withColumn("field_name", explode(array_distinct("keys")))
        .groupBy("field_name", clean_name_column("field_name").alias("clean_name"))
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
        )
    )
    return field_stats.select(
        "field_name",
        "clean_name",
        "message_count",
        (key_set_stats.agg(F.sum("messages")).scalar() - col("message_count")).alias(
            "missing_count"
        ),
        "first_sent_at",
        "last_sent_at",
        col("field_name").isin(*FIELD_TO_PAYLOAD_KEY.values()).alias("is_expected"),
        (count("*").over(Window.partitionBy(lower("clean_name"))) > 1).alias(
            "name_collides"
        ),
    )


def join_lines_and_messages(
    lines: DataFrame, messages: DataFrame, key: str, fields: tuple[str, ...]
) -> DataFrame:
    """Full outer join the first line (``file`` struct) and first message (``topic`` struct) per non-null ``key``."""
    file_df = keep_first(lines.dropna(subset=key), [key], ["line_no"]).select(
        key, struct(*fields).alias("file")
    )
    topic_df = get_earliest_messages(messages, key, fields).select(
        key, struct(*fields).alias("topic")
    )
    return file_df.join(topic_df, key, "full")


def compare_items(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each line item with both sources' values and an ``outcome``: same, different, file_only or topic_only."""
    compared_fields = ("order_id", "order_status", "sales")
    file, topic = (
        struct(*(f"{side}.{name}" for name in compared_fields))
        for side in ("file", "topic")
    )
    outcome = (
        when(col("topic").isNull(), "file_only")
        .when(col("file").isNull(), "topic_only")
        .when(file == topic, "same")
        .otherwise("different")
    )
    order_day = parse_date(coalesce("file", "topic")["order_date_dateorders"])
    items = join_lines_and_messages(
        lines, messages, "order_item_id", (*compared_fields, "order_date_dateorders")
    )
    return items.withColumns({"order_day": order_day, "outcome": outcome})


def unify_orders(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Merge the orders from both sources. For an order in both, the file values take precedence, even if null."""
    fields = (
        "order_customer_id",
        "order_status",
        "order_region",
        "sales",
        "order_date_dateorders",
    )
    seen_in = (
        when(col("topic").isNull(), "file")
        .when(col("file").isNull(), "topic")
        .otherwise("both")
    )
    order = coalesce("file", "topic")
    return join_lines_and_messages(lines, messages, "order_id", fields).select(
        "order_id",
        seen_in.alias("seen_in"),
        order["order_customer_id"].alias("customer_id"),
        *(
            order[name].alias(name)
            for name in ("order_status", "order_region", "sales")
        ),
        parse_timestamp(order["order_date_dateorders"]).alias("order_date"),
    )


@job
def message_field_census(
    spark: SparkSession, source_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Detect schema drift on the topic: unexpected keys, missing keys and column name collisions."""
    return profile_payload_keys(_scan(spark, source_dir, topic))


@job
def stream_batch_reconciliation(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Reconcile daily items and sales between the files and the topic, and save mismatched or missing items."""
    items = materialize(
        compare_items(
            read_order_lines(spark, source_dir), _scan(spark, source_dir, topic)
        )
    )
    Lake(spark, target_dir).replace(
        "reports/differing_items", items.filter(col("outcome") != "same")
    )
    return items.groupBy("order_day", "outcome").agg(
        count("*").alias("item_count"),
        F.sum("file.sales").alias("file_sales"),
        F.sum("topic.sales").alias("topic_sales"),
    )


@job
def unified_orders(
    spark: SparkSession, source_dir: str, topic: Topic | None = None
) -> DataFrame:
    """List the orders from the daily files, plus those that have so far appeared only in the stream."""
    return unify_orders(
        read_order_lines(spark, source_dir), _scan(spark, source_dir, topic)
    )
