"""Consumers that join the order stream to batch tables and to the returns stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, to_date

from quayside.functions.dates import days_apart
from quayside.functions.parsing import parse_date
from quayside.jobs import job
from quayside.models.silver import first_records
from quayside.operators.joins import find_hot_keys, lookup_join, salted_join
from quayside.session import run_in_parallel
from quayside.sources.rates import FALLBACK_RATES, read_documents
from quayside.sources.tables import ORDERS, RETURNS, read_order_lines, source_path
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialize, materialized
from quayside.streaming.consumer import Consumer
from quayside.streaming.current_state import merge_first_messages
from quayside.streaming.messages import ENVELOPE_COLUMNS, POSITION_COLUMNS, decode
from quayside.streaming.topics import Topic, resolve_order_topic, to_stream_path

RETURN_WINDOW_DAYS = 30


def compute_customer_metrics(lines: DataFrame) -> DataFrame:
    """Compute each customer's order count, lifetime sales and latest segment from the daily files."""
    orders = first_records(ORDERS, lines.filter(col("order_id").isNotNull()))
    return orders.groupBy("order_customer_id").agg(
        count("*").alias("customer_orders"),
        F.sum("sales").alias("lifetime_sales"),
        max_by("customer_segment", "line_no").alias("customer_segment"),
    )


class OrderEnrichment(Consumer):
    """Appends each decodable message, enriched with customer metrics and sales converted at that day's exchange rates.

    The static side of the joins is materialized at construction, so micro-batches don't recompute it.
    """

    name = "enrichment"
    currencies = ("GBP", "EUR")

    def __init__(
        self, lake: Lake, topic: Topic, lines: DataFrame, rate_documents: DataFrame
    ):
        super().__init__(lake, topic)
        self.enriched = self.append_table("orders")
        rates = rate_documents.select(
            "run_date", *(col("rates")[code].alias(code) for code in self.currencies)
        )
        self._rates, self._customers, self._resellers = run_in_parallel(
            self.spark,
            lambda: materialize(rates),
            lambda: materialize(compute_customer_metrics(lines)),
            lambda: find_hot_keys(lines, "order_customer_id"),
        )

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        decoded = decode(messages, ["order_id", "order_customer_id", "sales"]).filter(
            "decodable"
        )
        with_rates = lookup_join(
            decoded.withColumn("run_date", to_date("sent_at")),
            self._rates,
            ["run_date"],
        )
        converted_values = (
            (col("sales") * coalesce(code, lit(FALLBACK_RATES[code]))).alias(
                f"order_value_{code.lower()}"
            )
            for code in self.currencies
        )
        enriched = salted_join(
            with_rates,
            self._customers,
            "order_customer_id",
            self._resellers,
            row_id=POSITION_COLUMNS,
        ).select(
            *POSITION_COLUMNS,
            "order_id",
            col("order_customer_id").alias("customer_id"),
            "sales",
            *converted_values,
            "customer_orders",
            "lifetime_sales",
            "customer_segment",
        )
        self.enriched.append(micro_batch_id, enriched)

    def result(self) -> DataFrame:
        return self.enriched.read()


class ReturnMatching(Consumer):
    """Joins returns to orders, regardless of which arrives first or how late the other is.

    Both streams feed one query, so they share a checkpoint. A return is matched on arrival and again
    whenever its order's earliest message is upserted; a later match overwrites the earlier one.
    """

    name = "return_matching"
    record_key = (*POSITION_COLUMNS, "return_id")

    def __init__(self, lake: Lake, topic: Topic, returns_stream: DataFrame):
        super().__init__(lake, topic)
        self.returns_stream = returns_stream
        self.orders = self.keyed_table("orders", ["order_id"])
        self.returns = self.keyed_table("returns", ["order_id", "return_id"])
        self.pairs = self.keyed_table("pairs", ["return_id"])

    def source(self) -> DataFrame:
        return (
            super().source().unionByName(self.returns_stream, allowMissingColumns=True)
        )

    def process(self, messages: DataFrame, micro_batch_id: int) -> None:
        order_messages = messages.filter(col("return_id").isNull()).select(
            *ENVELOPE_COLUMNS, "payload"
        )
        valid_returns = messages.select(
            "return_id",
            "order_id",
            parse_date(col("return_date")).alias("return_day"),
            "refund_amount",
        ).dropna(subset=["return_id", "order_id", "return_day"])
        upserted_orders, new_returns = run_in_parallel(
            self.spark,
            lambda: merge_first_messages(
                self.orders,
                order_messages,
                micro_batch_id,
                ("order_date_dateorders", "sales"),
            ),
            lambda: self.returns.append(micro_batch_id, valid_returns.distinct()),
        )
        if not self.pairs.has_increments(before=micro_batch_id):
            self.pairs.append(micro_batch_id, self._pair(new_returns, upserted_orders))
            return
        stored_returns = self.returns.lookup(
            upserted_orders, before=micro_batch_id, on=["order_id"]
        )
        with materialized(
            new_returns.unionByName(stored_returns).distinct()
        ) as returns_to_match:
            orders = self.orders.lookup(
                returns_to_match.select("order_id").distinct(),
                before=micro_batch_id + 1,
            )
            self.pairs.append(micro_batch_id, self._pair(returns_to_match, orders))

    def result(self) -> DataFrame:
        return self.pairs.read().filter(
            col("days_after_order").between(0, RETURN_WINDOW_DAYS)
        )

    @staticmethod
    def _pair(returns: DataFrame, orders: DataFrame) -> DataFrame:
        parsed_orders = orders.select(
            "order_id",
            parse_date(col("order_date_dateorders")).alias("order_day"),
            "sales",
        )
        return lookup_join(returns, parsed_orders, ["order_id"], "inner").select(
            "return_id",
            "order_id",
            "order_day",
            "return_day",
            days_apart("return_day", "order_day").alias("days_after_order"),
            "sales",
            "refund_amount",
        )


@job
def stream_order_enrichment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Enrich each streamed order line with that day's exchange rates and the customer's lifetime metrics."""
    lines = read_order_lines(spark, source_dir)
    rate_documents = read_documents(spark, source_dir)
    return OrderEnrichment(
        Lake(spark, target_dir),
        resolve_order_topic(source_dir, topic),
        lines,
        rate_documents,
    ).catch_up()


@job
def stream_return_matching(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Join streamed returns to streamed orders placed up to 30 days earlier."""
    returns = spark.readStream.schema(RETURNS.schema).parquet(
        to_stream_path(spark, source_path(source_dir, RETURNS.source))
    )
    return ReturnMatching(
        Lake(spark, target_dir), resolve_order_topic(source_dir, topic), returns
    ).catch_up()
