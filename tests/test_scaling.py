"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from quayside.analytics.complaints import attribute_to_orders
from quayside.analytics.customers import with_customer_versions
from quayside.analytics.inputs import read_all_orders
from quayside.defaults import RUNS
from quayside.jobs import discover_jobs
from quayside.ml import recommendations
from quayside.models import marts
from quayside.operators import joins
from quayside.operators.joins import lookup_join, salted_join
from quayside.operators.running import running_total
from quayside.sources.tables import deliveries, read_order_lines
from quayside.streaming.current_state import OrderDeduplicator
from quayside.streaming.messages import get_earliest_messages
from quayside.streaming.topics import resolve_order_topic

ROWS = 300_000
REPORTS = [
    job
    for job in discover_jobs().values()
    if job.__module__.startswith("quayside.analytics")
]


def plan_of(rows):
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def largest_task_share(rows):
    partition_stats = (
        rows.groupBy(spark_partition_id())
        .agg(count("*"), *map(F.max, rows.columns))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.fixture
def skewed(spark, settings):
    """Disable auto-broadcast and partition coalescing, and return a DataFrame where a third of the rows have key 0."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, ROWS, numPartitions=8).withColumn("key", key)


def test_chained_lookup_joins_to_aggregates_split_hot_key(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    assert largest_task_share(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert (
        largest_task_share(
            lookup_join(lookup_join(skewed, counts_df, ["key"]), min_ids_df, ["key"])
        )
        < 0.1
    )


def test_salted_join_distributes_hot_key_without_aqe(skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert (
        largest_task_share(
            salted_join(skewed, skewed.groupBy("key").count(), "key", [0], ["id"])
        )
        < 0.2
    )


def test_customer_and_recommendation_joins_avoid_partition_skew(
    skewed, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    task_shares = []

    def lookup_join_spy(rows, lookup, on, *args, **kwargs):
        joined_df = lookup_join(rows, lookup, on, *args, **kwargs)
        if {"customer_id", "page"} & set(on):
            task_shares.append(largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(joins, "lookup_join", lookup_join_spy)
    monkeypatch.setattr(recommendations, "lookup_join", lookup_join_spy)
    date_columns = ("order_date", "order_day", "complaint_day", "valid_from")
    other_columns = (
        "order_id",
        "complaint_id",
        "line_no",
        "shipping_delay_days",
        "customer_segment",
        "city",
        "country",
    )
    orders_df = skewed.where("id < 9000").select(
        col("key").cast("string").alias("customer_id"),
        *(lit(RUNS[0].date()).alias(name) for name in date_columns),
        *(col("id").alias(name) for name in other_columns),
    )
    history_df = orders_df.dropDuplicates(["customer_id"]).withColumn(
        "valid_to", lit(RUNS[1].date())
    )
    with_customer_versions(orders_df, history_df, ["0"])
    attribute_to_orders(
        orders_df.select("complaint_id", "customer_id", "complaint_day"), orders_df
    )
    recommendations.recommend(
        orders_df.selectExpr(
            "customer_id", "order_id % 50 AS product_id", "'a' AS category_name"
        )
    )
    assert len(task_shares) == 4 and max(task_shares) < 0.2


@pytest.mark.parametrize("mart", [marts.dim_customers, marts.fct_orders])
def test_customer_mart_scans_and_deduplicates_order_lines_once(
    spark, hostile, monkeypatch, mart
):
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, rows):
        write_plans.append(plan_of(rows))
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    mart(spark, hostile)
    plan_text = "".join(write_plans)
    assert (
        plan_text.count("order_lines.parquet")
        == plan_text.count("row_number(), 1, Partial")
        == 1
    )


def test_running_total_distributes_hot_key(skewed):
    assert (
        largest_task_share(running_total(skewed, ["key"], ["id"], lit(1), "total"))
        < 0.2
    )


def test_deduplication_limits_rows_before_shuffle_and_prunes_columns(spark, sample):
    plan = plan_of(read_all_orders(spark, sample).select("sales"))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "ReadSchema: struct<line_no:bigint,order_id:string,sales:double>" in plan


def test_micro_batch_processing_uses_aqe(lake, hostile):
    class PlanCapturingConsumer(OrderDeduplicator):
        def process(self, messages_df, delivery):
            self.plan = plan_of(get_earliest_messages(messages_df, "order_id", []))

    consumer = PlanCapturingConsumer(lake, resolve_order_topic(hostile))
    consumer.start().awaitTermination()
    assert "AdaptiveSparkPlan" in consumer.plan


def test_delivery_date_filter_is_pushed_down(spark, sample):
    _, second_delivery_df = list(deliveries(read_order_lines(spark, sample), RUNS))[1]
    assert (
        "GreaterThan(file_date,2023-07-01), LessThanOrEqual(file_date,2024-01-01)"
        in plan_of(second_delivery_df)
    )


def test_lookup_key_range_is_pushed_down(spark, lake):
    table = lake.keyed_table("t", ["id"])
    table.append(0, spark.range(100))
    assert "GreaterThanOrEqual(id,40),LessThanOrEqual(id,49)" in plan_of(
        table.lookup(spark.range(40, 50), before=1)
    )


def test_payload_is_parsed_once_when_filtered(spark, sample):
    orders_df = get_earliest_messages(
        resolve_order_topic(sample).scan(spark), "order_id", ["sales", "order_status"]
    )
    assert plan_of(orders_df.where("sales > 0")).count("from_json") == 1


@pytest.mark.parametrize("report", REPORTS)
def test_reports_have_no_cross_joins_or_python_udfs(spark, hostile, report):
    plan = plan_of(report(spark, hostile))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
