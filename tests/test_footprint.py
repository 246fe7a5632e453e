"""Test the jobs' write behavior and per-task data volume."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, sha2, spark_partition_id

from quayside.defaults import RUN_AT
from quayside.models import marts, silver, staging
from quayside.models.bronze import load_bronze
from quayside.operators import partitioning
from quayside.operators.partitioning import WIDE_SPLIT_BYTES, wide_rows
from quayside.plans import refresh
from quayside.plans.dashboards import dashboard_extracts
from quayside.plans.incremental import silver_orders_incremental
from quayside.plans.landing import landing_report
from quayside.plans.order_file_load import load_order_files
from quayside.plans.stream_refresh import stream_refresh
from quayside.plans.warehouse_load import row_count_audit, warehouse_raw_reload
from quayside.quality.model_tests import model_tests
from quayside.sources.origins import SourceConfig
from quayside.sources.tables import ORDERS, read_order_lines
from quayside.storage.lake import Lake
from quayside.streaming import consumer, maintenance
from tests.made_up import line, make_message, write_sources, write_table
from tests.test_scaling import plan_of

FILE_COUNT = 24
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def many_files(spark, tmp_path):
    """Write small source files that Spark packs into splits as for any table, at an open cost of 4 MB each."""
    source_dir = tmp_path / "source"
    write_sources(source_dir)
    for i in range(FILE_COUNT):
        write_table(
            source_dir,
            "order_lines",
            [line(i, order_id=str(i // 2), sales=1.0)],
            f"part-{i}",
        )
        write_table(
            source_dir,
            "order_messages",
            [make_message(i, order_id=str(i // 2))],
            f"part-{i}",
        )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield str(source_dir)
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def at_each_write(monkeypatch):
    """Provide a function that registers a callback for each DataFrame write and returns a live list of its results."""

    def register_callback(callback):
        results = []
        original_init = DataFrameWriter.__init__

        def spy_init(writer, df):
            results.append(callback(df))
            original_init(writer, df)

        monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
        return results

    return register_callback


@pytest.fixture
def splits_of_sorted_lines(spark, many_files, at_each_write):
    """Provide a function that lists the order line scan's split count at each write that deduplicated full rows."""

    def count_splits(df):
        plan = plan_of(df)
        if "Arguments: [order_id#" in plan and "row_number(), 1, Partial" in plan:
            return read_order_lines(spark, many_files).rdd.getNumPartitions()
        return None

    split_counts = at_each_write(count_splits)
    return lambda: list(filter(None, split_counts))


def input_file_names(df):
    return {Path(path).name for path in df.inputFiles()}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_validated_files_replace_bronze_without_copying(
    spark, tmp_path, many_files, monkeypatch, table_format
):
    lake = Lake(spark, str(tmp_path / "the lake"), table_format)
    validated_files = []
    original_report = refresh.rule_report

    def spy_report(tables):
        validated_files.append(input_file_names(tables[ORDERS]))
        return original_report(tables)

    monkeypatch.setattr(refresh, "rule_report", spy_report)
    for _ in range(2):
        refresh.RefreshRun(lake, SourceConfig(many_files), RUN_AT, strict=False).run(
            stop_after="bronze/orders"
        )
        assert validated_files[-1] and validated_files[-1] <= input_file_names(
            lake.read("bronze/orders")
        )
        assert lake.read("bronze/orders").count() == FILE_COUNT
    assert not list((tmp_path / "the lake/drafts").iterdir())


def test_config_is_restored_after_last_overlapping_job_ends(spark):
    original_conf = spark.conf.getAll
    first_context = wide_rows(spark)
    second_context = wide_rows(spark)
    first_context.__enter__()
    with second_context:
        overridden_conf = spark.conf.getAll
        first_context.__exit__(None, None, None)
        assert spark.conf.getAll == overridden_conf != original_conf
    assert spark.conf.getAll == original_conf


def test_smaller_session_split_size_is_preserved(spark, settings):
    settings({SPLIT_SIZE_KEY: "1m"})
    with wide_rows(spark):
        assert spark.conf.get(SPLIT_SIZE_KEY) == str(2**20)
    assert spark.conf.get(SPLIT_SIZE_KEY) == "1m"


def test_order_consumer_does_not_cache_payloads(spark, many_files, at_each_write):
    plans = at_each_write(plan_of)
    assert (
        maintenance.stream_table_compaction(spark, many_files).first().row_count
        == FILE_COUNT // 2
    )
    assert plans and not any("InMemoryRelation" in plan for plan in plans)


def test_consecutive_lines_are_published_in_order_to_one_file(
    spark, tmp_path, many_files, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    stream_refresh(spark, many_files, str(tmp_path / "lake"), [RUN_AT])
    lines_per_file = [
        pq.read_table(path)["line_no"].to_pylist()
        for path in (tmp_path / "lake/topics").rglob("*.parquet")
    ]
    assert [line_numbers for line_numbers in lines_per_file if line_numbers] == [
        list(range(FILE_COUNT))
    ]


def test_concurrently_landed_feeds_all_skip_write_sort(
    spark, many_files, at_each_write
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = at_each_write(
        lambda df: spark.conf.get(max_writers_key) if "extract" in df.columns else None
    )
    assert (
        landing_report(spark, many_files).filter("source = 'orders'").first().row_count
        == FILE_COUNT
    )
    assert list(filter(None, writer_limits)) == ["2"] * 4
    assert spark.conf.get(max_writers_key) == "0"


def test_large_message_batch_uses_more_tasks(spark, many_files, monkeypatch):
    split_counts = []

    def fake_spread(messages_df, *keys):
        split_counts.append(messages_df.rdd.getNumPartitions())
        return messages_df

    monkeypatch.setattr(consumer, "spread", fake_spread)
    assert (
        maintenance.stream_warehouse_load(spark, many_files).count() == FILE_COUNT // 2
    )
    assert split_counts and min(split_counts) >= FILE_COUNT // 4


def test_refresh_sorts_lines_in_small_splits_to_avoid_spill(
    lake, many_files, splits_of_sorted_lines
):
    refresh.RefreshRun(lake, SourceConfig(many_files), RUN_AT, strict=False).run(
        stop_after="silver/orders"
    )
    assert min(splits_of_sorted_lines()) >= FILE_COUNT // 4


def test_order_files_are_deduplicated_in_small_splits(
    spark, tmp_path, many_files, splits_of_sorted_lines
):
    (tmp_path / "orders.csv").write_text("Order Id,Sales\n1,2.5\n1,3.5\n")
    assert [
        row.sales
        for row in load_order_files(
            spark, many_files, str(tmp_path / "orders.csv")
        ).collect()
    ] == ["2.5"]
    assert min(splits_of_sorted_lines()) >= FILE_COUNT // 4


def test_large_bronze_file_can_be_read_in_small_splits(spark, tmp_path):
    df = spark.range(0, 400_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 256).alias("Order Id")
    )
    load_bronze(Lake(spark, str(tmp_path)), ORDERS, df)
    [path] = (tmp_path / "bronze/orders").glob("*.parquet")
    assert (
        path.stat().st_size / pq.read_metadata(path).num_row_groups
        < WIDE_SPLIT_BYTES
        < path.stat().st_size
    )


@pytest.mark.parametrize(
    "job",
    [
        silver.silver_orders,
        marts.dim_customers,
        marts.fct_orders,
        silver_orders_incremental,
        dashboard_extracts,
        warehouse_raw_reload,
        staging.stg_customers,
        staging.stg_exchange_rates,
        staging.stg_orders,
        staging.stg_products,
        staging.stg_shipping,
        row_count_audit,
        model_tests,
    ],
)
def test_jobs_sort_order_lines_in_small_splits(
    spark, many_files, splits_of_sorted_lines, job
):
    job(spark, many_files)
    assert min(splits_of_sorted_lines()) >= FILE_COUNT // 4


@pytest.mark.parametrize(
    "job",
    [
        dashboard_extracts,
        warehouse_raw_reload,
        staging.stg_customers,
        staging.stg_exchange_rates,
        staging.stg_orders,
        staging.stg_products,
        staging.stg_shipping,
        row_count_audit,
        model_tests,
    ],
)
def test_sort_partitions_are_bounded_with_large_row_groups_and_null_key_skew(
    spark, tmp_path, lake, monkeypatch, job
):
    lines = [
        line(i, order_id=str(i % 100) if i < 300 else None, sales=1.0)
        for i in range(600)
    ]
    partition_sizes = []
    original_first_records = silver.first_records

    def spy_first_records(feed, df):
        if feed == ORDERS:
            partition_sizes.extend(
                count for _, count in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_first_records(feed, df)

    monkeypatch.setattr(partitioning, "MAX_ROWS_PER_SORT", 200, raising=False)
    monkeypatch.setattr(silver, "first_records", spy_first_records)
    job(
        spark,
        write_sources(tmp_path / "source", order_lines=[*reversed(lines), *lines[:5]]),
        lake.root,
    )
    assert sorted(
        row.line_no for row in silver.read_silver(lake, ORDERS).collect()
    ) == [*range(100), 300]
    assert sum(partition_sizes) == 605 and max(partition_sizes) <= 200
