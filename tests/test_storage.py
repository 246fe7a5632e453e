from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from quayside.session import map_in_parallel
from quayside.storage import files, increments
from quayside.storage.increments import MissingTableError
from quayside.storage.lake import Lake
from quayside.storage.scratch import materialized, create_scratch_folder
from quayside.storage.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.faults import get_file_mtimes


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value long")


def test_increment_is_committed_exactly_once(lake, pairs):
    table = lake.append_table("log")
    table.append(1, pairs(("a", 1)))
    assert_rows(table.append(1, pairs(("a", 99))), [("a", 1)])
    table.append(5, pairs(("a", 2)))
    assert_rows(table.read(), [("a", 1), ("a", 2)])
    assert_rows(table.read(before=5), [("a", 1)])
    with pytest.raises(ValueError, match="too late"):
        table.append(3, pairs(("b", 3)))


def test_uncommitted_files_are_ignored_and_overwritten(lake, pairs):
    table = lake.append_table("log")
    table.append(0, pairs(("a", 1)))
    pairs(("half", 0)).write.parquet(f"{table.path}/tier-0/1")
    # Deliberately truncated commit record, simulating a crash mid-write.
    files.write_marker(lake.spark, f"{table.path}/_commits/0", '[2, [0, 1], {"ty')
    assert_rows(table.read(), [("a", 1)])
    table.append(1, pairs(("b", 2)))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_failed_compaction_leaves_table_readable(lake, pairs):
    table = lake.append_table("log")
    day = date(2025, 1, 1)
    table.append(0, pairs(("a", 1)).withColumn("on", lit(day)))
    table.compact_days("on", [day], lambda df: df)
    table.append(1, pairs(("b", 2)).withColumn("on", lit(day)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.compact_days(
            "on",
            [day],
            lambda df: df.withColumn("value", raise_error("stopped").cast("long")),
        )
    assert_rows(table.read(), [("a", 1, day), ("b", 2, day)])


def test_upserts_write_only_affected_keys_and_survive_compaction(
    lake, pairs, monkeypatch
):
    monkeypatch.setattr(increments, "FAN_IN", 2)
    table = lake.keyed_table("totals", ["key"])

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table.fold(0, pairs(("a", 1), ("a", 1), ("z", 5), (None, 1)), sum_by_key)
    assert_rows(
        table.fold(1, pairs(("a", 10), (None, 10)), sum_by_key), [("a", 12), (None, 11)]
    )
    assert_rows(table.read(before=1), [("a", 2), ("z", 5), (None, 1)])
    table.fold(1, pairs(("a", 10), (None, 10)), sum_by_key)
    table.fold(2, pairs(("z", 1), ("", 7)), sum_by_key)
    table.append(3, pairs(("new", 4)))
    table.fold(4, pairs(), sum_by_key)
    assert_rows(table.read(), [("a", 12), (None, 11), ("z", 6), ("", 7), ("new", 4)])
    assert_rows(lake.spark.sql(table.as_sql()), table.read())


def test_compaction_cost_scales_with_batch_size_not_table_size(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "FAN_IN", 2)
    table = lake.keyed_table("t", ["id"])
    table_dir = tmp_path / "the lake/t"

    def append_batches(batch_ids):
        for batch_id in batch_ids:
            table.append(
                batch_id,
                spark.range(0, batch_id + 1, max(batch_id, 1), 1).withColumn(
                    "by", lit(batch_id)
                ),
            )

    append_batches(range(17))
    top_tier_mtimes = get_file_mtimes(table_dir / "tier-4")
    append_batches(range(17, 27))
    assert top_tier_mtimes and get_file_mtimes(table_dir / "tier-4") == top_tier_mtimes
    assert all(len(list(tier.iterdir())) <= 4 for tier in table_dir.glob("tier-*"))
    assert files.list_names(spark, f"{table.path}/_commits") == ["0", "1"]
    assert len(table.read().inputFiles()) == 4
    assert_rows(
        table.read(), [(0, 26), *((batch_id, batch_id) for batch_id in range(1, 27))]
    )


def test_reading_missing_table_raises(lake):
    for read in (
        lambda: lake.read("x"),
        lake.append_table("x").read,
        lambda: Warehouse(lake).read("X"),
    ):
        with pytest.raises(MissingTableError):
            read()


def test_table_format_is_configurable(spark, tmp_path, pairs):
    lake = Lake(spark, str(tmp_path), table_format="orc")
    lake.replace("t", pairs(("old", 0)))
    lake.replace("t", pairs(("a", 1)))
    assert_rows(spark.read.orc(lake.path("t")), [("a", 1)])


def test_reload_overwrites_rows_and_matches_columns_by_name(lake, pairs, caplog):
    warehouse = Warehouse(lake)
    assert warehouse.reload("RAW_T", pairs(("a", 1), ("b", None))) == 2
    assert warehouse.reload("RAW_T", pairs(("c", 3)).select("value", "key")) == 1
    assert_rows(warehouse.read("RAW_T"), [("c", "3")])
    warehouse.reload("RAW_T", pairs(("d", 4)).toDF("KEY", "no. of `parts`"))
    assert warehouse.read("RAW_T").first().asDict() == {
        "key": "d",
        "value": None,
        "no._of_`parts`": "4",
    }
    assert warehouse.reload("RAW_T", pairs()) == 0
    assert warehouse.read("RAW_T").isEmpty() and "No rows were loaded" in caplog.text


def test_warehouse_tables_can_be_reopened_in_new_database(lake, pairs):
    Warehouse(lake).load_partitions("RAW_T", pairs(("a", 1), ("b", 2)), "value")
    reopened = Warehouse(lake, database=Warehouse(lake).database + "_reopened")
    assert_rows(reopened.read("RAW_T"), [("a", "1"), ("b", "2")])
    reopened.load_partitions("RAW_T", pairs(("c", 2)), "value")
    assert_rows(reopened.read("RAW_T"), [("a", "1"), ("c", "2")])


def test_database_owned_by_another_lake_is_rejected(spark, lake):
    database = Warehouse(lake).database
    assert Warehouse(lake, database).database == database
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(Lake(spark), database)


def test_markers_are_listed_and_never_overwritten(spark, tmp_path):
    marker_dir = f"{tmp_path}/a, {{b}}"
    assert files.list_names(spark, marker_dir) == []
    files.write_marker(spark, f"{marker_dir}/2", "é")
    files.write_marker(spark, f"{marker_dir}/1")
    with pytest.raises(FileExistsError):
        files.write_marker(spark, f"{marker_dir}/2", "other")
    assert files.list_names(spark, marker_dir) == ["1", "2"]
    assert files.read_marker(spark, f"{marker_dir}/2") == "é"


def mock_cluster_session(spark, conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_folder_is_created_in_checkpoint_dir(spark, tmp_path):
    session = mock_cluster_session(spark, {"spark.checkpoint.dir": str(tmp_path)})
    assert Path(create_scratch_folder(session)).parent == tmp_path


def test_materialized_files_are_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
        paths = df.inputFiles()
    assert not any(files.exists(spark, path) for path in paths)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_cluster_session(spark, {}))


def test_parallel_actions_all_finish_before_error_is_raised(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        map_in_parallel(
            spark,
            lambda n: completed_counts.append(spark.range(6 // n).count()),
            [0, 2, 3],
        )
    assert sorted(completed_counts) == [2, 3]
