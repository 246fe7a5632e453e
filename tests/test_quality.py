import pytest

from quayside.quality.quarantine import gated_file_load, quality_quarantine
from quayside.quality.rules import (
    Between,
    ExistsIn,
    NotNull,
    Unique,
    evaluate,
    flag_violations,
)
from quayside.quality.suites import (
    GateClosedError,
    quality_gate,
    rule_report,
    summarize_suites,
)
from quayside.sources.tables import FEEDS, read_source
from tests.comparison import assert_rows
from tests.made_up import NAN, line, write_sources


def test_violation_counts_match_flagged_rows(spark):
    rows = [("a", 0.0), ("a", 500.0), ("", 500.01), (None, None), (None, NAN)]
    df = spark.createDataFrame(rows, "id string, amount double")
    reference_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    rules = [
        Unique("id"),
        NotNull("id"),
        NotNull("amount"),
        Between("amount", 0, 500),
        ExistsIn("id", reference_df),
    ]
    assert_rows(
        evaluate(df, rules).select("column_name", "rule", "row_count", "unexpected"),
        [
            ("id", "unique", 5, 2),
            ("id", "not_null", 5, 2),
            ("amount", "not_null", 5, 2),
            ("amount", "between", 5, 1),
            ("id", "relationship", 5, 1),
        ],
    )
    assert_rows(
        flag_violations(df, rules).select("broken_rules"),
        [("id:unique",)] * 2
        + [("amount:between,id:relationship",)]
        + [("amount:not_null,id:not_null",)] * 2,
    )


def test_quality_gate_error_lists_every_failed_suite(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, order_lines=[line(1)], store_regions=[{"sheet_row": 2}]
    )
    with pytest.raises(GateClosedError) as exc_info:
        quality_gate(spark, source_dir, strict=True)
    assert exc_info.value.suites == ["orders", "store_regions"]


def test_quarantine_leaves_only_valid_rows_without_data_loss(spark, lake, hostile):
    quality_quarantine(spark, hostile, lake.root)
    clean_tables = {feed: lake.read(f"clean/{feed.table}") for feed in FEEDS}
    assert all(result.success for result in summarize_suites(rule_report(clean_tables)))
    for feed in FEEDS:
        quarantined_df = lake.read(f"quarantine/{feed.table}").drop("broken_rules")
        assert_rows(
            clean_tables[feed].union(quarantined_df),
            read_source(spark, hostile, feed.source),
        )


def test_file_loads_are_all_or_nothing_and_idempotent(spark, lake, tmp_path):
    def make_valid_line(line_no, file_date):
        return line(line_no, file_date, order_id="1", order_status="OPEN")

    initial_lines = [
        make_valid_line(1, "2024-01-01"),
        make_valid_line(2, "2024-01-02"),
        make_valid_line(3, "2024-01-03"),
        line(4, "2024-01-03"),
    ]
    gated_file_load(
        spark, write_sources(tmp_path / "first", order_lines=initial_lines), lake.root
    )
    assert_rows(lake.read("bronze/order_files").select("line_no"), [(1,), (2,)])
    assert_rows(lake.read("quarantine/order_files").select("line_no"), [(3,), (4,)])

    redelivered_lines = [
        make_valid_line(2, "2024-01-02"),
        make_valid_line(3, "2024-01-03"),
        make_valid_line(4, "2024-01-03"),
    ]
    gated_file_load(
        spark,
        write_sources(tmp_path / "second", order_lines=redelivered_lines),
        lake.root,
    )
    assert_rows(
        lake.read("bronze/order_files").select("line_no"), [(1,), (2,), (3,), (4,)]
    )
    assert lake.read("quarantine/order_files").isEmpty()

    invalid_source = write_sources(
        tmp_path / "third",
        order_lines=[make_valid_line(2, "2024-01-02"), line(5, "2024-01-02")],
    )
    assert_rows(
        gated_file_load(spark, invalid_source, lake.root).select(
            "passed", "rows_loaded"
        ),
        [(False, 0)],
    )
    assert_rows(lake.read("bronze/order_files").select("line_no"), [(1,), (3,), (4,)])
    assert_rows(lake.read("quarantine/order_files").select("line_no"), [(2,), (5,)])
