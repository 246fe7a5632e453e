from datetime import date, datetime

import pytest

from quayside.defaults import RUN_AT, RUNS
from quayside.models import staging
from quayside.models.history import (
    CUSTOMER_HISTORY,
    customer_history,
    customer_history_backfill,
    product_history,
)
from quayside.models.marts import build_date_dimension
from quayside.models.silver import build_silver, convert_currencies, silver_orders
from quayside.operators.columns import stringify
from quayside.plans.incremental import (
    daily_sales_restatement,
    order_items_upsert,
    silver_orders_incremental,
)
from quayside.sources.tables import ORDERS
from quayside.specification import get_specification
from quayside.storage import files
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import Stopped, get_file_mtimes, fail_before_marker
from tests.made_up import line, write_sources, write_table


def test_staging_returns_same_rows_for_typed_and_string_tables(spark, lake, hostile):
    silver = build_silver(lake, hostile, RUN_AT)
    for name, (feed, transform) in staging.VIEWS.items():
        typed_df = transform(silver[feed].rows)
        staging.publish_view(name, stringify(silver[feed].rows))
        assert spark.table(name).dtypes == typed_df.dtypes
        assert (
            spark.table(name).exceptAll(typed_df).isEmpty()
            and typed_df.exceptAll(spark.table(name)).isEmpty()
        )
    assert set(ORDERS.schema.names) < set(silver[ORDERS].rows.columns)
    assert (
        staging.stage_exchange_rates(silver[ORDERS].rows, decimals=8).dropna().count()
        == 1
    )


def test_currency_conversion_is_skipped_without_sales_column(spark):
    assert convert_currencies(spark.range(1), {"GBP": 0.8}).columns == ["id"]


def test_uses_fallback_exchange_rates_when_source_has_none(spark, tmp_path, caplog):
    caplog.set_level("INFO", "quayside")
    write_table(tmp_path, "order_lines", [line(1, sales=100.0), line(2, sales=5.0)])
    values_df = silver_orders(spark, str(tmp_path)).select(
        "order_value_usd", "order_value_gbp", "order_value_eur"
    )
    assert_rows(values_df, [(100.0, 79.0, 92.0)])
    assert "no rate document" in caplog.text and "from 2 to 1 rows" in caplog.text


def test_default_date_dimension(spark):
    days = {row.date_id: row for row in build_date_dimension(spark).collect()}
    assert (len(days), min(days), max(days)) == (
        3650,
        date(2015, 1, 1),
        date(2024, 12, 28),
    )
    assert days[date(2015, 1, 4)][1:] == (2015, 1, 4, 1, 1, 0, "Sun", "Jan", True)
    assert days[date(2016, 1, 1)].week_of_year == 53


def make_run_time(day):
    return datetime(2024, 1, day, 6)


@pytest.fixture
def moving_customer(tmp_path):
    """Write source data for two customers.

    Customer "c" changes zipcode, changes city, skips a day, has a null city and then returns to the original city.
    Customer "d" never changes.
    """
    city_by_day = {1: "Aston", 2: "Aston", 3: "Brill", 5: None, 6: None, 7: "Aston"}
    lines = [
        line(
            n,
            f"2024-01-0{n}",
            order_id=str(n),
            order_customer_id="c",
            customer_city=city,
            customer_zipcode=zipcode,
        )
        for (n, city), zipcode in zip(city_by_day.items(), "122234", strict=True)
    ]
    return write_sources(
        tmp_path,
        order_lines=[
            *lines,
            line(0, "2024-01-01", order_id="0", order_customer_id="d"),
        ],
    )


def test_only_tracked_column_changes_create_scd2_versions(spark, moving_customer):
    history_df = customer_history(
        spark, moving_customer, runs=[make_run_time(day) for day in range(1, 8)]
    )
    assert_rows(
        history_df.select("customer_id", "valid_from", "valid_to", "city", "zipcode"),
        [
            ("c", make_run_time(1), make_run_time(3), "Aston", "1"),
            ("c", make_run_time(3), make_run_time(5), "Brill", "2"),
            ("c", make_run_time(5), make_run_time(7), None, "2"),
            ("c", make_run_time(7), None, "Aston", "4"),
            ("d", make_run_time(1), None, None, None),
        ],
    )


def test_daily_runs_resume_from_backfill(spark, lake, moving_customer, tmp_path):
    customer_history_backfill(spark, moving_customer, lake.root)
    updates = [
        line(
            day,
            f"2024-01-0{day}",
            order_id="9",
            order_customer_id="c",
            customer_city=city,
        )
        for day, city in ((7, "Too late"), (9, "Cole"))
    ]
    customer_history(
        spark,
        write_sources(tmp_path / "next", order_lines=updates),
        lake.root,
        [make_run_time(7), make_run_time(9)],
    )
    versions = (
        CUSTOMER_HISTORY.table(lake)
        .read()
        .filter("customer_id = 'c'")
        .orderBy("valid_from")
        .collect()
    )
    assert [version.city for version in versions] == [
        "Aston",
        "Brill",
        None,
        "Aston",
        "Cole",
    ]
    assert [version.valid_to for version in versions] == [
        version.valid_from for version in versions[1:]
    ] + [None]


def test_backfill_rerun_adds_new_days_and_rejects_conflicting_history(
    spark, lake, moving_customer, tmp_path
):
    customer_history_backfill(spark, moving_customer, lake.root)
    update = line(
        9, "2024-01-09", order_id="9", order_customer_id="c", customer_city="Cole"
    )
    write_table(tmp_path, "order_lines", [update], "next")
    history_df = customer_history_backfill(spark, moving_customer, lake.root)
    latest_versions_df = history_df.filter("version_no > 3").select(
        "city", "valid_from", "valid_to"
    )
    assert_rows(
        latest_versions_df,
        [
            ("Aston", make_run_time(7), make_run_time(9)),
            ("Cole", make_run_time(9), None),
        ],
    )
    assert_rows(history_df, customer_history_backfill(spark, moving_customer))
    with pytest.raises(ValueError, match="stored version"):
        customer_history_backfill(
            spark, write_sources(tmp_path / "other", order_lines=[update]), lake.root
        )


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (customer_history, "customer_history"),
        (product_history, "product_history"),
        (silver_orders_incremental, "orders"),
        (order_items_upsert, "order_items"),
        (daily_sales_restatement, "daily_sales"),
    ],
)
def test_incremental_runs_are_recoverable_and_idempotent(
    spark, lake, hostile, tmp_path, monkeypatch, job, last_table
):
    committed_rows = job(spark, hostile, lake.root, RUNS[:2]).collect()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            files, "write_marker", fail_before_marker(f"/{last_table}/_commits")
        )
        job(spark, hostile, lake.root)
    assert_rows(job(spark, hostile, lake.root, runs=[]), committed_rows)

    assert_matches_sql(job(spark, hostile, lake.root), get_specification(job), hostile)
    mtimes_before_rerun = get_file_mtimes(tmp_path)
    job(spark, hostile, lake.root)
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun
