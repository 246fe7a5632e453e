from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.analytics import complaints, returns, sales, shipping
from quayside.defaults import RUN_AT
from quayside.models import marts, staging
from quayside.plans.catalog import LAYERS, catalog_publish, query
from quayside.plans.dashboards import dashboard_extracts, refresh_dashboards
from quayside.plans.landing import LandingError
from quayside.plans.refresh import (
    MODEL_TEST_REPORT,
    VALIDATION_REPORT,
    RefreshRun,
    refresh,
)
from quayside.plans.warehouse_load import row_count_audit
from quayside.quality.model_tests import model_tests
from quayside.quality.suites import GateClosedError
from quayside.sources.origins import SourceConfig
from quayside.specification import get_specification
from quayside.storage.increments import MissingTableError
from quayside.storage.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_rows
from tests.faults import get_file_mtimes
from tests.made_up import line, write_sources


def folder(lake, name):
    return Path(lake.path(name).removeprefix("file:"))


def make_valid_order(city):
    return line(
        1,
        order_id="1",
        order_status="OPEN",
        order_customer_id="c",
        customer_city=city,
        sales=10.0,
    )


def test_validation_failure_stops_run_before_bronze(spark, lake, hostile):
    with pytest.raises(GateClosedError):
        refresh(spark, hostile, lake.root, RUN_AT)
    assert lake.read(VALIDATION_REPORT).count() == 15
    assert not any(
        get_file_mtimes(folder(lake, layer))
        for layer in ("bronze", "silver", "warehouse", "history", "marts")
    )


def test_next_day_refresh_overwrites_marts_and_extends_history(spark, lake, tmp_path):
    monday_source = write_sources(
        tmp_path / "monday", order_lines=[make_valid_order("Aston")]
    )
    tuesday_source = write_sources(
        tmp_path / "tuesday", order_lines=[make_valid_order("Brill")]
    )
    run_refresh = partial(refresh, spark, target_dir=lake.root, catalog_database="shop")
    totals = run_refresh(monday_source, run_at=RUN_AT).collect()
    assert_rows(run_refresh(monday_source, run_at=RUN_AT), totals)
    assert_rows(spark.sql("SELECT city FROM shop.dim_customers"), [("Aston",)])

    run_refresh(tuesday_source, run_at=RUN_AT + timedelta(1))
    assert_rows(spark.sql("SELECT city FROM shop.dim_customers"), [("Brill",)])
    assert_rows(spark.sql("SELECT order_value_gbp FROM shop.stg_orders"), [(7.9,)])
    versions_sql = "SELECT city, valid_to FROM customer_history JOIN fct_orders USING (customer_id)"
    assert_rows(
        query(spark, lake.root, versions_sql),
        [("Aston", RUN_AT + timedelta(1)), ("Brill", None)],
    )


def test_resumed_run_skips_completed_steps_and_builds_correct_tables(
    spark, lake, hostile
):
    def run_refresh(**options):
        return RefreshRun(lake, SourceConfig(hostile), RUN_AT, strict=False).run(
            **options
        )

    def get_completed_layer_mtimes():
        return [
            get_file_mtimes(folder(lake, layer))
            for layer in ("landing", VALIDATION_REPORT, "bronze", "silver")
        ]

    run_refresh(stop_after="raw/orders")
    assert [path.name for path in folder(lake, "warehouse").iterdir()] == ["raw_orders"]
    mtimes_before = get_completed_layer_mtimes()
    # Deliberately corrupt file, simulating a load that crashed mid-write.
    (folder(lake, "warehouse/raw_orders") / "part-half.parquet").write_text("PAR1")

    run_refresh(resume=True, stop_after="history/histories")
    progress = run_refresh(resume=True)
    assert list(progress.finished.values()) == [1, 1, 1, 1, 2, 2, 2, 3, 3]
    assert get_completed_layer_mtimes() == mtimes_before
    for name in set(marts.MARTS) - {"dim_dates"}:
        assert_matches_sql(
            lake.read(f"marts/{name}"), get_specification(getattr(marts, name)), hostile
        )
    assert_matches_sql(
        lake.read(MODEL_TEST_REPORT), get_specification(model_tests), hostile
    )
    new_session = spark.newSession()
    for name in staging.VIEWS:
        assert_matches_sql(
            new_session.table(Warehouse(lake).name_of(name)),
            get_specification(getattr(staging, name)),
            hostile,
        )


def test_unreadable_rate_source_stops_run_before_bronze(spark, lake, tmp_path):
    source_dir = write_sources(
        tmp_path / "source", order_lines=[make_valid_order("Aston")]
    )
    # Deliberately corrupt Parquet file.
    (tmp_path / "source/rate_documents.parquet/part.parquet").write_text("not parquet")
    with pytest.raises(LandingError, match="exchange_rates"):
        refresh(spark, source_dir, lake.root, RUN_AT, strict=False)
    assert not get_file_mtimes(folder(lake, "bronze"))


def test_catalog_publish_updates_each_warehouse_independently(spark, tmp_path):
    def make_order(line_no, file_date, city, price):
        product = {"product_card_id": "p", "product_price": price}
        return line(
            line_no,
            file_date,
            order_id=str(line_no),
            order_customer_id="c",
            customer_city=city,
            **product,
        )

    lines = [
        make_order(1, "2024-01-01", "Aston", 5.0),
        make_order(2, "2024-01-02", "Brill", 5.0),
    ]
    lines.append(make_order(3, "2025-01-16", "After the last run", 9.0))
    archive_counts = dict.fromkeys(
        (name for names in LAYERS.values() for name in names), 0
    ) | {"dim_dates": 3650}
    archive_counts |= dict.fromkeys(
        ["stg_products", "dim_products", "product_history"], 1
    )
    growing_tables = [
        "raw_orders",
        "stg_orders",
        "stg_shipping",
        "stg_customers",
        "customer_history",
        "dim_customers",
    ]
    live_counts = (
        archive_counts
        | dict.fromkeys([*growing_tables, "fct_shipping_performance"], 2)
        | {"fct_orders": 4}
    )
    archive_counts |= dict.fromkeys(
        [*growing_tables, "fct_shipping_performance", "fct_orders"], 1
    )

    objects_df = catalog_publish(spark, write_sources(tmp_path, order_lines=lines))
    expected = [("archive", *item) for item in archive_counts.items()] + [
        ("live", *item) for item in live_counts.items()
    ]
    assert len(expected) == 42
    assert_rows(objects_df.select("warehouse", "object_name", "row_count"), expected)
    closed_versions_df = objects_df.dropna().select(
        "warehouse", "layer", "closed_versions"
    )
    assert_rows(
        closed_versions_df,
        [("archive", "snapshots", 0)] * 2
        + [("live", "snapshots", 0), ("live", "snapshots", 1)],
    )


def test_row_counts_are_recorded_once_per_run_timestamp(spark, lake, tmp_path):
    source_dir = write_sources(tmp_path, order_lines=[line(1), line(2)])
    next_run_at = RUN_AT + timedelta(1)
    for run_at in (RUN_AT, next_run_at, next_run_at):
        row_count_audit(spark, source_dir, lake.root, run_at)
    order_counts_df = lake.read("metrics/row_counts").filter("table_name = 'orders'")
    assert_rows(
        order_counts_df.select("run_at", "rows_read", "rows_loaded"),
        [(RUN_AT, 2, 1), (next_run_at, 2, 1)],
    )


def test_first_run_with_missing_sources_publishes_nothing(spark, lake, tmp_path):
    with pytest.raises(MissingTableError, match="never been landed"):
        refresh(spark, str(tmp_path / "nowhere"), lake.root, RUN_AT)
    assert not get_file_mtimes(folder(lake, "marts"))


def test_unknown_step_is_rejected(lake, empty):
    with pytest.raises(ValueError, match="raw/orders"):
        RefreshRun(lake, SourceConfig(empty), RUN_AT).run(stop_after="raw/nothing")


def test_dashboards_match_reports_despite_duplicate_orders_in_fact_table(
    spark, lake, hostile
):
    metrics = dashboard_extracts(spark, hostile, lake.root).collect()
    reports = {
        "sales": sales.daily_global_sales,
        "regions": sales.region_underperformance,
        "deliveries": shipping.delivery_delay_by_country,
        "returns": returns.weekly_return_rate,
        "complaints": complaints.complaint_resolution_monthly,
        "stores": sales.store_country_coverage,
    }
    for name, report in reports.items():
        assert_matches_sql(
            lake.read(f"dashboards/{name}"), get_specification(report), hostile
        )

    refreshed_df = refresh_dashboards(spark, lake.root, RUN_AT)
    assert_rows(refreshed_df, metrics)
    order_count = (
        refreshed_df.filter("dashboard = 'sales' AND metric = 'order_count'")
        .agg(F.sum("value"))
        .first()[0]
    )
    assert (
        order_count
        == lake.read("silver/orders").count()
        < lake.read("marts/fct_orders").count()
    )
