import csv
import uuid
from collections import Counter
from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside.defaults import RUN_AT
from quayside.plans.landing import landing_report
from quayside.plans.order_file_load import load_order_files
from quayside.plans.refresh import RefreshRun, batch_refresh
from quayside.schemas import COLUMN_TO_HEADER, SOURCE_SCHEMAS
from quayside.sources import rates
from quayside.sources.order_files import (
    MALFORMED_RECORDS_TABLE,
    orders_csv_ingest,
    scan_order_files,
    split_records,
)
from quayside.sources.origins import SourceConfig
from quayside.sources.sheet import ingest_store_sheet
from quayside.sources.tables import ORDERS, STORES, read_source
from tests.comparison import assert_rows
from tests.made_up import line

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# All strings of length 0 to 4 built from characters that CSV parsers treat specially.
CSV_EDGE_CASES = [
    "".join(chars)
    for length in range(5)
    for chars in product('",\n\r\\ a\0#\xff', repeat=length)
]


def write_csv(path, header, rows, encoding="utf-8", line_end="\r\n"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_sheet_export_round_trips_special_characters(spark, tmp_path, line_end):
    rows = [(index, *[text or None] * 7) for index, text in enumerate(CSV_EDGE_CASES)]
    export_path = write_csv(
        tmp_path / "export.csv", STORES.schema.names, rows, line_end=line_end
    )
    # The parser normalizes the file's line terminator to LF, even inside a field.
    expected = [
        (index, *[text.replace(line_end, "\n") or None] * 7)
        for index, text in enumerate(CSV_EDGE_CASES)
    ]
    assert_rows(ingest_store_sheet(spark, export_path), expected)


def test_depot_record_round_trips_special_characters(spark):
    def make_record(text):
        return ",".join(['"' + text.replace('"', '""') + '"'] * 36).encode("latin-1")

    records = [
        (record_no, "a.csv", make_record(text))
        for record_no, text in enumerate(["header", *CSV_EDGE_CASES])
    ]
    parsed_df = split_records(
        spark.createDataFrame(records, SOURCE_SCHEMAS["order_csv_records"])
    )
    expected = [(True, text or None, text or None) for text in CSV_EDGE_CASES]
    assert_rows(
        parsed_df.select("is_valid", "order_id", "product_description"), expected
    )


@pytest.mark.parametrize("line_breaks", [True, False])
def test_order_files_are_read_by_header_in_file_order(
    lake, settings, tmp_path, line_breaks
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    header = ["Further", *reversed(COLUMN_TO_HEADER.values())]
    city = 'México, "D.F."' + "\n" * line_breaks

    def make_record(line_no):
        values = {"Order City": city, "Order Item Quantity": "2.5", "Sales": "n/a"}
        return [
            f"0{line_no}" if name == "Order Id" else values.get(name) for name in header
        ]

    write_csv(
        tmp_path / "in" / "a.csv", header, map(make_record, range(1, 100)), "latin-1"
    )
    write_csv(
        tmp_path / "in" / "b.csv", header, map(make_record, range(100, 400)), "latin-1"
    )
    lines_df = scan_order_files(lake, str(tmp_path / "in"), date(2025, 1, 2))
    assert lines_df.dtypes[:-1] == [
        (field.name, field.dataType.simpleString()) for field in ORDERS.schema
    ]
    assert_rows(
        lines_df.select(
            "line_no",
            "order_id",
            "order_city",
            "order_item_quantity",
            "sales",
            "Further",
        ),
        [(line_no, f"0{line_no}", city, 3, None, None) for line_no in range(1, 400)],
    )
    task_count = max(
        Counter(path.rpartition("/")[0] for path in lines_df.inputFiles()).values()
    )
    assert task_count == 2 if line_breaks else task_count > 5


def test_order_file_load_handles_added_missing_and_reordered_columns(
    spark, lake, empty, tmp_path
):
    write_csv(
        tmp_path / "in/a.csv",
        ["Order Id", "Sales", "Order City"],
        [("1", "2.5", "Aston"), ("2", "", "Brill")],
    )
    load_order_files(spark, empty, str(tmp_path / "in"), lake.root)
    write_csv(
        tmp_path / "in/b [2].csv",
        ["Item, {no.}", "Sales", "Order Id"],
        [("x", "7", "2"), ("y", "4", "3")],
    )
    for _ in range(2):
        loaded_df = load_order_files(spark, empty, str(tmp_path / "in"), lake.root)
        assert_rows(
            loaded_df.select(
                "order_id", "line_no", "sales", "order_city", "`item_no.`"
            ),
            [
                ("1", "1", "2.5", "Aston", None),
                ("2", "2", None, "Brill", None),
                ("3", "4", "4.0", None, "y"),
            ],
        )
    assert_rows(
        lake.read("bronze/orders")
        .select("`Item_no.`")
        .filter("`Item_no.` IS NOT NULL"),
        [("x",), ("y",)],
    )

    write_csv(tmp_path / "in/c.csv", ["order id"], [])
    with pytest.raises(ValueError, match="collide.*'Order Id', 'order id'"):
        load_order_files(spark, empty, str(tmp_path / "in"), lake.root)


def test_refresh_quarantines_malformed_records_and_keeps_extra_columns(
    lake, empty, tmp_path
):
    records = [
        ("1", "OPEN", "a\nb"),
        ("2", "short"),
        ("3", "OPEN", "c"),
        ("4", "OPEN", "d", "long"),
    ]
    path = write_csv(
        tmp_path / "é +%41.csv",
        ["Order Id", "Order Status", "Gift (note)"],
        records,
        "latin-1",
    )
    RefreshRun(lake, SourceConfig(empty, order_files=path), RUN_AT).run(
        stop_after="bronze/orders"
    )
    bronze_df = lake.read("bronze/orders")
    assert_rows(
        bronze_df.select("line_no", "Order_Id", "Gift_note"),
        [(1, "1", "a\nb"), (3, "3", "c")],
    )
    assert_rows(
        lake.read(MALFORMED_RECORDS_TABLE).select(
            "file_name", "record_index", "malformed"
        ),
        [("é +%41.csv", 1, "2,short"), ("é +%41.csv", 3, "4,OPEN,d,long")],
    )


def test_depot_ingest_stores_valid_records_and_quarantines_malformed_as_raw_bytes(
    spark, lake, hostile
):
    result_df = orders_csv_ingest(spark, hostile, lake.root)
    valid_df = lake.read("bronze/depot_orders")
    assert (
        len(valid_df.columns) == 38
        and ("Days_for_shipping_real", "bigint") in valid_df.dtypes
    )
    malformed_df = read_source(spark, hostile, "order_csv_records").join(
        result_df.filter("NOT is_valid"), "record_no", "semi"
    )
    assert not malformed_df.isEmpty()
    assert_rows(lake.read("quarantine/depot_orders"), malformed_df)


def test_reloading_daily_rates_leaves_other_days_unchanged(
    spark, lake, tmp_path, caplog
):
    def land_daily_rates(run_date, rates_json):
        response = f'{{"base": "USD", "date": "2020-01-01",\n"rates": {rates_json}}}'
        responses_df = spark.createDataFrame(
            [(1, run_date, response)], "fetch_id long, run_date date, response string"
        )
        return rates.land_documents(lake, rates.parse_daily_documents(responses_df))

    monday = date(2025, 1, 13)
    tuesday = date(2025, 1, 14)
    land_daily_rates(monday, '{"GBP": 0.7, "XXA": 1}')
    land_daily_rates(tuesday, '{"GBP": 0.8, "EUR": 0.9}')
    land_daily_rates(tuesday, '{"GBP": 0.85, "EUR": "0.9"}')
    assert land_daily_rates(monday, "[]") == 0

    landed_df = rates.read_landed_documents(lake)
    assert len(list(tmp_path.rglob("*.json"))) == 2
    assert rates.get_rates_for_day(landed_df, monday) == {
        "USD": 1.0,
        "GBP": 0.7,
        "EUR": 0.92,
    }
    assert rates.get_rates_for_day(landed_df, tuesday) == {
        "USD": 1.0,
        "GBP": 0.85,
        "EUR": 0.92,
    }
    assert rates.get_rates_for_day(landed_df, date(2025, 1, 15)) == rates.FALLBACK_RATES
    assert "no rate document for 2025-01-15" in caplog.text
