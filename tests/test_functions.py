import re
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from quayside.functions import dates, measures, parsing, text
from quayside.schemas import DATE, FLAG, NUMBER, TIME, WHOLE

RUN_AT = datetime(2025, 1, 15, 6)


@pytest.fixture
def check(spark):
    """Provide a helper that asserts a column function maps each key in ``cases`` to its value."""

    def assert_cases(column_func, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_func(col("value"))).collect()) == cases

    return assert_cases


def test_parse_timestamp_accepts_supported_formats(check):
    check(
        parsing.parse_timestamp,
        {
            "1/31/2018 2:56": datetime(2018, 1, 31, 2, 56),
            "01/02/2018 22:56:07": datetime(2018, 1, 2, 22, 56, 7),
            "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
            "2024-02-29": datetime(2024, 2, 29),
            "2024-02-29T23:59:59.123456": datetime(2024, 2, 29, 23, 59, 59, 123456),
            "2024-02-29 00:00:01.5": datetime(2024, 2, 29, 0, 0, 1, 500000),
        },
    )


def test_parse_timestamp_returns_null_for_invalid_input(check):
    out_of_range = (
        "2/30/2018 2:56",
        "13/1/2018 2:56",
        "1/1/2018 24:00",
        "2023-02-29",
        "0000-01-01",
    )
    malformed = (
        "1/1/2018",
        "1/1/18 2:56",
        "2024",
        "2024-1-5",
        "2024-01-05 01:02",
        "2024-01-05T01:02:03.1234567",
    )
    edge_cases = (
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T01:02:03Z",
        "٢٠٢٤-01-05",
        "now",
        "",
        None,
    )
    check(parsing.parse_timestamp, dict.fromkeys(out_of_range + malformed + edge_cases))


def test_parse_timestamp_matches_reference_parser_on_mutated_input(check):
    def parse(value):
        us_match = re.fullmatch(
            r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)(?::(\d\d))?", value
        )
        with suppress(ValueError):
            if us_match:
                month, day, year, *time_parts = map(int, us_match.groups("0"))
                return datetime(year, month, day, *time_parts)
            if re.fullmatch(
                r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", value
            ):
                return datetime.fromisoformat(value)
        return None

    # Synthetic timestamps, each with one character inserted, replaced or deleted.
    mutations = {
        original[:position] + character + original[position + delete_count :]
        for original in (
            "2/29/2024 20:50",
            "12/31/1999 3:07:50",
            "2024-10-30",
            "1582-10-04T23:50:50.12345",
        )
        for position in range(len(original) + 1)
        for character in (*"0123469/-:. TZ+", "")
        for delete_count in (0, 1)
    }
    check(parsing.parse_timestamp, {value: parse(value) for value in mutations})


def test_parse_number(check):
    invalid_inputs = (
        "",
        "nan",
        "NaN",
        "Infinity",
        "1,299.00",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        ".",
        "1e",
        "١",
        None,
    )
    valid_cases = {"3": 3.0, " -1.5e1 ": -15.0, "+.5": 0.5, "7.": 7.0, "1.0E7": 1e7}
    check(parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_integer_parsing_rounds_half_away_from_zero(check):
    check(
        parsing.parse_whole,
        {
            "3.0": 3,
            "2.5": 3,
            "-2.5": -3,
            "0.49": 0,
            " 1.5e1 ": 15,
            "+007": 7,
            "abc": None,
        },
    )


def test_integer_parsing_is_exact_for_boundary_values(check):
    check(
        parsing.parse_whole,
        {
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            "2.4999999999999999999": 2,
            "1e-999999999": 0,
            "1e999999999": None,
        },
    )


def test_boolean_parsing_is_lenient_for_sources_and_strict_for_warehouse(check):
    check(
        parsing.parse_flag,
        {
            " Yes ": True,
            "t": True,
            "1": True,
            "pending": False,
            "true\t": False,
            None: False,
        },
    )
    check(
        parsing.text_is_true,
        {"True": True, "TRUE": True, " true": False, "yes": False, None: False},
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            NUMBER,
            [
                0.1 + 0.2,
                1e7,
                -1e-300,
                5e-324,
                1.7976931348623157e308,
                float("inf"),
                float("-inf"),
            ],
        ),
        (WHOLE, [0, -(2**63), 2**63 - 1]),
        (FLAG, [True, False]),
        (DATE, [date(1, 1, 1), date(2024, 2, 29)]),
        (TIME, [datetime(2024, 3, 10, 2, 30), datetime(1500, 1, 1, 0, 0, 0, 10)]),
    ],
)
def test_values_round_trip_through_strings(check, kind, values):
    check(
        lambda value: parsing.from_text(parsing.to_text(value, kind), kind),
        {value: value for value in values},
        kind.simpleString(),
    )


def test_clean_names(check):
    cases = {
        "order date (DateOrders)": "order_date_DateOrders",
        "a,b;c={d}\n\te f": "abcde_f",
        "É.x": "É.x",
    }
    assert {name: text.clean_name(name) for name in cases} == cases
    check(text.clean_name_column, cases)


def test_upper_label_trims_only_leading_and_trailing_spaces(check):
    check(text.upper_label, {"  île de\t ": "ÎLE DE\t", "\xa0a": "\xa0A", None: None})


def test_days_from_run_floors_before_taking_absolute_value(check):
    cases = {
        datetime(2025, 1, 5): 11,
        datetime(2025, 1, 15, 5, 59, 59, 999999): 1,
        RUN_AT: 0,
        datetime(2025, 1, 16): 0,
        datetime(2025, 1, 16, 6): 1,
        None: None,
    }
    check(
        lambda timestamp: dates.days_from_run(timestamp, RUN_AT), cases, "timestamp_ntz"
    )


def test_calendar_functions(check):
    saturday = date(2025, 1, 11)
    sunday = date(2025, 1, 12)
    monday = date(2025, 1, 13)
    check(
        dates.is_weekend,
        {saturday: True, sunday: True, monday: False, None: False},
        "date",
    )
    check(dates.week_start, {sunday: date(2025, 1, 6), monday: monday}, "date")
    check(
        lambda day: dates.years_open(day, RUN_AT),
        {date(2024, 12, 31): 1, date(2027, 1, 1): -2, None: None},
        "date",
    )


def test_price_tiers(check):
    cases = {
        49.99: "Budget",
        50.0: "Mid-range",
        200.0: "Mid-range",
        200.01: "Premium",
        None: "Premium",
    }
    check(measures.price_tier, cases, "double")


def test_is_on_time_requires_exact_status_match(check):
    check(
        measures.is_on_time,
        {
            "Shipping on time": True,
            "shipping on time": False,
            "Early": False,
            None: False,
        },
    )


def test_ratios(check):
    check(
        lambda value: measures.refund_rate_pct(lit(50.0), value),
        {200.0: 25.0, 30.0: 166.67, 0.0: None},
        "double",
    )
    check(
        lambda total: measures.safe_money_ratio(lit(1.0), total),
        {4.0: 0.25, 1e-12: None, None: None},
        "double",
    )
