"""Helpers for comparing Spark results with each other and with their reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from quayside.specification import build_standalone_sql

SQL_TO_SPARK_TYPE = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, source_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a standalone statement in DuckDB and return its ``(column, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        types = (
            SQL_TO_SPARK_TYPE.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        )
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def query_rows(sql: str, source_dir: str) -> list[tuple]:
    """Run a query that may reference the library's SQL statements by name, and return its rows."""
    return run_sql(build_standalone_sql(sql), source_dir)[1]


def _sort_key(row: Sequence[object]) -> tuple:
    """Sort by non-float values first, so that floating-point error can't misalign the compared rows."""
    exact_key = tuple("" if isinstance(value, float) else repr(value) for value in row)
    return exact_key, tuple(
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of a standalone SQL statement."""
    expected_dtypes, expected_rows = run_sql(sql, source_dir)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    try:
        assert_rows(actual, expected_rows)
    except AssertionError as error:
        error.add_note(f"on the tables in {source_dir}")
        raise
