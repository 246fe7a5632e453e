"""Compare the approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from quayside.analytics.estimates import (
    PERCENTILES,
    active_customers,
    approx_active_customers,
    approx_order_value_quantiles,
    build_customer_sketches,
)
from quayside.analytics.inputs import read_all_lines
from quayside.quality.profiling import approx_column_profile, approx_heavy_keys
from quayside.schemas import TEXT
from quayside.sources.tables import ORDERS
from tests.comparison import query_rows, assert_rows

pytestmark = pytest.mark.parametrize(
    "source", ["large_sample", "hostile", "empty"], indirect=True
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_customers(spark, source):
    exact = query_rows(
        """
        SELECT market, period, count(*), count(DISTINCT order_customer_id)
        FROM (SELECT *, unnest([strftime(order_day, '%Y-%m'), year(order_day)::TEXT, 'all']) AS period FROM dated_lines)
        WHERE order_day IS NOT NULL AND market IS NOT NULL AND order_customer_id IS NOT NULL
        GROUP BY period, ROLLUP (market)
        """,
        source,
    )
    estimated = {
        tuple(row[:3]): row[3]
        for row in approx_active_customers(spark, source).collect()
    }
    assert estimated == {row[:3]: approx_count(row[3]) for row in exact}


def test_estimates_ignore_duplicates_and_row_order(spark, source):
    lines_df = read_all_lines(spark, source).select(
        "market", "order_day", "customer_id"
    )
    expected_df, actual_df = (
        active_customers(build_customer_sketches(df))
        for df in (lines_df, lines_df.union(lines_df).repartition(3))
    )
    assert_rows(actual_df.drop("line_count"), expected_df.drop("line_count"))


def test_order_value_quantiles(spark, source):
    sales_sql = "SELECT order_region, list(sales ORDER BY sales) FROM first_lines WHERE sales NOTNULL GROUP BY 1"
    sales = dict(query_rows(sales_sql, source))
    rows = approx_order_value_quantiles(spark, source).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(region, p, len(sales[region])) for region in sales for p in PERCENTILES],
    )
    for region, percentile, count, value in rows:
        min_rank = bisect_left(sales[region], value) + 1
        max_rank = bisect_right(sales[region], value)
        tolerance = 0.005 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_heavy_keys(spark, source):
    expected = []
    for column in ("order_customer_id", "product_card_id", "order_city"):
        counts = Counter(
            dict(
                query_rows(
                    f"SELECT {column}, count(*) FROM order_lines GROUP BY 1", source
                )
            )
        )
        total = counts.total()
        expected += [
            (column, key, n, total)
            for key, n in counts.items()
            if key is not None and n * 100 >= total
        ]
    assert_rows(approx_heavy_keys(spark, source), expected)


def test_column_profile(spark, source):
    def build_metrics_sql(field):
        name = field.name
        string_aggs = f"count(*) FILTER (trim({name}, ' ') = ''), max(length({name}))"
        blanks_and_length = string_aggs if field.dataType == TEXT else "NULL, NULL"
        return f"[count(*), count(*) - count({name}), {blanks_and_length}, count(DISTINCT {name})]"

    [exact] = query_rows(
        f"SELECT {', '.join(map(build_metrics_sql, ORDERS.schema))} FROM dated_lines",
        source,
    )
    expected = {
        name: (*row[:-1], approx_count(row[-1]))
        for name, row in zip(ORDERS.schema.names, exact, strict=True)
    }
    assert {
        row[0]: row[1:] for row in approx_column_profile(spark, source).collect()
    } == expected
