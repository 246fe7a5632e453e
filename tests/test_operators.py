"""Compare the generic operators with brute-force reference implementations."""

import json
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise
from math import prod

import pytest
from pyspark.sql.functions import col, shiftright, when

from quayside.operators.columns import sanitize_columns, stringify
from quayside.operators.components import connected_components
from quayside.operators.dedup import keep_first, keep_last
from quayside.operators.itemsets import mine_frequent_itemsets
from quayside.operators.joins import (
    find_hot_keys,
    interval_join,
    lookup_join,
    salted_join,
)
from quayside.operators.json_objects import with_json_object
from quayside.operators.running import number_rows, preceding_max, running_total
from quayside.schemas import TEXT, build_schema
from tests.comparison import assert_rows


@pytest.fixture
def dice():
    return random.Random(7)


def test_dedup_ignores_physical_order_and_groups_null_keys(spark):
    df = spark.createDataFrame(
        [("1", 2), ("1", 1), (None, 4), (None, 3), ("01", 5)], "id string, place int"
    )
    assert_rows(
        keep_first(df.repartition(3), ["id"], ["place"]),
        [("1", 1), (None, 3), ("01", 5)],
    )
    assert_rows(
        keep_last(df.repartition(3), ["id"], ["place"]),
        [("1", 2), (None, 4), ("01", 5)],
    )


def test_sanitize_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="Order Id.*order_id"):
        sanitize_columns(
            spark.range(1)
            .select("id", "id", "id")
            .toDF("Order Id", "Sales", "order_id")
        )


def test_stringify_keeps_missing_values_null(spark):
    df = spark.createDataFrame(
        [(True, 1.5, 3), (None, float("nan"), None)], "flag boolean, x double, n long"
    )
    assert_rows(stringify(df), [("True", "1.5", "3"), (None, None, None)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4), ("", 5)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("a", "x"), ("a", "y"), (None, "z")], "key string, value string"
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_supports_null_safe_matching(spark):
    df = spark.createDataFrame([(None, 1), ("", 2)], "key string, n int")
    lookup_df = spark.createDataFrame([(None, "z")], "key string, value string")
    assert_rows(
        lookup_join(df, lookup_df, ["key"], match_nulls=True),
        [(None, 1, "z"), ("", 2, None)],
    )


@pytest.mark.parametrize("hot", [[], [0], [0, 4, 999]])
def test_salted_join_matches_unsalted_join(spark, hot):
    df = spark.range(300).withColumn(
        "key", when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id"))
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key long, value string"
    )
    assert_rows(
        salted_join(df, lookup_df, "key", hot, ["id"]),
        lookup_join(df, lookup_df, ["key"]),
    )


def test_finds_hot_keys_in_high_cardinality_column(spark):
    df = spark.range(20_000).select(
        when(col("id") % 30 == 0, -1).otherwise(col("id")).alias("key")
    )
    hot_keys = find_hot_keys(df, "key")
    assert -1 in hot_keys and len(hot_keys) <= 50


def test_interval_join(spark, dice):
    def to_date(offset):
        return date(1969, 6, 1) + timedelta(offset)

    intervals = [
        (key, to_date(a), to_date(b))
        for key in "ab"
        for a, b in pairwise(sorted(dice.sample(range(400), 12)))
    ][::2]
    points = [
        (key, to_date(offset)) for key in ("a", "b", "c", None) for offset in range(400)
    ] + [("a", None)]
    expected = [
        (
            key,
            day,
            *next(
                ((a, b) for k, a, b in intervals if k == key and day and a <= day < b),
                (None, None),
            ),
        )
        for key, day in points
    ]
    joined_df = interval_join(
        spark.createDataFrame(points, "key string, at date"),
        spark.createDataFrame(intervals, "key string, start date, end date"),
        ["key"],
        "at",
        "start",
        "end",
    )
    assert_rows(joined_df, expected)


@pytest.fixture
def series(dice):
    """Return (key, position, value) rows skewed toward the null key, with some null values."""
    keys = [None, None, None, "a", "b"]
    values = [None, *range(-9, 99)]
    return [
        (dice.choice(keys), position, dice.choice(values)) for position in range(900)
    ]


def test_running_total_across_blocks(spark, settings, series):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = []
    for key in (None, "a", "b"):
        group = [row for row in series if row[0] == key]
        expected += [
            (*row, total)
            for row, total in zip(
                group, accumulate(row[2] or 0 for row in group), strict=True
            )
        ]
    df = spark.createDataFrame(
        series, "key string, place long, value long"
    ).repartition(5)
    assert_rows(running_total(df, ["key"], ["place"], col("value"), "total"), expected)


def test_preceding_max_across_blocks(spark, series):
    expected = [
        (
            key,
            pos,
            value,
            max(
                (v for k, p, v in series if k == key and p < pos and v is not None),
                default=None,
            ),
        )
        for key, pos, value in series
    ]
    df = spark.createDataFrame(series, "key string, place long, value long")
    assert_rows(
        preceding_max(df, ["key"], "place", "value", "best", block_size=7), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, dice):
    edges = [
        *pairwise(range(600)),
        *((1999, leaf) for leaf in range(1000, 1500)),
        *((dice.randrange(2000, 2400), dice.randrange(2000, 2400)) for _ in range(220)),
        (5000, 5000),
    ]
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    nodes_by_label = {}
    for node, label in connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    ).collect():
        nodes_by_label.setdefault(label, []).append(node)
    assert {tuple(sorted(nodes)) for nodes in nodes_by_label.values()} == {
        tuple(sorted(nodes)) for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_frequent_itemsets_with_duplicate_large_baskets(spark, dice):
    baskets = (
        [dice.sample(range(14), dice.randrange(1, 6)) for _ in range(300)]
        + [range(18)] * 3
        + [range(45)]
    )
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    total = len(baskets)
    expected = [
        (
            list(items),
            count,
            count / total,
            count / total / prod(counts[item,] / total for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 4
    ]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, basket[0], None]
    ]
    itemsets_df = mine_frequent_itemsets(
        spark.createDataFrame(rows, "b int, i int"), "b", "i", 3, Fraction(1, 100), 4
    )
    assert_rows(itemsets_df, expected)


def test_json_object_detection_matches_strict_parser(spark, dice):
    # Synthetic payloads, mutated by truncation and by inserting, replacing and deleting characters.
    original = '{"a": "x\\"y\\\\", "z": [1.5e3, {"k": null}], "n": NaN, "b": -12, "t": "Infinity"}'
    payloads = {original[:end] for end in range(len(original) + 1)} | {
        "{}]",
        "{},{}",
        '{"a": Infinity}',
        '{"z": -INF}',
        " {}\n",
    }
    for _ in range(6000):
        pos = dice.randrange(len(original) + 1)
        payloads.add(
            original[:pos]
            + dice.choice([*'{}[]",:\\ \n0x', ""])
            + original[pos + dice.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(
                json.loads(text, parse_constant={"NaN": None}.__getitem__), dict
            )
        except (ValueError, KeyError):
            return False

    df = spark.createDataFrame([(text,) for text in payloads], "text string")
    parsed_df = with_json_object(
        df, "text", build_schema(a=TEXT, b=TEXT), "body", allow_nan=True
    )
    assert_rows(
        parsed_df.select("text", col("body").isNotNull()),
        [(text, is_json_object(text)) for text in payloads],
    )


def test_row_numbers_are_contiguous_across_blocks_with_sparse_sort_keys(spark, dice):
    positions = sorted(
        {
            *range(-40, 40),
            *(dice.randrange(-(2**63), 2**63) for _ in range(50)),
            -(2**63),
            2**63 - 1,
        }
    )
    expected = [
        (key, position, row_number)
        for key in ("a", None)
        for row_number, position in enumerate(positions, 1)
    ]
    df = spark.createDataFrame(
        [row[:2] for row in dice.sample(expected, len(expected))],
        "key string, place long",
    )
    assert_rows(
        number_rows(df, ["key"], ["place"], "number", block=shiftright("place", 4)),
        expected,
    )
