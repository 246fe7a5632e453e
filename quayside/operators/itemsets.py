"""Exact frequent itemset mining by pattern growth, with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few identical large baskets would make it enumerate all their subsets.
This implementation extends only itemsets already known to be frequent, one item at a time.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    product,
    size,
    sort_array,
)

from quayside.operators.joins import lookup_join
from quayside.storage.scratch import materialize


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each item of ``rest``, keeping the subsequent items as the new ``rest``.

    Identical projections are merged, and the resulting shuffle distributes a large basket across many tasks.
    """
    return (
        projections.select("*", posexplode("rest").alias("position", "item"))
        .filter(col("position") + 1 < size("rest"))
        .groupBy(
            concat("prefix", array("item")).alias("prefix"),
            F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_frequent_extensions(projections: DataFrame, min_count: int) -> DataFrame:
    """Return the ``(prefix, item)`` extensions that occur in at least ``min_count`` baskets."""
    return (
        projections.select("prefix", explode("rest").alias("item"), "baskets")
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("basket_count"))
        .filter(col("basket_count") >= min_count)
    )


def _prune_projections(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Prune each projection to the items that are frequent extensions of its prefix."""
    frequent_items = extensions.groupBy("prefix").agg(
        collect_list("item").alias("allowed")
    )
    joined_df = lookup_join(
        projections.filter(size("rest") > 1),
        frequent_items.filter(size("allowed") > 1),
        ["prefix"],
        "inner",
    )
    return joined_df.select(
        "prefix", array_intersect("rest", "allowed").alias("rest"), "baskets"
    )


def mine_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    min_support: Fraction,
    max_size: int,
) -> DataFrame:
    """Return ``(items, basket_count, support, lift)`` for every frequent itemset of 2 to ``max_size`` items.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and its support is at least
    ``min_support``. Only frequent items are collected into arrays, which bounds array length at
    (mean basket size / ``min_support``) regardless of the size of any one basket or of the table.
    """
    basket_items = materialize(
        df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
    )
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )

    projections = (
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("baskets"))
    )
    levels: list[DataFrame] = []
    for _ in range(2, max_size + 1):
        projections = materialize(
            _extend_prefixes(
                _prune_projections(projections, levels[-1]) if levels else projections
            )
        )
        levels.append(materialize(_find_frequent_extensions(projections, min_count)))

    itemsets = reduce(DataFrame.union, levels).select(
        concat("prefix", array("item")).alias("items"), "basket_count"
    )
    support = col("basket_count") / total_baskets
    return (
        lookup_join(
            itemsets.withColumn("item", explode("items")),
            frequent_items,
            ["item"],
            "inner",
        )
        .groupBy("items", "basket_count")
        .agg(
            support.alias("support"),
            (support / product(col("count") / total_baskets)).alias("lift"),
        )
    )
