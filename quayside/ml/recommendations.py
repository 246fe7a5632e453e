"""Product recommendations based on a customer's category affinity and product popularity within each category.

A product's score is the probability that it is the customer's next purchase::

    (customer's products in its category * its share of the category's purchases
        + PRIOR_PURCHASES * its share of all purchases) / (customer's products + PRIOR_PURCHASES)

Within a category, and across the categories a customer has never bought from, the score increases with
popularity. The top ``k`` unpurchased products are therefore near the top of a few popularity rankings (keyed
by the ``shelf`` column) and can be found exactly without a customer-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from quayside.analytics.inputs import read_all_lines
from quayside.defaults import TRAINING_CUTOFF
from quayside.functions.text import lower_label
from quayside.jobs import job
from quayside.operators.dedup import top_k
from quayside.operators.joins import lookup_join, with_salt
from quayside.operators.partitioning import spread
from quayside.operators.running import number_rows
from quayside.storage.scratch import materialize

# A customer's category affinity outweighs global popularity once they have bought more than this many products.
PRIOR_PURCHASES = 12

# Key of the global ranking. Category keys are lowercase, so none can collide with it.
_ALL_CATEGORIES = "ALL"

# Rankings are joined in pages of this many products. Most customers need only the first page.
_PAGE_SIZE = 32

# Number of leading pages per ranking that match enough customers to need a salted join.
_HOT_PAGES = 4


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Rank each product by buyer count, both globally and within its most frequent category.

    ``bit`` encodes the product's position within its ``page`` as a bitmask.
    """
    buyer_counts = purchases.groupBy("product_id", "category").count()
    catalogue = materialize(
        buyer_counts.groupBy("product_id").agg(
            coalesce(F.max(struct("count", "category"))["category"], lit("")).alias(
                "category"
            ),
            F.sum("count").alias("buyers"),
        )
    )
    category_totals = catalogue.groupBy("category").agg(
        F.sum("buyers").alias("category_purchases")
    )
    ranking_entries = lookup_join(
        catalogue, category_totals, ["category"], "inner"
    ).withColumn("shelf", explode(array("category", lit(_ALL_CATEGORIES))))
    buyers = col("buyers")
    return number_rows(
        ranking_entries, ["shelf"], [buyers.desc(), asc("product_id")], "place"
    ).select(
        "product_id",
        "shelf",
        "place",
        ceil(col("place") / _PAGE_SIZE).alias("page"),
        expr(f"shiftleft(1L, int(place % {_PAGE_SIZE}))").alias("bit"),
        when(col("shelf") == _ALL_CATEGORIES, 0)
        .otherwise(buyers / col("category_purchases"))
        .alias("own_share"),
        (buyers / catalogue.agg(F.sum("buyers")).scalar()).alias("crowd_share"),
    )


def _find_candidate_pages(
    purchases: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return each customer's candidate pages, with purchases as a count per ranking and a bitmask per page.

    These are ``owned`` and ``taken``. The first ``owned + k`` ranks always cover the top ``k`` unpurchased products.
    """
    page_keys = ["customer_id", "shelf", "page"]
    page_purchases = materialize(
        lookup_join(purchases, rankings, ["product_id"], "inner")
        .groupBy(*page_keys)
        .agg(count("*").alias("products"), bit_or("bit").alias("taken"))
    )
    purchase_counts = page_purchases.groupBy("customer_id", "shelf").agg(
        F.sum("products").alias("owned")
    )
    pages = purchase_counts.withColumn(
        "page", explode(sequence(lit(1), ceil((col("owned") + k) / _PAGE_SIZE)))
    )
    return pages.join(page_purchases.drop("products"), page_keys, "left").fillna(
        {"taken": 0}
    )


def recommend(order_lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, taking customers and products from ``order_lines``."""
    purchases = materialize(
        order_lines.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.min(lower_label("category_name")).alias("category"))
    )
    rankings = materialize(_rank_products(purchases))
    candidate_pages = materialize(_find_candidate_pages(purchases, rankings, k))

    is_candidate = (col("place") <= col("owned") + k) & (
        col("taken").bitwiseAND(col("bit")) == 0
    )
    weight = col("owned") * col("own_share") + PRIOR_PURCHASES * col("crowd_share")
    salted_dfs = with_salt(
        spread(candidate_pages, "customer_id", "page"),
        rankings,
        col("page") <= _HOT_PAGES,
        ["customer_id"],
    )
    candidates = lookup_join(
        *salted_dfs, ["shelf", "page", "_salt"], "inner", is_candidate
    )
    # Each product is in two rankings, so the top 2k candidates contain the top k products at their full weight.
    rank_order = [desc("weight"), asc("product_id")]
    top_candidates = (
        top_k(
            candidates.withColumn("weight", weight),
            ["customer_id"],
            rank_order,
            2 * k,
            "offer_rank",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("weight").alias("weight"))
    )
    customer_totals = candidate_pages.filter(
        (col("shelf") == _ALL_CATEGORIES) & (col("page") == 1)
    )
    recommendations = top_k(
        top_candidates, ["customer_id"], rank_order, k, "pick_rank"
    ).join(customer_totals, "customer_id")
    return recommendations.select(
        "customer_id",
        col("pick_rank").cast("long"),
        "product_id",
        (col("weight") / (col("owned") + PRIOR_PURCHASES)).alias("score"),
    )


@job
def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, based on purchases before the cutoff date."""
    return recommend(
        read_all_lines(spark, source_dir).filter(col("order_day") < cutoff)
    )
