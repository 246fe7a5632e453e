"""Product reports: best sellers, margins, price changes and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    lit,
    max_by,
    size,
    trunc,
    unix_date,
    when,
)

from quayside.analytics.inputs import read_all_lines, read_current_items
from quayside.functions.measures import (
    round_to_cents,
    safe_money_ratio,
    price_tier,
    sum_or_zero,
)
from quayside.jobs import job
from quayside.operators.dedup import top_k
from quayside.operators.itemsets import mine_frequent_itemsets
from quayside.storage.scratch import materialize

PRICE_EFFECT_DAYS = 28


def rank_best_sellers(items: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by sales per market and quarter, breaking ties by lowest product id."""
    group_keys = ["market", "quarter_start"]
    product_sales = materialize(
        items.groupBy(
            "market", trunc("order_day", "quarter").alias("quarter_start"), "product_id"
        )
        .agg(
            max_by("product_name", "line_no").alias("product_name"),
            sum_or_zero("order_quantity").alias("units"),
            round_to_cents(sum_or_zero("sales")).alias("sales_total"),
        )
        .dropna(subset=[*group_keys, "product_id"])
    )
    totals = product_sales.groupBy(*group_keys).agg(
        F.sum("sales_total").alias("all_sales")
    )
    top_products = top_k(
        product_sales, group_keys, [desc("sales_total"), "product_id"], k, "sales_rank"
    )
    return top_products.join(totals, group_keys).select(
        *group_keys,
        col("sales_rank").cast("long"),
        "product_id",
        "product_name",
        "units",
        "sales_total",
        safe_money_ratio("sales_total", "all_sales").alias("sales_share"),
    )


def compute_tier_margins(items: DataFrame) -> DataFrame:
    """Aggregate sales, discounts and profit per department, category and price tier."""
    sales = F.sum("sales")
    discounts = F.sum("discount")
    profit = F.sum("profit")
    tier = price_tier(col("product_price")).alias("price_tier")
    return items.groupBy("department_name", "category_name", tier).agg(
        count("*").alias("item_count"),
        count_if(col("profit") < 0).alias("loss_items"),
        F.sum("order_quantity").alias("units"),
        sales.alias("sales_total"),
        discounts.alias("discount_total"),
        profit.alias("profit_total"),
        safe_money_ratio(discounts, sales).alias("discount_rate"),
        safe_money_ratio(profit, sales).alias("margin"),
    )


def detect_price_changes(
    items: DataFrame, window_days: int = PRICE_EFFECT_DAYS
) -> DataFrame:
    """Find daily price changes, with units and sales for the ``window_days`` before and starting on each change."""
    priced_line_no = when(col("product_price").isNotNull(), col("line_no"))
    product_days = (
        items.groupBy("product_id", col("order_day").alias("change_day"))
        .agg(
            max_by("product_price", priced_line_no).alias("new_price"),
            F.sum("order_quantity").alias("units"),
            F.sum("sales").alias("sales"),
        )
        .dropna(subset=["product_id", "change_day"])
        .withColumn("day_no", unix_date("change_day"))
    )
    window = Window.partitionBy("product_id").orderBy("day_no")
    frames = {
        "before": window.rangeBetween(-window_days, -1),
        "after": window.rangeBetween(0, window_days - 1),
    }
    old_price = last("new_price", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    price_comparison = product_days.select(
        "product_id",
        "change_day",
        old_price.alias("old_price"),
        "new_price",
        *(
            coalesce(F.sum(measure).over(frame), lit(0)).alias(f"{measure}_{suffix}")
            for measure in ("units", "sales")
            for suffix, frame in frames.items()
        ),
    )
    return price_comparison.filter(col("new_price") != col("old_price"))


def find_product_bundles(
    lines: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent product itemsets from orders, labeling each with its product ids joined by ``+``."""
    itemsets = mine_frequent_itemsets(
        lines, "order_id", "product_id", min_baskets, min_support, max_size
    )
    return itemsets.select(
        array_join("items", "+").alias("bundle"),
        size("items").cast("long").alias("bundle_size"),
        "basket_count",
        "support",
        "lift",
    )


@job
def top_products_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the ten best-selling products per market and quarter."""
    return rank_best_sellers(read_current_items(spark, source_dir))


@job
def price_tier_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales, discounts and profit by department, category and price tier."""
    return compute_tier_margins(read_current_items(spark, source_dir))


@job
def price_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare units and sales in the four weeks before and after each product price change."""
    return detect_price_changes(read_current_items(spark, source_dir))


@job
def product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sets of two to four products that are frequently ordered together."""
    return find_product_bundles(read_all_lines(spark, source_dir))
