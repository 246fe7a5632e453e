"""Order totals aggregated over all line items, rather than taken from the first line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, min_by, when

from quayside.functions.measures import safe_money_ratio
from quayside.functions.parsing import parse_date
from quayside.jobs import job
from quayside.sources.tables import read_order_lines


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Compute order totals from the latest version of each item, along with the first line's sales and date.

    Lines are pre-aggregated per item, which spreads very large orders across tasks to avoid skew. Each line
    with a null item id is treated as a separate item.
    """
    updatable_cols = (
        "product_card_id",
        "order_item_quantity",
        "sales",
        "order_item_discount",
    )
    items = (
        lines.filter(col("order_id").isNotNull())
        .groupBy(
            "order_id",
            "order_item_id",
            when(col("order_item_id").isNull(), col("line_no")),
        )
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
            min_by("sales", "line_no").alias("first_sales"),
            min_by(parse_date(col("order_date_dateorders")), "line_no").alias(
                "first_day"
            ),
            *(max_by(name, "line_no").alias(name) for name in updatable_cols),
        )
    )
    first_line_sales = min_by("first_sales", "first_line_no")
    total_sales = F.sum("sales")
    return items.groupBy("order_id").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("item_count"),
        count_distinct("product_card_id").alias("product_count"),
        F.sum("order_item_quantity").alias("total_quantity"),
        total_sales.alias("total_sales"),
        F.sum("order_item_discount").alias("total_discount"),
        first_line_sales.alias("first_line_sales"),
        safe_money_ratio(first_line_sales, total_sales).alias("first_line_share"),
        min_by("first_day", "first_line_no").alias("order_day"),
    )


@job
def order_totals_all_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each order's total value and the share retained by the silver layer's first-line deduplication."""
    return compute_order_totals(read_order_lines(spark, source_dir)).drop("order_day")
