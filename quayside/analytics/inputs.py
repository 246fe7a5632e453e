"""Input DataFrames for reports, using the same column names as the staging views.

They are lazy views of the source tables, so a report reads and shuffles only the columns it uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from quayside.functions.measures import shipping_delay
from quayside.functions.parsing import parse_date, parse_flag
from quayside.models.silver import first_records
from quayside.models.staging import SOURCE_COLUMN_MAP
from quayside.operators.columns import with_types
from quayside.operators.dedup import keep_last
from quayside.schemas import TIME
from quayside.sources.tables import (
    COMPLAINTS,
    ORDERS,
    RETURNS,
    read_order_lines,
    read_source,
)


def standardize_order_lines(lines: DataFrame) -> DataFrame:
    """Apply staging column names, parse timestamps, and add ``order_day`` and ``shipping_delay_days``."""
    renamed = lines.withColumnsRenamed(
        {source: target for target, source in SOURCE_COLUMN_MAP.items()}
    )
    return with_types(renamed, order_date=TIME, shipping_date=TIME).withColumns(
        {
            "order_day": to_date("order_date"),
            "shipping_delay_days": shipping_delay(
                "days_shipping_real", "days_shipping_scheduled"
            ),
        }
    )


def read_all_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all order lines, including duplicates and corrections."""
    return standardize_order_lines(read_order_lines(spark, source_dir))


def read_all_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the first line of each order, as in the silver layer. Lines with a null order id count as one order."""
    return standardize_order_lines(
        first_records(ORDERS, read_order_lines(spark, source_dir))
    )


def read_orders_with_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the first line of each order with a non-null id."""
    return read_all_orders(spark, source_dir).filter(col("order_id").isNotNull())


def read_current_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the latest record for each non-null ``order_item_id``, so corrections replace the originals."""
    lines = read_order_lines(spark, source_dir).filter(col("order_item_id").isNotNull())
    return standardize_order_lines(keep_last(lines, ["order_item_id"], ["line_no"]))


def read_deduplicated_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and deduplicate returns, parsing ``return_date``."""
    return with_types(
        first_records(RETURNS, read_source(spark, source_dir, RETURNS.source)),
        return_date=TIME,
    )


def read_deduplicated_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and deduplicate complaints, adding ``complaint_day`` and parsing the ``resolved`` flag."""
    return first_records(
        COMPLAINTS, read_source(spark, source_dir, COMPLAINTS.source)
    ).withColumns(
        {
            "complaint_day": parse_date(col("complaint_date")),
            "resolved": parse_flag(col("resolved")),
        }
    )
