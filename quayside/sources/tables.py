"""Source table readers and definitions of the four feeds processed by every warehouse layer."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.operators.columns import nans_to_null
from quayside.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Feed:
    """A source entity and its name in each layer.

    ``name`` is used for landing files and validation suites, and ``table`` in bronze and silver. Silver
    deduplicates on ``key``, keeping the first row by ``position``, the column that identifies a source record.
    """

    name: str
    source: str
    table: str
    raw_table: str
    key: str
    position: str

    @property
    def schema(self) -> StructType:
        """The schema of the source table."""
        return SOURCE_SCHEMAS[self.source]


ORDERS = Feed("orders", "order_lines", "orders", "RAW_ORDERS", "order_id", "line_no")
RETURNS = Feed(
    "returns", "order_returns", "order_returns", "RAW_RETURNS", "return_id", "return_id"
)
COMPLAINTS = Feed(
    "complaints",
    "customer_complaints",
    "customer_complaints",
    "RAW_COMPLAINTS",
    "complaint_id",
    "complaint_id",
)
STORES = Feed(
    "store_regions",
    "store_regions",
    "store_regions",
    "RAW_STORE_REGIONS",
    "store_id",
    "sheet_row",
)
FEEDS = (ORDERS, RETURNS, COMPLAINTS, STORES)


def source_path(source_dir: str, table: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{source_dir}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema, converting NaN to null."""
    return nans_to_null(
        spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(source_dir, table))
    )


def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the order lines source table."""
    return read_source(spark, source_dir, ORDERS.source)


def read_feeds(spark: SparkSession, source_dir: str) -> dict[Feed, DataFrame]:
    """Read the source table for each feed."""
    return {feed: read_source(spark, source_dir, feed.source) for feed in FEEDS}


def deliveries(
    lines_df: DataFrame, run_times: Sequence[datetime]
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield each run time in chronological order with its incremental batch of order lines.

    A batch contains the lines whose ``file_date`` is after the previous run date and on or before the current one.
    """
    remaining_df = lines_df
    for run_at in sorted(run_times):
        yield run_at, remaining_df.filter(col("file_date") <= run_at.date())
        remaining_df = lines_df.filter(col("file_date") > run_at.date())
