"""Source configuration for a pipeline run's five inputs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.partitioning import spread
from quayside.sources.database import Database
from quayside.sources.order_files import scan_order_files
from quayside.sources.rates import (
    parse_daily_documents,
    read_response_files,
    read_documents,
)
from quayside.sources.sheet import read_sheet_export
from quayside.sources.tables import (
    COMPLAINTS,
    ORDERS,
    RETURNS,
    STORES,
    Feed,
    read_source,
    source_path,
)
from quayside.storage.files import exists
from quayside.storage.lake import Lake


@dataclass(frozen=True)
class SourceConfig:
    """Input locations. Each input is read from a Parquet table in ``source_dir`` unless a field overrides it.

    ``order_files`` are Latin-1 CSV files, ``database`` holds the returns and complaints, ``store_sheet``
    is a CSV export, and ``rate_answers`` are JSON files with the exchange rate API responses for the run date.
    ``filed_through`` limits the order lines table to rows with a ``file_date`` on or before that date.
    """

    source_dir: str
    order_files: str | None = None
    database: Database | None = None
    store_sheet: str | None = None
    rate_answers: str | None = None
    filed_through: date | None = None

    def read(self, lake: Lake, feed: Feed, run_date: date) -> DataFrame | None:
        """Read a feed, or return None if its files are missing. Malformed order records are quarantined in the lake."""
        spark = lake.spark
        if feed == ORDERS and self.order_files:
            return (
                scan_order_files(lake, self.order_files, run_date)
                if exists(spark, self.order_files)
                else None
            )
        if feed in (RETURNS, COMPLAINTS) and self.database:
            return self.database.read_table(spark, feed.source, feed.key)
        if feed == STORES and self.store_sheet:
            return (
                read_sheet_export(spark, self.store_sheet)
                if exists(spark, self.store_sheet)
                else None
            )
        if not exists(spark, source_path(self.source_dir, feed.source)):
            return None
        df = read_source(spark, self.source_dir, feed.source)
        if feed == ORDERS and self.filed_through:
            df = df.filter(df.file_date <= self.filed_through)
        return spread(df, feed.position) if feed == ORDERS else df

    def rate_documents(self, spark: SparkSession, run_date: date) -> DataFrame:
        """Read the daily exchange rate documents, from which the caller selects the one for ``run_date``."""
        if self.rate_answers:
            return parse_daily_documents(
                read_response_files(spark, self.rate_answers, run_date)
            )
        return read_documents(spark, self.source_dir)
