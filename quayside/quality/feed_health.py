"""Detect two failures that validation rules miss: stale feeds and timestamps that silently parse to null."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, translate

from quayside.defaults import RUN_AT
from quayside.functions.dates import days_apart
from quayside.functions.parsing import parse_date, parse_timestamp
from quayside.jobs import job
from quayside.sources.rates import read_documents
from quayside.sources.tables import read_source

RECENT_DAYS = 28

# Source columns that store dates or timestamps as strings.
TIME_COLUMNS = {
    "order_lines": ["order_date_dateorders", "shipping_date_dateorders"],
    "order_returns": ["return_date"],
    "customer_complaints": ["complaint_date"],
    "store_regions": ["open_date"],
}


def measure_freshness(dates_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute a feed's lag and missing-day counts from a single-column DataFrame of record dates."""
    distinct_dates_df = dates_df.toDF("day").distinct().filter(col("day") <= as_of_date)
    first_day, last_day = F.min("day"), F.max("day")
    return distinct_dates_df.agg(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        days_apart(lit(as_of_date), last_day).alias("days_behind"),
        (days_apart(last_day, first_day) + 1 - count("*")).alias("empty_days"),
        (
            RECENT_DAYS - count_if(days_apart(lit(as_of_date), "day") < RECENT_DAYS)
        ).alias("recent_empty_days"),
    )


def find_unparseable_time_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null strings that fail timestamp parsing, by column and pattern (every digit masked as 9)."""
    unpivoted_df = df.select(*columns).unpivot([], list(columns), "column_name", "text")
    return (
        unpivoted_df.filter(
            col("text").isNotNull() & parse_timestamp(col("text")).isNull()
        )
        .groupBy("column_name", translate("text", "012345678", "9" * 9).alias("shape"))
        .agg(count("*").alias("row_count"), F.min("text").alias("example"))
    )


@job
def source_freshness(
    spark: SparkSession, source_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report each daily feed's latest date and number of missing days, overall and in the last four weeks."""
    date_columns = {
        "order_lines": col("file_date"),
        "order_messages": to_date("sent_at"),
        "order_returns": parse_date(col("return_date")),
        "customer_complaints": parse_date(col("complaint_date")),
    }
    date_dfs = {
        table: read_source(spark, source_dir, table).select(column)
        for table, column in date_columns.items()
    }
    date_dfs["rate_documents"] = read_documents(spark, source_dir).select("run_date")
    reports = (
        measure_freshness(date_dfs[table], run_at.date()).select(
            lit(table).alias("source"), "*"
        )
        for table in date_dfs
    )
    return reduce(DataFrame.union, reports)


@job
def unreadable_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report unparseable timestamp patterns to surface format changes in the sources."""
    reports = (
        find_unparseable_time_patterns(
            read_source(spark, source_dir, table), columns
        ).select(lit(table).alias("source"), "*")
        for table, columns in TIME_COLUMNS.items()
    )
    return reduce(DataFrame.union, reports)
