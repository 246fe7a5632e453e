"""Bronze layer: landing files loaded as tables, with sanitized column names and no rows filtered out."""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, length, lit, struct

from quayside.functions.measures import sum_or_zero
from quayside.jobs import job
from quayside.operators.columns import nans_to_null, sanitize_columns
from quayside.operators.partitioning import WIDE_SPLIT_BYTES, spread
from quayside.session import map_in_parallel, setting
from quayside.sources.landing import land, read_landing_files
from quayside.sources.tables import ORDERS, Feed, read_feeds
from quayside.storage.lake import StagedData, Lake


def draft_bronze(lake: Lake, records: DataFrame) -> AbstractContextManager[StagedData]:
    """Stage records with raw file headers in bronze format, without modifying the bronze table."""
    return lake.draft(nans_to_null(sanitize_columns(records)))


def load_bronze(lake: Lake, feed: Feed, records: DataFrame | StagedData) -> DataFrame:
    """Overwrite a feed's bronze table from records with raw file headers, and return the stored table.

    Records already staged by :func:`draft_bronze` are published without being rewritten.
    """
    if isinstance(records, StagedData):
        return lake.publish(f"bronze/{feed.table}", records)
    # Limit the row group size: silver sorts bronze per input split, and a split is at least one row group.
    with setting(lake.spark, "parquet.block.size", str(WIDE_SPLIT_BYTES // 2)):
        return lake.replace(
            f"bronze/{feed.table}", nans_to_null(sanitize_columns(records))
        )


def read_bronze(lake: Lake, feed: Feed) -> DataFrame:
    """Read a bronze table with the lowercase column names that all downstream layers use."""
    bronze = lake.read(f"bronze/{feed.table}")
    return bronze.toDF(*(name.lower() for name in bronze.columns))


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a load with its source."""

    def build_column_totals(position: int, name: str, is_string: bool) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(position).cast("long").alias("column_no"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            (sum_or_zero(length(name)) if is_string else lit(None))
            .cast("long")
            .alias("text_length"),
        )

    totals = [
        build_column_totals(position, name, dtype == "string")
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*totals).alias("columns")).select(inline("columns"))


@job
def bronze_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Land the four feeds, load them into bronze, and return control totals for every stored column."""
    lake = Lake(spark, target_dir)
    tables = read_feeds(spark, source_dir)
    tables[ORDERS] = spread(tables[ORDERS], ORDERS.position)

    def load_feed(feed: Feed) -> DataFrame:
        land(lake, feed, tables[feed])
        bronze = load_bronze(lake, feed, read_landing_files(lake, feed))
        return compute_control_totals(bronze).select(
            lit(feed.table).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map_in_parallel(spark, load_feed, tables).values())
