"""Ingest the manually maintained store spreadsheet."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import job
from quayside.sources.landing import CSV_DIALECT, land, read_landed
from quayside.sources.tables import STORES
from quayside.storage.lake import Lake


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV exports of the spreadsheet. Blank cells become null; other values are unchanged.

    The read fails if the header does not match the declared schema, which indicates a moved or renamed column.
    In files with CRLF line endings, Spark's parser also normalizes CRLF inside a cell to LF.
    """
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        STORES.schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
    )


@job
def ingest_store_sheet(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the stores landing file with the export in ``source_dir``, unless the export is empty."""
    lake = Lake(spark, target_dir)
    land(lake, STORES, read_sheet_export(spark, source_dir))
    return read_landed(lake, STORES)
