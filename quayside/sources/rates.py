"""Ingest exchange rate API responses into the landing zone as one document per run date."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    schema_of_variant,
    struct,
    transform_values,
)
from pyspark.sql.types import MapType, VariantType

from quayside.functions.dates import month_start
from quayside.functions.parsing import parse_date
from quayside.jobs import job
from quayside.operators.dedup import keep_last
from quayside.operators.json_objects import with_json_object
from quayside.schemas import DATE, NUMBER, SOURCE_SCHEMAS, TEXT, build_schema
from quayside.sources.tables import source_path
from quayside.storage import files
from quayside.storage.lake import Lake, write_and_count

log = logging.getLogger(__name__)

# Currencies to extract from each response.
CURRENCIES = ("USD", "GBP", "EUR", "CAD", "AUD", "NGN", "JPY", "ZAR")

# Currencies used to value orders, with the default rate (units per USD) for dates that have no rate.
FALLBACK_RATES = {"USD": 1.0, "GBP": 0.79, "EUR": 0.92}

LANDING_TABLE = "landing/exchange_rates"

# Variants preserve the JSON type, which distinguishes the number 0.79 from the string "0.79".
_VARIANT = VariantType()
_RESPONSE_SCHEMA = build_schema(
    base=_VARIANT,
    date=_VARIANT,
    rates=build_schema(**dict.fromkeys(CURRENCIES, _VARIANT)),
)
_LANDING_SCHEMA = build_schema(
    base=TEXT, date=TEXT, rates=MapType(TEXT, NUMBER), run_month=DATE, run_date=DATE
)


def parse_daily_documents(responses_df: DataFrame) -> DataFrame:
    """Parse the latest valid response for each run date into ``(run_date, base, date, rates)``.

    A response is valid if it is a JSON object with string ``base`` and ``date`` fields and a ``rates`` object.
    Only numeric rates for ``CURRENCIES`` are retained.
    """
    valid_df = with_json_object(
        responses_df, "response", _RESPONSE_SCHEMA, "answer"
    ).filter(
        (schema_of_variant("answer.base") == "STRING")
        & (schema_of_variant("answer.date") == "STRING")
        & col("answer.rates").isNotNull()
    )
    raw_rates = map_from_arrays(lit(list(CURRENCIES)), array("answer.rates.*"))
    numeric_rates = map_filter(
        raw_rates,
        lambda _, rate: schema_of_variant(rate).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
    )
    documents_df = valid_df.select(
        "fetch_id",
        "run_date",
        col("answer.base").cast("string").alias("base"),
        col("answer.date").cast("string").alias("date"),
        transform_values(numeric_rates, lambda _, rate: rate.cast("double")).alias(
            "rates"
        ),
    )
    return keep_last(documents_df, ["run_date"], ["fetch_id"]).drop("fetch_id")


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the source responses as daily documents. The result is empty if the source table is missing."""
    paths = files.filter_existing_paths(
        spark, source_path(source_dir, "rate_documents")
    )
    return parse_daily_documents(
        spark.read.schema(SOURCE_SCHEMAS["rate_documents"]).parquet(*paths)
    )


def read_response_files(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read one response per file for ``run_date``, with the source table's columns.

    ``fetch_id`` sorts by file modification time, so newer files count as later fetches.
    """
    return spark.read.text(path, wholetext=True).select(
        struct("_metadata.file_modification_time", "_metadata.file_path").alias(
            "fetch_id"
        ),
        lit(run_date).alias("run_date"),
        col("value").alias("response"),
    )


def get_rates_for_day(documents_df: DataFrame, run_date: date) -> dict[str, float]:
    """Return the exchange rates for ``run_date``, using fallback rates for a missing date or currency."""
    document = documents_df.filter(col("run_date") == run_date).select("rates").first()
    if document is None:
        log.warning(
            "There is no rate document for %s; using the fallback rates", run_date
        )
        return dict(FALLBACK_RATES)
    return {
        code: document.rates.get(code, fallback)
        for code, fallback in FALLBACK_RATES.items()
    }


def land_documents(lake: Lake, documents_df: DataFrame) -> int:
    """Write one JSON file per run date with dynamic partition overwrite, and return the number of dates written."""
    num_partitions = lake.spark.sparkContext.defaultParallelism
    return write_and_count(
        documents_df.withColumn("run_month", month_start("run_date")).repartition(
            num_partitions, "run_month"
        ),
        lambda df: df.write.partitionBy("run_month", "run_date")
        .option("partitionOverwriteMode", "dynamic")
        .json(lake.path(LANDING_TABLE), mode="overwrite"),
    )


def read_landed_documents(lake: Lake) -> DataFrame:
    """Read the documents in the landing zone. The result is empty if nothing has been landed."""
    paths = files.filter_existing_paths(lake.spark, lake.path(LANDING_TABLE))
    return lake.spark.read.json(
        paths, _LANDING_SCHEMA, multiLine=True, mode="FAILFAST"
    ).drop("run_month")


def explode_rates(documents_df: DataFrame) -> DataFrame:
    """Return one row per run date and currency. ``rate_date`` comes from the document's ``date`` field."""
    return documents_df.select("*", explode("rates").alias("currency", "rate")).select(
        "run_date",
        "currency",
        "base",
        parse_date(col("date")).alias("rate_date"),
        "rate",
    )


@job
def fx_daily_landing(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Land one document covering eight currencies per run date, and return the landed rates."""
    lake = Lake(spark, target_dir)
    land_documents(lake, read_documents(spark, source_dir))
    return explode_rates(read_landed_documents(lake))
