"""Create small DataFrames from literal values, such as a job's status records."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from records and a DDL schema. Unlike ``createDataFrame``, this needs no Python worker."""
    records_array = from_json(
        lit(json.dumps(list(records), default=str)), f"array<struct<{schema_ddl}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(records_array))
