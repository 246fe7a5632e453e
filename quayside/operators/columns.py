"""Operators for renaming and casting DataFrame columns in bulk."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StringType

from quayside.functions.dates import time_literal
from quayside.functions.parsing import from_text, nan_to_null, to_text
from quayside.functions.text import clean_name, quote_identifier


def clean_names(headers: Sequence[str]) -> list[str]:
    """Sanitize headers, raising ``ValueError`` on case-insensitive name collisions."""
    names = [clean_name(header) for header in headers]
    name_counts = Counter(name.lower() for name in names)
    if collisions := [
        raw
        for raw, name in zip(headers, names, strict=True)
        if name_counts[name.lower()] > 1
    ]:
        raise ValueError(f"Column names collide once cleaned: {collisions}")
    return names


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize all column names."""
    return df.toDF(*clean_names(df.columns))


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return (
        df.withColumns({name: nan_to_null(name) for name in double_cols})
        if double_cols
        else df
    )


def stringify(df: DataFrame) -> DataFrame:
    """Convert every column to string, preserving nulls."""
    return df.withColumns(
        {
            field.name: to_text(col(quote_identifier(field.name)), field.dataType)
            for field in df.schema
            if field.dataType != StringType()
        }
    )


def with_types(df: DataFrame, **wanted: DataType) -> DataFrame:
    """Convert the named columns to their target types, parsing strings and using ``try_cast`` otherwise."""
    current_types = {field.name: field.dataType for field in df.schema}
    conversions = {
        name: (
            from_text(col(name), dtype)
            if current_types[name] == StringType()
            else col(name).try_cast(dtype)
        )
        for name, dtype in wanted.items()
        if current_types[name] != dtype
    }
    return df.withColumns(conversions) if conversions else df


def add_audit_timestamp(
    df: DataFrame, run_at: datetime, output_col: str = "processed_at"
) -> DataFrame:
    """Add an audit column containing the run timestamp."""
    return df.withColumn(output_col, time_literal(run_at))
