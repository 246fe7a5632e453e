"""Strict conversions between strings and typed values. Malformed input returns null and never raises.

Spark's built-in casts accept more than the feeds allow (time zones, padding, ``1d``, ``Infinity``), so each parser
validates the format first. None of them depends on the session's time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nanvl,
    regexp_replace,
    replace,
    to_json,
    trim,
    upper,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    TimestampNTZType,
)

_US_TIMESTAMP_PATTERN = r"\d{1,2}/\d{1,2}/(?!0000)\d{4} \d{1,2}:\d\d(?::\d\d)?"
_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
TIMESTAMP_PATTERN = rf"^(?:{_US_TIMESTAMP_PATTERN}|{_ISO_TIMESTAMP_PATTERN})\z"
_US_DAY = r"^(\d+)/(\d+)/(\d+)"
_YEAR_FIRST = "$3-$1-$2"
NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?\d{1,18} *\z"

# Lowercase strings that represent true in the source data.
TRUE_STRINGS = ("true", "t", "yes", "y", "1")


def parse_timestamp(text: Column) -> Column:
    """Parse an ``M/d/yyyy H:mm[:ss]`` or ISO string as ``timestamp_ntz``. Date-only values default to midnight."""
    return when(
        text.rlike(TIMESTAMP_PATTERN),
        regexp_replace(text, _US_DAY, _YEAR_FIRST).try_cast("timestamp_ntz"),
    )


def parse_timestamp_sql(column: str) -> str:
    """Return the SQL equivalent of :func:`parse_timestamp`, for use in catalog views."""
    year_first = f"regexp_replace({column}, r'{_US_DAY}', '{_YEAR_FIRST}')"
    return f"CASE WHEN {column} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({year_first} AS TIMESTAMP_NTZ) END"


def parse_date(text: Column) -> Column:
    """Parse a string with :func:`parse_timestamp` and return the date part."""
    return parse_timestamp(text).cast("date")


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, allowing a sign, decimals, an exponent and surrounding spaces."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse a numeric string as a long. Ties round away from zero, so ``3.0`` and ``2.5`` both give 3."""
    magnitude = F.abs(parse_number(text))
    # Handle extreme exponents using the double value: a decimal cast would expand them digit by digit.
    return (
        when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
        .when(magnitude < 0.25, 0)
        .when(magnitude < 1e19, text.try_cast("decimal(38,0)").try_cast("long"))
    )


def parse_flag(text: Column) -> Column:
    """Parse a manually entered boolean. Unrecognised values and nulls are false."""
    return coalesce(lower(trim(text.cast("string"))).isin(*TRUE_STRINGS), lit(False))


def text_is_true(text: Column) -> Column:
    """Parse a boolean written by :func:`to_text`: only ``true`` (case-insensitive, not trimmed) is true."""
    return upper(text).eqNullSafe("TRUE")


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. The feeds use NaN for missing values, but Spark sorts it above all other numbers."""
    return nanvl(column, lit(None))


_PARSERS = {
    StringType(): lambda text: text,
    DoubleType(): parse_number,
    LongType(): parse_whole,
    BooleanType(): text_is_true,
    DateType(): parse_date,
    TimestampNTZType(): parse_timestamp,
}


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a string column using the parser for ``data_type``."""
    return _PARSERS[data_type](text)


def to_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string that round-trips through :func:`from_text`, or a map as JSON. NaN becomes null."""
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, DoubleType | FloatType):
        # NUMBER_PATTERN rejects "Infinity", so write an exponent that overflows to infinity when parsed.
        return replace(nan_to_null(value).cast("string"), lit("Infinity"), lit("1E999"))
    if isinstance(data_type, MapType):
        return to_json(value)
    return value.cast("string")
