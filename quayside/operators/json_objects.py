"""Strict parsing of strings that must contain exactly one JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_END_SENTINEL = "_end_of_text"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _has_bare_infinity(text: Column) -> Column:
    """Detect unquoted infinity literals, which are invalid JSON but accepted by the parser when NaN is allowed."""
    unquoted = regexp_replace(text, _JSON_STRING_PATTERN, "")
    return (text.contains("Infinity") | text.contains("INF")) & unquoted.contains("I")


def with_json_object(
    df: DataFrame,
    input_col: str,
    schema: StructType | MapType,
    output_col: str,
    allow_nan: bool = False,
) -> DataFrame:
    """Parse ``input_col`` into ``output_col`` using ``schema``, giving null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array
    that ends with a sentinel object, and is accepted only if the sentinel is the second element.
    """
    if isinstance(schema, StructType):
        schema = StructType([*schema, StructField(_END_SENTINEL, StringType())])
    text = col(input_col)
    parsed = from_json(
        concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":"."}}]')),
        ArrayType(schema),
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
        },
    )
    is_valid = (size("_values") == 2) & get("_values", 1)[_END_SENTINEL].isNotNull()
    if allow_nan:
        is_valid &= ~_has_bare_infinity(text)
    # The generator blocks predicate pushdown, so the text is parsed only once however the result is used.
    json_object = explode(array(when(is_valid, get("_values", 0))))
    return df.withColumn("_values", parsed).select(
        *df.columns, json_object.alias(output_col)
    )
