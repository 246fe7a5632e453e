"""The wire format of the order topic: one flat JSON object per order line."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exists,
    from_json,
    initcap,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
    zip_with,
)
from pyspark.sql.types import MapType

from quayside.functions.parsing import from_text
from quayside.functions.text import is_blank
from quayside.operators.dedup import keep_first
from quayside.operators.json_objects import with_json_object
from quayside.schemas import COLUMN_TO_HEADER, ORDER_FIELDS, TEXT, TIME, build_schema

INGESTED_AT = "kafka_ingested_at"
EXTRA_FIELDS = "extra_fields"

# Data type and payload key of each message field, by column name.
MESSAGE_FIELDS = {**ORDER_FIELDS, INGESTED_AT: TIME}
FIELD_TO_PAYLOAD_KEY = {**COLUMN_TO_HEADER, INGESTED_AT: INGESTED_AT}

POSITION_COLUMNS = ("topic_partition", "topic_offset")
ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "sent_at")

# Defines a total ordering of messages across partitions.
MESSAGE_SORT_COLUMNS = ("sent_at", *POSITION_COLUMNS)

# Missing-value markers: the JSON parser's output for a quoted and an unquoted NaN.
_NAN_TEXTS = ("NaN", '"NaN"')

_BARE_BOOLEAN = r"\b(?:true|false)(?=\s*[,}])"


def encode_line(ingested_at: datetime, line: Column | None = None) -> Column:
    """Serialize an order line row, or the struct ``line`` of order fields, to a JSON payload. Null fields are included."""
    fields = [
        (col(name) if line is None else line[name]).alias(header)
        for name, header in COLUMN_TO_HEADER.items()
    ]
    timestamp = lit(ingested_at.isoformat()).alias(INGESTED_AT)
    return to_json(struct(*fields, timestamp), {"ignoreNullFields": "false"})


def _extract_field(body: Column, name: str) -> Column:
    """Extract a typed field, quoted or not, from a parsed payload. Missing, NaN and unparseable values become null."""
    text = body[FIELD_TO_PAYLOAD_KEY[name]]
    data_type = MESSAGE_FIELDS[name]
    return (
        when(~text.isin(*_NAN_TEXTS), text)
        if data_type == TEXT
        else from_text(text, data_type)
    ).alias(name)


def decode(messages: DataFrame, fields: Collection[str] = MESSAGE_FIELDS) -> DataFrame:
    """Add a ``decodable`` flag and the requested fields to each message; the parser skips all other fields."""
    schema = build_schema(**{FIELD_TO_PAYLOAD_KEY[name]: TEXT for name in fields})
    body = col("body")
    return with_json_object(messages, "payload", schema, "body", allow_nan=True).select(
        *messages.columns,
        body.isNotNull().alias("decodable"),
        *(_extract_field(body, name) for name in fields)
    )


def decode_payload_as_map(messages: DataFrame) -> DataFrame:
    """Add ``body``: the whole payload parsed as a map of strings, or null if it is undecodable."""
    return with_json_object(
        messages, "payload", MapType(TEXT, TEXT), "body", allow_nan=True
    )


def with_extra_fields(messages: DataFrame) -> DataFrame:
    """Add ``extra_fields``: a string map of a decodable payload's undeclared fields, or null if there are none.

    A duplicate key keeps its last value, and null and NaN values are dropped. Booleans become ``True`` or ``False``.
    """

    def parse_extra_entries(payload: Column) -> Column:
        body = from_json(payload, MapType(TEXT, TEXT), {"allowSingleQuotes": "false"})
        return F.filter(
            map_entries(body),
            lambda entry: ~entry["key"].isin(*FIELD_TO_PAYLOAD_KEY.values()),
        )

    def is_boolean_text(entry: Column) -> Column:
        return entry["value"].isin("true", "false")

    def capitalize_boolean(entry: Column, masked_entry: Column) -> Column:
        is_boolean = is_boolean_text(entry) & (masked_entry["value"] == "0")
        return entry.withField(
            "value", when(is_boolean, initcap(entry["value"])).otherwise(entry["value"])
        )

    def should_keep(entry: Column, index: Column) -> Column:
        later_keys = F.slice(col("extras.key"), index + 2, size("extras"))
        return ~array_contains(later_keys, entry["key"]) & ~entry["value"].isin(
            *_NAN_TEXTS
        )

    # The parser returns the same string for true and "true". If either occurs, reparse with unquoted booleans masked.
    masked = when(
        exists("extras", is_boolean_text),
        parse_extra_entries(regexp_replace("payload", _BARE_BOOLEAN, "0")),
    )
    valid_entries = F.filter(
        coalesce(zip_with("extras", masked, capitalize_boolean), "extras"), should_keep
    )
    return (
        messages.withColumn("extras", parse_extra_entries(col("payload")))
        .withColumn("extras", valid_entries)
        .select(
            *messages.columns,
            when(size("extras") > 0, map_from_entries("extras")).alias(EXTRA_FIELDS)
        )
    )


def get_earliest_messages(
    messages: DataFrame, key: str, fields: Collection[str]
) -> DataFrame:
    """Return the envelope and requested fields of the earliest message for each non-null value of ``key``."""
    keyed = (
        decode(messages, [key, *fields])
        .filter(col(key).isNotNull())
        .select(key, *ENVELOPE_COLUMNS, *fields)
    )
    return keep_first(keyed, [key], MESSAGE_SORT_COLUMNS)


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the undecodable messages unchanged, with ``reason`` and ``error`` columns for troubleshooting."""
    is_empty = col("payload").isNull() | is_blank("payload")
    error = (
        when(is_empty, "The message has no payload")
        .when(
            ltrim("payload").startswith("{"),
            "The JSON object is cut off, invalid or followed by more text",
        )
        .otherwise("The payload is not a JSON object")
    )
    reason = when(is_empty, "empty").otherwise("malformed")
    return decoded.filter("NOT decodable").select(
        *ENVELOPE_COLUMNS, "payload", reason.alias("reason"), error.alias("error")
    )
