"""Helpers for cleaning column names and manually entered labels."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate, trim, upper

# Characters that table formats reject in column names, in addition to spaces.
FORBIDDEN_NAME_CHARS = "(){},;=\n\t"


def clean_name(name: str) -> str:
    """Replace spaces with underscores and remove forbidden characters, preserving case."""
    return name.translate(str.maketrans(" ", "_", FORBIDDEN_NAME_CHARS))


def quote_identifier(name: str) -> str:
    """Quote an identifier for SQL and ``select``, so it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def clean_name_column(name: Column | str) -> Column:
    """Apply the :func:`clean_name` rules to the values of a column."""
    return translate(name, " " + FORBIDDEN_NAME_CHARS, "_")


def upper_label(text: Column | str) -> Column:
    """Normalize a place name by trimming spaces and converting to uppercase."""
    return upper(trim(text))


def lower_label(text: Column | str) -> Column:
    """Normalize free text for grouping or matching by trimming spaces and converting to lowercase."""
    return lower(trim(text))


def is_blank(text: Column | str) -> Column:
    """Return whether a string is empty or contains only spaces. Null input returns null."""
    return trim(text) == ""
