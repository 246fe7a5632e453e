"""Column expressions for strings and arrays.

Whitespace is U+0020 and U+0009 to U+000D; a word is a run of non-whitespace characters.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    contains,
    lit,
    replace,
    split,
    transform,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def replace_each(text: Column, characters: str, replacement: str = "") -> Column:
    """Replace each character in a small set. Byte searches are several times faster than a regular expression."""
    for character in characters:
        text = replace(text, lit(character), lit(replacement))
    return text


def normalize_whitespace(text: Column) -> Column:
    """Replace every whitespace character except line feed with a space."""
    rare_chars = WHITE_SPACE.replace(" ", "").replace("\n", "")
    has_rare_chars = reduce(
        operator.or_,
        (contains(text.cast("binary"), lit(char.encode())) for char in rare_chars),
    )
    return when(has_rare_chars, replace_each(text, rare_chars, " ")).otherwise(text)


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace, keeping the empty strings from leading, trailing or consecutive whitespace."""
    return split(replace_each(normalize_whitespace(text), "\n", " "), " ")


def words(text: Column) -> Column:
    """Return the words of a text, in order."""
    return array_remove(split_on_whitespace(text), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return text.rlike(r"\S")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. In a lambda, Spark would evaluate it per element."""
    return transform(array(value), body)[0]


def bit(position: Column) -> Column:
    """Return a long with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for every long."""
    return call_function("div", dividend, lit(divisor))
