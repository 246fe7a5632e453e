"""The documents table and the conventions shared by all corpus operators.

A document has an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and ``source``. All of
these columns are nullable, and ids need not be unique.

* Corpus order is by id, nulls last, and then by a hash of the text.
* Rows with the same id and text are duplicates of one document and tie in corpus order.
* Other input columns never collide with an operator's intermediate columns, regardless of name. Operators that
  return them pass them through unchanged, except that a result column replaces an input column of the same name.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from quayside.sources.tables import source_path
from quayside.storage.scratch import materialize, materialized

KEY = ("doc_rank", "text_hash")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the documents table from ``source_dir``."""
    return spark.read.parquet(source_path(source_dir, "documents"))


def read_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels table from ``source_dir``: ``doc_id`` and ``quality`` (1 for good, 0 for poor)."""
    return spark.read.parquet(source_path(source_dir, "labels"))


def document_key_columns() -> list[Column]:
    """Build the ``KEY`` columns. They are never null, identify a document, and sort in corpus order."""
    rank = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [rank.alias("doc_rank"), xxhash64("text").alias("text_hash")]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct, so they pass through an operator unchanged."""
    return struct("*").alias("row")


def row_tiebreaker(rows: DataFrame) -> Column:
    """Build a final sort key to break ties between packed rows with the same text."""
    non_text_fields = [
        name for name in rows.schema["row"].dataType.names if name.lower() != "text"
    ]
    return struct(*(col("row")[name] for name in non_text_fields)).cast("string")


def unpack(rows: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing fields of the same name in place."""
    field_names = rows.schema["row"].dataType.names
    row_columns = [
        result_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in field_names
    ]
    return rows.select(
        *row_columns, *(column.alias(name) for name, column in result_columns.items())
    )


def unpack_edited(rows: DataFrame, edited_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and ``n_chars`` (if present) where ``edited_text`` is not null."""
    rows = rows.select("row", edited_text.alias("edited"))
    result_columns = {"text": coalesce("edited", "row.text")}
    if "n_chars" in (schema := rows.schema["row"].dataType).names:
        result_columns["n_chars"] = coalesce(
            length("edited").cast(schema["n_chars"].dataType), "row.n_chars"
        )
    return unpack(rows, **result_columns)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless it is explicitly configured.

    Spark would otherwise keep each step's shuffle files on the executors' disks until garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP, None)
    if previous_value is None:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the cluster's shared scratch directory and clean up the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`store`, but scoped to a ``with`` block. Use for large tables that later steps don't need."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            materialized_df = stack.enter_context(materialized(rows))
        yield materialized_df
