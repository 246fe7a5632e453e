"""Corpus-wide removal of exact and near-duplicate lines.

Text is split on line feeds and lines are compared as sets of words. A line is removed if its Jaccard similarity
to any earlier line, in the same document or another, reaches the threshold. Comparisons use the original input,
so a removed line can still match later lines.

Lines with identical word sets are deduplicated before the similarity join, keeping the first. Most remaining
lines have no possible match. Prefix filtering prunes those, and text is fetched only to verify the candidates.
"""

from contextlib import ExitStack
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayside.llm.documents import (
    KEY,
    document_key_columns,
    read_documents,
    store,
    stored,
    unpack_edited,
    pack_row,
)
from quayside.llm.expressions import bit, let, normalize_whitespace
from quayside.llm.rarity import compute_frequency_levels, with_tokens, word_hashes
from quayside.llm.set_similarity import PROFILE_COLUMNS, SimilarityJoin
from quayside.operators.dedup import keep_first
from quayside.session import setting
from quayside.storage.scratch import cached

JACCARD_THRESHOLD = 0.8


def _position() -> Column:
    return struct(*KEY, "line_no").alias("position")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the ``position`` and word ``hashes`` of each non-blank line."""
    normalized = normalize_whitespace(col("text"))
    lines = texts.select(
        *KEY, posexplode(split(normalized, "\n")).alias("line_no", "line")
    )
    return lines.filter(ltrim("line") != "").select(
        _position(), word_hashes(col("line")).alias("hashes")
    )


def _unselected_positions(lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the ``position`` of each line not in ``selected``. Shuffles per-document bitmaps of 64 lines per row."""
    tagged = lines.select("position.*", lit(False).alias("chosen")).union(
        selected.select("position.*", lit(True))
    )
    line_bit = bit(col("line_no"))
    unselected_mask = bit_or(line_bit).bitwiseXOR(
        bit_or(when(col("chosen"), line_bit).otherwise(0))
    )
    blocks = tagged.groupBy(*KEY, col("line_no").bitwiseAND(-64).alias("first"))
    blocks = blocks.agg(
        F.max("line_no").alias("last"), unselected_mask.alias("marks")
    ).filter("marks != 0")
    line_numbers = blocks.withColumn("line_no", explode(sequence("first", "last")))
    return line_numbers.filter(col("marks").bitwiseAND(line_bit) != 0).select(
        _position()
    )


def _with_lines(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``line`` column with the text at each set's position."""
    sets_by_doc = sets.groupBy(*(f"position.{name}" for name in KEY)).agg(
        collect_list(struct("*")).alias("sets")
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "sets",
            lambda entry: entry.withField("line", lines[entry["position"]["line_no"]]),
        )

    joined = texts.join(sets_by_doc, list(KEY)).select(
        *KEY, let(split("text", "\n"), attach_lines).alias("sets")
    )
    return joined.dropDuplicates(list(KEY)).select(inline("sets"))


def find_duplicate_lines(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return the key and ``removed_lines`` (sorted, zero-based line numbers) of each document with duplicate lines."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    join = SimilarityJoin(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(*document_key_columns(), "text")

    # The scratch tables are mostly hashes, so Parquet would build dictionaries only to fall back to plain encoding.
    with setting(docs.sparkSession, "parquet.enable.dictionary", "false"):
        with ExitStack() as sets_scope, ExitStack() as profiles_scope:
            with cached(_hash_lines(texts), StorageLevel.DISK_ONLY) as lines:
                tokenized = with_tokens(
                    lines, "hashes", compute_frequency_levels(lines, "hashes")
                )
                profiles = profiles_scope.enter_context(
                    stored(join.profiles(tokenized))
                )
            distinct_sets = sets_scope.enter_context(
                stored(keep_first(profiles, PROFILE_COLUMNS, ["position"]))
            )
            exact_duplicates = store(_unselected_positions(profiles, distinct_sets))
            profiles_scope.close()
            candidate_sets = distinct_sets.join(
                store(join.screen(distinct_sets)), "set_id", "left_semi"
            )
            candidate_lines = store(_with_lines(candidate_sets, texts))

        duplicates = exact_duplicates.union(join.later_matches(candidate_lines)).select(
            "position.*"
        )
        return store(
            duplicates.groupBy(*KEY).agg(
                sort_array(collect_set("line_no")).alias("removed_lines")
            )
        )


def _without_removed_lines(text: Column) -> Column:
    """Return the text without the lines listed in ``removed_lines``, or null if that column is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        col("removed_lines").isNotNull(), let(split(text, "\n"), join_remaining_lines)
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Remove duplicate lines from each document's text, preserving all rows and columns.

    Blank lines are always kept. Null text stays null, and a document whose lines are all removed is kept with
    empty text. Duplicate rows are treated as one document and get the same text.
    """
    df = docs.select(pack_row(), *document_key_columns()).join(
        find_duplicate_lines(docs, threshold), list(KEY), "left"
    )
    return unpack_edited(df, _without_removed_lines(col("row.text")))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate lines at 80% Jaccard similarity and return each document's text and removed line numbers."""
    docs = read_documents(spark, source_dir)
    df = docs.select("doc_id", "text", *document_key_columns()).join(
        find_duplicate_lines(docs), list(KEY), "left"
    )
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    return df.select(
        "doc_id",
        coalesce(_without_removed_lines(col("text")), "text").alias("text"),
        size(removed_lines).cast("long").alias("n_removed"),
        removed_lines.alias("removed_lines"),
    )
