"""Exact deduplication that shuffles only candidate duplicates.

Texts are duplicates if they match after removing whitespace, with null treated as empty. Each group keeps the row
with the most code points, breaking ties by smallest id, nulls last. Only one copy of identical rows is kept.

The first pass adds each text's SHA-256 to a counting Bloom filter and reduces each counter to one bit, set if the
count is at least two. The second pass probes those bits. A row with any bit unset is unique and skips the shuffle.
The rest are grouped by their full digest, so a false positive shuffles an extra row but never affects the result.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    try_sum,
    when,
    xxhash64,
)

from quayside.llm.documents import (
    read_documents,
    row_tiebreaker,
    store,
    unpack,
    pack_row,
)
from quayside.llm.expressions import (
    WHITE_SPACE,
    bit,
    integer_divide,
    replace_each,
    text_or_empty,
)
from quayside.operators.dedup import keep_first
from quayside.operators.joins import lookup_join

MAX_FILTER_WORDS = 1 << 21

# Each counting filter block is one long: three lanes of five 4-bit counters. A digest increments one per lane.
_LANES, _COUNTERS, _COUNTER_BITS = 3, 5, 4
_LANE_ONES = [
    sum(
        1 << _COUNTER_BITS * (lane * _COUNTERS + counter)
        for counter in range(_COUNTERS)
    )
    for lane in range(_LANES)
]


class DuplicateBloomFilter:
    """A Bloom filter of the ``text_sha256`` values that occur more than once in a table.

    The filter is broadcast as at most ``max_words`` longs. Exceeding its capacity of about four duplicated digests
    per word only increases the false positive rate.
    """

    def __init__(self, digests_df: DataFrame, max_words: int = MAX_FILTER_WORDS):
        self._blocks = max(digests_df.count(), 1)
        self._max_words = max_words
        blocks_df = (
            digests_df.withColumns(self._address())
            .groupBy("block")
            .agg(try_sum("ones").alias("counters"), count("*").alias("digests"))
        )
        above_one = expr("(counters >> 1) | (counters >> 2) | (counters >> 3)")
        may_overflow = col("digests") >= 1 << _COUNTER_BITS
        flagged_df = blocks_df.withColumn(
            "ones",
            when(may_overflow, -1).otherwise(above_one).bitwiseAND(sum(_LANE_ONES)),
        )
        all_lanes_set = reduce(
            operator.and_,
            (col("ones").bitwiseAND(lane_mask) != 0 for lane_mask in _LANE_ONES),
        )
        folded_df = flagged_df.filter(all_lanes_set).withColumns(self._fold())
        self.words = store(folded_df.groupBy("word").agg(bit_or("mask").alias("bits")))

    def _address(self) -> dict[str, Column]:
        """Map a digest to its ``block`` index and ``ones``, a mask with the low bit of each of its counters set."""

        def hash_bucket(seed: int, n_buckets: int) -> Column:
            return pmod(xxhash64(lit(seed), "text_sha256"), lit(n_buckets))

        increments = sum(
            bit(_COUNTER_BITS * (lane * _COUNTERS + hash_bucket(lane, _COUNTERS)))
            for lane in range(_LANES)
        )
        return {"block": hash_bucket(_LANES, self._blocks), "ones": increments}

    def _fold(self) -> dict[str, Column]:
        """Map ``block`` and ``ones`` to a ``word`` and ``mask``. At one bit per counter, four blocks fit in a word."""
        block = col("block")
        word = integer_divide(block, _COUNTER_BITS) % self._max_words
        return {"word": word, "mask": col("ones") * bit(block % _COUNTER_BITS)}

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definitely unique rows and candidate duplicates, without a shuffle."""
        addressed_df = df.withColumns(self._address()).withColumns(self._fold())
        probed_df = addressed_df.join(broadcast(self.words), "word", "left")
        is_candidate = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        return probed_df.filter(~is_candidate).select(df.columns), probed_df.filter(
            is_candidate
        ).select(df.columns)


def _compute_digests(docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Compute each row's ``text_sha256`` and its ``claim`` sort key. The duplicate with the smallest key is kept."""
    text = text_or_empty()
    sort_key = struct(
        (-length(text)).alias("brevity"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
    digest = sha2(replace_each(text, WHITE_SPACE), 256)
    return docs.select(
        *passthrough_columns, digest.alias("text_sha256"), sort_key.alias("claim")
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return each row's ``keep_id`` (the id retained for its group), ``group_size``, ``kept`` flag and digest."""
    digests_df = store(_compute_digests(docs))
    unique_df, candidates_df = DuplicateBloomFilter(digests_df, max_filter_words).split(
        digests_df
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min("claim").alias("winner"), count("*").alias("group_size")
    )
    distinct_df = candidates_df.groupBy("text_sha256", "claim").agg(
        count("*").alias("copies")
    )
    joined_df = lookup_join(distinct_df, groups_df, ["text_sha256"], "inner")
    exploded_df = joined_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    singletons_df = unique_df.withColumns(
        {"winner": col("claim"), "group_size": lit(1), "copy": lit(1)}
    )
    return exploded_df.unionByName(singletons_df).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        ((col("claim") == col("winner")) & (col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate ``docs``, preserving all columns. Each task reduces a group to one row before the shuffle."""
    unique_df, candidates_df = DuplicateBloomFilter(
        _compute_digests(docs), max_filter_words
    ).split(_compute_digests(docs, pack_row()))
    return unpack(
        unique_df.unionByName(
            keep_first(
                candidates_df, ["text_sha256"], ["claim", row_tiebreaker(candidates_df)]
            )
        )
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and report which one is kept per group."""
    return find_exact_duplicates(read_documents(spark, source_dir))
