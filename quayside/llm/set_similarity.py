"""An exact Jaccard self-join on the word sets of lines.

Uses the filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With words in a
global order, rarest first, two similar lines share a word in their *prefixes*; their *lengths* are close; and the
*positions* of that word allow enough remaining overlap. A *bitmap* filter (Sandes et al., 2017) further bounds the
overlap. The filters produce no false negatives, and candidate pairs are verified against the actual words.

The join only checks whether a line has an earlier match, so it never enumerates all pairs of a near-duplicate group.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from quayside.llm.documents import store
from quayside.llm.expressions import bit, integer_divide, words
from quayside.llm.rarity import is_common
from quayside.operators.joins import lookup_join

# Per-set columns used by the filters. Together, these hashes also identify the set.
PROFILE_COLUMNS = ("set_id", "size", "bitmap", "odd_bitmap")

# Sets this large would saturate a 64-bit bitmap, so they get a second bitmap of only their odd tokens.
_LARGE_SET_SIZE = 80

_LANES = 16
_WIDE_BITMAP_WORDS = 8
_WIDE_BITMAP = tuple(f"wide_{i}" for i in range(_WIDE_BITMAP_WORDS))


def _bitmap(tokens: Column | str, odd_only: bool = False) -> Column:
    """Build a 64-bit XOR bitmap of the tokens. Spark interprets lambdas, so bit masks come from a lookup table."""
    masks = (
        "0L" if odd_only and low_bits % 2 == 0 else f"shiftleft(1L, {low_bits // 2})"
        for low_bits in range(128)
    )
    mask_lookup = expr(f"array({', '.join(masks)})")

    def toggle_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(mask_lookup[token.bitwiseAND(127)])

    return aggregate(tokens, lit(0).cast("long"), toggle_bit)


def _with_wide_bitmap(sets: DataFrame) -> DataFrame:
    """Replace each line with a 512-bit bitmap, used to prune pairs that fall just below the threshold."""
    hashes = array_distinct(transform(words(col("line")), lambda word: xxhash64(word)))
    # explode_outer stops Spark from inferring a size filter that would recompute the hashes.
    exploded = sets.withColumn("hashes", hashes).select(
        "set_id", explode_outer("hashes").alias("hashed")
    )
    part_index = col("hashed").bitwiseAND(_WIDE_BITMAP_WORDS - 1)
    mask = bit(F.hash("hashed"))
    parts = (
        bit_xor(when(part_index == i, mask).otherwise(0))
        for i in range(_WIDE_BITMAP_WORDS)
    )
    return sets.drop("line").join(
        exploded.groupBy("set_id").agg(*parts).toDF("set_id", *_WIDE_BITMAP), "set_id"
    )


def _prefix_length(size: Column, min_overlap: Fraction) -> Column:
    """Return the prefix length guaranteed to intersect any ``min_overlap`` fraction of a set's tokens."""
    numerator, denominator = (1 - min_overlap).as_integer_ratio()
    return (integer_divide(size.cast("long") * numerator, denominator) + 1).cast("int")


def _extra_prefix_length(size: Column) -> Column:
    """Return the number of extra prefix tokens, each of which requires one more shared token.

    Long lines need a longer prefix because they can share a single rare word by chance.
    """
    return least(integer_divide(size, 64), lit(3)).cast("int")


def _differing_bits() -> Column:
    """Return a lower bound on the size of the symmetric difference of the sets ``own`` and ``other``."""
    diff, odd_diff = (
        coalesce(expr(f"own.{name} ^ other.{name}"), lit(0))
        for name in ("bitmap", "odd_bitmap")
    )
    return bit_count(diff.bitwiseXOR(odd_diff)) + bit_count(odd_diff)


@dataclass(frozen=True)
class SimilarityJoin:
    """The stages of the join for a given Jaccard ``threshold``. All comparisons use integer arithmetic."""

    threshold: Fraction

    def profiles(self, lines: DataFrame) -> DataFrame:
        """Derive ``PROFILE_COLUMNS`` and ``prefix`` from ``size`` and sorted ``tokens``, keeping ``position``."""
        size = col("size")
        odd_bitmap = when(size >= _LARGE_SET_SIZE, _bitmap("tokens", odd_only=True))
        profile = xxhash64("tokens"), size, _bitmap("tokens"), odd_bitmap
        prefix = F.slice(
            "tokens",
            1,
            _prefix_length(size, self.threshold) + _extra_prefix_length(size),
        )
        return lines.select("position", *profile, prefix).toDF(
            "position", *PROFILE_COLUMNS, "prefix"
        )

    def screen(self, sets: DataFrame) -> DataFrame:
        """Return the ``set_id`` of each distinct set that passes the filters against at least one other set.

        This is the only shuffle of all prefixes, and it carries no text. The semi join stops at a posting's first
        match. To avoid hot keys, postings of common words get a per-set join key and pass unchecked. Sets so small
        that one extra word would put them below the threshold cannot match, and produce no postings.
        """
        sets = sets.filter(self._suffices(col("size"), 2 * col("size") + 1))
        set_key = bitwise_not(shiftrightunsigned("set_id", 1))
        postings = self._postings(sets, lit(0)).drop("doc_rank", "rank", "trail")
        postings = postings.withColumn(
            "token", when(is_common(col("token")), set_key).otherwise(col("token"))
        )
        is_candidate = self._passes_filters() | (col("own.token") < 0)
        condition = (col("own.token") == col("other.token")) & is_candidate
        return (
            postings.alias("own")
            .join(postings.alias("other"), condition, "left_semi")
            .select("set_id")
            .distinct()
        )

    def later_matches(self, sets: DataFrame) -> DataFrame:
        """Return the ``position`` of each set that is similar to an earlier one. Requires the ``line`` column."""
        leader_matches = self._verified(self._pairs_with_leaders(sets), sets)
        bitmaps = store(_with_wide_bitmap(sets))
        others = self._verified(
            self._all_pairs(
                bitmaps.join(leader_matches, "set_id", "left_anti"), bitmaps
            ),
            sets,
        )
        return leader_matches.union(others).select("position")

    def _head_length(self) -> Column:
        """Return the reduced prefix length for the smaller set of a pair, which must share more of its tokens."""
        return _prefix_length(
            col("size"), 2 * self.threshold / (1 + self.threshold)
        ) + _extra_prefix_length(col("size"))

    def _postings(
        self, sets: DataFrame, extra: Column, *passthrough_cols: str
    ) -> DataFrame:
        """Explode each prefix, extended by ``extra`` tokens beyond the minimum, into one row per token.

        ``reach`` is the largest set size that could match, given the tokens from this one on plus ``extra`` before.
        ``trail`` is a hash of the preceding ``extra + 1`` tokens, or null if there are fewer.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        size, rank = col("size"), col("rank")
        prefix = F.slice("prefix", 1, _prefix_length(size, self.threshold) + extra)
        max_overlap = least(size, size - rank + extra).cast("long")
        max_size = (
            integer_divide(max_overlap * (numerator + denominator), numerator) - size
        ).alias("reach")
        prev_hash = when(
            rank > extra, xxhash64(F.slice("prefix", rank - extra, extra + 1))
        ).alias("trail")
        postings = sets.select("*", posexplode(prefix).alias("rank", "token"))
        return postings.select(
            "position.doc_rank",
            *PROFILE_COLUMNS,
            "rank",
            "token",
            max_size,
            prev_hash,
            *passthrough_cols,
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with this ``overlap`` and combined ``total_size`` meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= total_size.cast("long") * numerator
        )

    def _passes_filters(self) -> Column:
        """Build the filter for postings ``own`` and ``other`` of one token. ``reach`` covers length and position."""
        total_size = col("own.size") + col("other.size")
        within_bounds = expr(
            "other.size <= own.reach AND own.size <= other.reach AND own.set_id != other.set_id"
        )
        return within_bounds & self._suffices(
            shiftright(total_size - _differing_bits(), 1), total_size
        )

    def _pairs_with_leaders(self, sets: DataFrame) -> DataFrame:
        """Pair each set with at most one leader, the closest by bitmap distance. This resolves most near-duplicates.

        Each token's postings are hashed into buckets (``lane``). The earliest posting of each bucket with more than
        one is a leader, and is compared with all postings of that token.
        """
        postings = self._postings(sets, lit(0)).drop("rank")
        fields = (
            min_by(name, "doc_rank").alias(name)
            for name in postings.drop("token").columns
        )
        buckets = postings.groupBy("token", pmod("set_id", lit(_LANES)).alias("lane"))
        leaders = store(
            buckets.agg(*fields, count("*").alias("postings")).filter("postings > 1")
        )
        candidates_by_set = self._meet(postings, leaders).groupBy("own.set_id")
        return candidates_by_set.agg(
            min_by("other.set_id", _differing_bits()).alias("earlier_id")
        )

    def _all_pairs(self, probes: DataFrame, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs between ``probes`` and earlier sets.

        The join key is the token's bitwise complement when the probe is the smaller set of the pair, so two prefix
        tails are never joined.
        """

        def build_postings(side: DataFrame, larger_key: Column) -> DataFrame:
            join_keys = when(
                col("rank") < self._head_length(),
                array(larger_key, bitwise_not(larger_key)),
            )
            postings = self._postings(
                side, _extra_prefix_length(col("size")), *_WIDE_BITMAP
            )
            return postings.withColumn(
                "token", explode(join_keys.otherwise(array(larger_key)))
            )

        extra = _extra_prefix_length(least("own.size", "other.size"))
        total_size = col("own.size") + col("other.size")
        hamming_distance = sum(
            expr(f"bit_count(own.{part} ^ other.{part})") for part in _WIDE_BITMAP
        )
        key_matches_size_order = expr("(own.size < other.size) = (own.token < 0)")
        condition = key_matches_size_order & self._suffices(
            shiftright(total_size - hamming_distance, 1), total_size
        )
        pairs = self._meet(
            build_postings(probes, col("token")),
            build_postings(sets, bitwise_not("token")),
            condition,
        )
        by_pair = pairs.groupBy("own.set_id", col("other.set_id").alias("earlier_id"))
        return (
            by_pair.agg((count("*") > F.max(extra)).alias("enough"))
            .filter("enough")
            .drop("enough")
        )

    def _meet(
        self, left: DataFrame, right: DataFrame, *costly_filters: Column
    ) -> DataFrame:
        """Join postings to earlier ones that pass the filters, evaluating ``costly_filters`` last.

        Postings with equal ``trail`` hashes are skipped, as the pair has already matched on enough earlier tokens.
        """
        in_order = expr("own.token = other.token AND own.doc_rank >= other.doc_rank")
        is_new = expr("(own.trail = other.trail) IS NOT TRUE")
        return left.alias("own").join(
            right.alias("other"),
            [in_order, is_new, self._passes_filters(), *costly_filters],
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the id and position of sets whose exact similarity to an earlier candidate meets the threshold."""
        lines = sets.select("set_id", struct("position", "size", "line").alias("own"))
        pairs = lookup_join(pairs, lines, ["set_id"], "inner")
        pairs = lookup_join(
            pairs, lines.toDF("earlier_id", "other"), ["earlier_id"], "inner"
        )
        overlap = F.size(
            array_intersect(words(col("own.line")), words(col("other.line")))
        )
        is_similar = self._suffices(overlap, col("own.size") + col("other.size"))
        return store(
            pairs.filter(expr("other.position < own.position") & is_similar).select(
                "set_id", "own.position"
            )
        )
