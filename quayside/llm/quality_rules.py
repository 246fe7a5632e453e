"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff for word length or symbol ratio does not generalise across text types. Each metric is summarised in
a quantile sketch per language and source, outlier thresholds (Tukey fences) are derived from that group's
quartiles, and the fences are joined back to the document metrics. The texts are read once and never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quayside.llm.documents import read_documents, store
from quayside.llm.expressions import has_word, let, replace_each, text_or_empty, words
from quayside.llm.quantiles import build_sketches, merge_sketches, sketch_quantiles
from quayside.operators.joins import lookup_join

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """An interquartile range (IQR) outlier rule on the ratio of two counts.

    A ratio fails if it is more than a margin above its group's upper quartile or, if two-sided, below the lower.
    The margin is ``reach`` times the IQR and at least ``min_margin``, so that a single symbol does not reject a
    document in a group where most have none.
    """

    name: str
    numerator: str
    denominator: str
    min_margin: float
    two_sided: bool = False
    reach: float = 3.0

    def value(self) -> Column:
        """Return the ratio of the rule's two count columns."""
        return try_divide(self.numerator, self.denominator)

    def fence(self, q1: Column, q3: Column) -> Column:
        """Return the ``low`` and ``high`` thresholds for a group with the given quartiles."""
        margin = greatest((q3 - q1) * self.reach, lit(self.min_margin))
        low = q1 - margin if self.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high"))


RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_margin=1.0, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", min_margin=0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", min_margin=0.3),
    QualityRule("repetition", "n_repeat_words", "n_words", min_margin=0.3),
)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must order them by key."""

    def find_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent_key(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, matches_adjacent_key)

    return let(sort_array(items), find_duplicates)


def count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    A cheap first pass sorts trigrams packed into longs, with a hash in the high bits and the position in the low
    bits. Only those that share a hash are then sorted by their words for an exact comparison.
    """

    def encode_ngram(_: Column, start: Column) -> Column:
        ngram_hash = xxhash64(
            *(get(tokens, start + offset) for offset in range(WINDOW_WORDS))
        )
        return shiftleft(ngram_hash, 32).bitwiseOR(start)

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            F.slice(tokens, start + 1, WINDOW_WORDS).alias("window"),
            start.alias("start"),
        )

    codes = transform(F.slice(tokens, WINDOW_WORDS, size(tokens)), encode_ngram)
    candidates = transform(
        _filter_duplicates_by_key(codes, lambda code: shiftright(code, 32)),
        decode_ngram,
    )
    starts = _filter_duplicates_by_key(candidates, lambda item: item["window"])["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda i: sequence(i, i + WINDOW_WORDS - 1)))
        )
    )


def text_counts() -> Column:
    """Return a struct of a text's ``COUNTS`` and ``n_lines``. Lines without words are ignored; null counts as empty."""
    text = text_or_empty()

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": octet_length(text) - octet_length(replace_each(text, SYMBOLS)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": count_repeated_words(tokens),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), has_word)
    return let(
        words(text),
        lambda tokens: let(
            lines, lambda nonblank_lines: build_counts(tokens, nonblank_lines)
        ),
    )


def compute_adaptive_fences(
    counts: DataFrame, rules: Sequence[QualityRule] = RULES, min_group: int = 100
) -> DataFrame:
    """Compute ``fences``, a map from rule name to low and high thresholds, per ``lang`` and ``source``.

    A group with fewer than ``min_group`` documents falls back to the merged sketches of its language, or to those
    of the whole corpus if the language is also too small.
    """
    rule_values = (
        struct(lit(rule.name).alias("rule"), rule.value().alias("value"))
        for rule in rules
    )
    metrics = counts.select("lang", "source", inline(array(*rule_values)))
    sketches = store(build_sketches(metrics, ["rule", "lang", "source"], "value"))

    def compute_quartiles(name: str, *keys: str) -> DataFrame:
        quartiles = sketch_quantiles(
            merge_sketches(sketches, keys), keys, {"lower": 0.25, "upper": 0.75}
        )
        return quartiles.select(*keys, struct("count", "lower", "upper").alias(name))

    groups = compute_quartiles("own", "rule", "lang", "source")
    groups = lookup_join(
        groups,
        compute_quartiles("language", "rule", "lang"),
        ["rule", "lang"],
        match_nulls=True,
    )
    groups = lookup_join(groups, compute_quartiles("corpus", "rule"), ["rule"])
    eligible_stats = (
        when(level["count"] >= min_group, level)
        for level in (col("own"), col("language"))
    )
    stats = coalesce(*eligible_stats, "corpus")
    fences = (
        when(col("rule") == rule.name, rule.fence(stats["lower"], stats["upper"]))
        for rule in rules
    )
    entries = collect_list(struct("rule", coalesce(*fences)))
    return store(
        groups.groupBy("lang", "source").agg(map_from_entries(entries).alias("fences"))
    )


def judge_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_group: int = 100
) -> DataFrame:
    """Evaluate the quality rules and return each row's ``COUNTS``, ``base_failed``, ``kept`` and ``broken_rules``.

    The base rules reject texts under 50 words, including null and empty ones, and texts that are over 50%
    repetition. Fences are computed from the remaining rows, duplicates included, and their bounds are inclusive.
    A null language or source forms its own group.
    """
    raw_counts = docs.select("doc_id", "lang", "source", inline(array(text_counts())))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    counts = store(
        raw_counts.withColumn(
            "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
        )
    )
    fences = compute_adaptive_fences(
        counts.filter(~col("base_failed")), rules, min_group
    )

    def get_violation(rule: QualityRule) -> Column:
        fence = col("fences")[rule.name]
        return when(~rule.value().between(fence["low"], fence["high"]), rule.name)

    violations = array_compact(array(*map(get_violation, rules)))
    is_valid = ~col("base_failed") & (size(violations) == 0)
    joined = lookup_join(counts, fences, ["lang", "source"], match_nulls=True)
    return joined.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        is_valid.alias("kept"),
        violations.alias("broken_rules")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate every document against the quality thresholds for its language and source."""
    return judge_quality(read_documents(spark, source_dir))
