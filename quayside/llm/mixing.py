"""Mix data sources according to target weights.

Each source has a word budget. Its documents are ordered by hash and sampled in that order, over multiple epochs
if needed, until the budget is met exactly. Ordering uses a range sort: a source's keys are split into equal
ranges, one window computes running word counts within each range, and a second window over the per-range totals
adds the offset of the preceding ranges. No task processes more than a few ranges of a source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quayside.llm.documents import read_documents, store, unpack_edited, pack_row
from quayside.llm.expressions import integer_divide, text_or_empty, words

RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixtureSpec:
    """Configuration for a data mixture.

    ``weights`` is either a mapping from source to weight, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The target size is ``scale`` times the corpus word
    count. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    scale: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def weight(self) -> Column:
        """Return the weight expression for a DataFrame with one row per ``source``."""
        if isinstance(self.weights, Mapping):
            cases = (
                when(col("source").eqNullSafe(name), float(value))
                for name, value in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return get(
            lit([float(value) for value in self.weights]),
            source_idx % len(self.weights),
        )


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def compute_source_targets(sources: DataFrame, recipe: MixtureSpec) -> DataFrame:
    """Add the ``target`` word count to a DataFrame of ``(source, source_size)``.

    Uses water-filling: repeatedly redistributing the excess converges to a single rate of words per unit weight.
    Sources saturate in order of capacity / weight, and the final rate is the maximum of remaining words /
    remaining weight over all prefixes of that order.
    """
    weighted = sources.withColumns(
        {"weight": recipe.weight(), "capacity": col("source_size") * recipe.max_epochs}
    )
    all_sources = Window.partitionBy()
    fill_order = Window.orderBy(
        try_divide("capacity", "weight").asc_nulls_last(), "source"
    )
    words_left = F.sum("source_size").over(
        all_sources
    ) * recipe.scale - _exclusive_running_sum("capacity", fill_order)
    weight_left = F.sum("weight").over(all_sources) - _exclusive_running_sum(
        "weight", fill_order
    )
    with_rates = weighted.withColumn(
        "rate", when(col("weight") > 0, try_divide(words_left, weight_left))
    )
    allocation = coalesce(col("weight") * F.max("rate").over(all_sources), lit(0.0))
    return with_rates.select(
        *sources.columns,
        least(col("capacity").cast("double"), allocation).alias("target")
    )


def _with_sampling_keys(
    docs: DataFrame, recipe: MixtureSpec, passthrough_col: Column | str
) -> DataFrame:
    """Compute each document's word count (``size``), hash sort ``key`` and ``block`` (source and key range)."""
    num_ranges = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key = shiftrightunsigned(
        xxhash64(lit("mix"), lit(recipe.seed), "doc_id", "text"), 1
    )
    block = struct("source", integer_divide(key, 2**63 // num_ranges).alias("range"))
    word_count = size(words(text_or_empty())).cast("long")
    return docs.select(
        passthrough_col,
        word_count.alias("size"),
        key.alias("key"),
        block.alias("block"),
    )


def _apply_word_budgets(keyed: DataFrame, recipe: MixtureSpec) -> DataFrame:
    """Add ``source_size``, ``target``, ``position`` (word offset within an epoch) and ``taken`` (words sampled)."""
    blocks = store(keyed.groupBy("block").agg(F.sum("size").alias("block_size")))
    sources = blocks.groupBy(col("block.source").alias("source")).agg(
        F.sum("block_size").alias("source_size")
    )
    block_start = _exclusive_running_sum(
        "block_size", Window.partitionBy("block.source").orderBy("block.range")
    )
    block_offsets = store(
        blocks.withColumn("block_start", block_start)
        .join(
            compute_source_targets(sources, recipe),
            col("block.source").eqNullSafe(col("source")),
        )
        .drop("block_size")
    )

    doc_offsets = keyed.withColumn(
        "within",
        _exclusive_running_sum("size", Window.partitionBy("block").orderBy("key")),
    )
    joined = doc_offsets.join(block_offsets, "block").withColumn(
        "position", col("block_start") + col("within")
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - col("position"), lit(0))
    )
    return joined.withColumn(
        "taken", integer_divide(budget, epoch_size) * col("size") + partial_epoch_words
    )


def plan_mix(docs: DataFrame, recipe: MixtureSpec = MixtureSpec()) -> DataFrame:
    """Return each row's word count (``size``), its source's size and ``target``, and the words sampled (``taken``).

    Per source, ``taken`` sums to the rounded target. Null sources form their own group, null text has zero words,
    and duplicate rows count separately. The result is independent of partitioning. No text is shuffled.
    """
    plan = _apply_word_budgets(
        store(_with_sampling_keys(docs, recipe, "doc_id")), recipe
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )


def mix_sources(docs: DataFrame, recipe: MixtureSpec = MixtureSpec()) -> DataFrame:
    """Return the documents sampled by :func:`plan_mix`, with all columns, once per epoch in which they appear.

    If a budget runs out mid-document, that copy is truncated after the last budgeted word. Documents with no
    words are always excluded.
    """
    sampled = _apply_word_budgets(
        _with_sampling_keys(docs, recipe, pack_row()), recipe
    ).filter(col("taken") > 0)
    copies = sampled.select(
        "row", "size", explode(sequence("taken", lit(1), -col("size"))).alias("owed")
    )
    truncated_text = array_join(
        F.slice(split("row.text", r"(?<=\S)(?=\s)"), 1, col("owed").cast("int")), ""
    )
    return unpack_edited(copies, when(col("owed") < col("size"), truncated_text))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the words sampled per document for a mixture of 150% of the corpus with source weights 5, 2, 1."""
    return plan_mix(read_documents(spark, source_dir))
