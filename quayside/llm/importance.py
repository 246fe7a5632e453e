"""Quality filtering with importance resampling (DSIR).

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two bag-of-n-grams
models over hashed unigrams and bigrams are fitted, one on the target text and one on the raw corpus. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights
and keeping the top k samples k documents without replacement, in proportion to their weights.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from quayside.llm.batches import mix64, iter_text_blocks
from quayside.llm.documents import read_documents, read_labels, store
from quayside.operators.running import number_rows

BUCKETS = 1 << 14

# Log weights are length-normalized to a passage of this many n-grams.
PASSAGE_NGRAMS = 256

_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _WORD if byte.isalnum() or not byte.isascii() else _PUNCTUATION
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)


def hash_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram in a block.

    A token is a run of alphanumeric or punctuation characters. A token that repeats the previous one is replaced
    with a sentinel value, so the models capture repetition even for unseen words.
    """
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]

    positions = (np.arange(len(data)) - np.repeat(starts, np.diff(boundaries))).astype(
        np.uint64
    )
    is_token = byte_classes[starts] != _SPACE
    tokens = np.add.reduceat(mix64((positions + 1) << 8 | data), starts)[is_token]
    text_indices = np.searchsorted(offsets, starts[is_token], "right") - 1

    same_text = text_indices[1:] == text_indices[:-1]
    tokens[1:][same_text & (tokens[1:] == tokens[:-1])] = 1
    bigrams = mix64(tokens[:-1] * 3 + tokens[1:])[same_text]
    buckets = np.concatenate([tokens, bigrams]) % BUCKETS
    return np.concatenate([text_indices, text_indices[1:][same_text]]), buckets.astype(
        np.intp
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        for data, offsets in iter_text_blocks(batch["text"]):
            text_indices, buckets = hash_ngrams(data, offsets)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[is_target[text_indices]], minlength=BUCKETS)
            is_target = is_target[len(offsets) - 1 :]
    seen = np.flatnonzero(raw)
    yield pa.record_batch({"bucket": seen, "raw": raw[seen], "target": target[seen]})


def fit_log_ratios(docs: DataFrame, is_target: Column) -> np.ndarray:
    """Compute each bucket's log probability ratio between the target documents and the full corpus.

    Both distributions are counted in one scan and use add-one smoothing. Each task emits at most ``BUCKETS`` rows.
    """
    counts = (
        docs.select("text", coalesce(is_target, lit(False)).alias("is_target"))
        .mapInArrow(_count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("target"))
    )
    raw, target = np.ones((2, BUCKETS))
    for bucket, raw_count, target_count in counts.collect():
        raw[bucket] += raw_count
        target[bucket] += target_count
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of the full text, or null if it has no tokens."""

    @arrow_udf("double")
    def compute_log_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for data, offsets in iter_text_blocks(texts):
                text_indices, buckets = hash_ngrams(data, offsets)
                counts = np.bincount(text_indices, minlength=len(offsets) - 1)
                sums = np.bincount(text_indices, log_ratios[buckets], len(counts))
                yield pa.array(
                    PASSAGE_NGRAMS * sums / np.maximum(counts, 1), mask=counts == 0
                )

    return compute_log_weights(text)


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise per document, derived from a hash so that task retries are deterministic."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    return -log(-log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact ``k``-th largest value using a range sort: inf if ``k`` is 0, -inf if it exceeds the count."""
    if not k:
        return math.inf
    ranked = number_rows(df.select(column), [], [desc(column)], "rank")
    return max(
        (row[column] for row in ranked.filter(col("rank") == k).collect()),
        default=-math.inf,
    )


@dataclass(frozen=True)
class Sample:
    """The result of resampling.

    ``report`` has ``doc_id``, ``log_weight``, ``gumbel_key`` and ``kept`` for each document. ``contains`` is a
    predicate equivalent to ``kept`` that filters the source documents without a join or a shuffle.
    """

    report: DataFrame
    contains: Column


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | Callable[[DataFrame], int],
    seed: int = 0,
) -> Sample:
    """Sample ``k`` documents using Gumbel top-k.

    ``k`` may be a callable that takes a DataFrame with ``doc_id`` and ``log_weight``. Null, empty and blank texts
    are never sampled. Duplicate rows share a key and are kept or dropped together, so the sample may exceed ``k``.
    """
    weight = log_weight(col("text"), log_ratios)
    noise = gumbel_noise(seed)
    weighted = docs.select("doc_id", weight.alias("log_weight"), noise.alias("noise"))
    keys = store(
        weighted.select(
            "doc_id",
            "log_weight",
            (col("log_weight") + col("noise")).alias("gumbel_key"),
        )
    )
    eligible = keys.dropna(subset="log_weight")
    cutoff = kth_largest(eligible, "gumbel_key", k(eligible) if callable(k) else k)

    def is_sampled(key: Column) -> Column:
        return coalesce(key >= cutoff, lit(False))

    return Sample(
        keys.withColumn("kept", is_sampled(col("gumbel_key"))),
        is_sampled(weight + noise),
    )


def _label_sample(labels: DataFrame, limit: int) -> DataFrame:
    """Return ``(doc_id, good)`` for up to ``limit`` ids, sampled by hash. Conflicting labels count as low quality."""
    valid_labels = labels.select("doc_id", "quality").dropna()
    uniform = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    sampled = valid_labels.filter(uniform < limit / max(valid_labels.count(), 1))
    return store(
        sampled.groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .orderBy(uniform)
        .limit(limit)
    )


def _estimate_good_count(weights: DataFrame, labels: DataFrame) -> int:
    """Estimate the number of good documents by counting those that reach a calibrated weight threshold.

    The threshold is set so that the number of labelled documents above it equals the number labelled good. Unlike
    the fraction of good labels, this estimate does not vary with which documents happen to have been labelled.
    """
    labelled = (
        weights.join(labels, "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.max("log_weight").alias("weight"))
    )
    sorted_labels = labelled.toArrow().sort_by("weight")
    num_negative = sorted_labels["good"].to_pylist().count(False)
    if not num_negative:
        return weights.count()
    lower, upper = [*sorted_labels["weight"].to_pylist(), math.inf][
        num_negative - 1 : num_negative + 1
    ]
    return weights.filter(col("log_weight") >= (lower + upper) / 2).count()


def select_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, seed: int = 0
) -> Sample:
    """Resample towards the documents labelled good, using the estimated number of good documents as the sample size.

    The target model and the estimate use at most ``max_labels`` labelled documents, which bounds the data that is
    broadcast and collected. The raw model, weighting and sampling cover every document. If no document is
    labelled low quality, all documents with at least one token are kept.
    """
    sampled_labels = broadcast(_label_sample(labels, max_labels))
    log_ratios = fit_log_ratios(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id", "left"),
        col("good"),
    )
    return resample(
        docs,
        log_ratios,
        lambda weights: _estimate_good_count(weights, sampled_labels),
        seed,
    )


def quality_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labelled good and report whether it is sampled."""
    return select_quality(
        read_documents(spark, source_dir), read_labels(spark, source_dir)
    ).report
