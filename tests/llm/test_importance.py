import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, log

from quayside.llm.batches import iter_text_blocks
from quayside.llm.documents import read_documents, read_labels
from quayside.llm.importance import (
    BUCKETS,
    gumbel_noise,
    hash_ngrams,
    kth_largest,
    quality_resampling,
    resample,
    select_quality,
)
from tests.comparison import assert_rows
from tests.llm.brute_force import words
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_dataframe,
    make_numbered_docs,
)


def count_ngram_buckets(texts):
    """Return a Counter of n-gram hash buckets for each text."""
    [(data, bounds)] = iter_text_blocks(pa.array(texts, pa.string()))
    text_indices, buckets = hash_ngrams(data, bounds)
    return [Counter(buckets[text_indices == i].tolist()) for i in range(len(texts))]


def test_unigrams_and_bigrams_are_hashed_independently_per_text():
    batch_counts = count_ngram_buckets(EDGE_CASE_TEXTS)
    assert batch_counts == [count_ngram_buckets([text])[0] for text in EDGE_CASE_TEXTS]
    for text, ngrams in zip(EDGE_CASE_TEXTS, batch_counts, strict=True):
        tokens = re.findall(
            rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+", (text or "").encode()
        )
        assert ngrams.total() == max(2 * len(tokens) - 1, 0)


def test_repeated_tokens_share_buckets_regardless_of_word():
    first, second = count_ngram_buckets(["ha " * 50, "never " * 50])
    assert (first & second).total() == 49 + 48


def test_resampling_reports_every_document_and_keeps_top_keys(spark, on_every_corpus):
    def check(folder, docs):
        rows = quality_resampling(spark, folder).collect()
        assert Counter((row.doc_id, row.gumbel_key is None) for row in rows) == Counter(
            (doc.doc_id, not words(doc.text)) for doc in docs
        )
        min_kept_key = min(
            (row.gumbel_key for row in rows if row.kept), default=math.inf
        )
        assert all(
            row.gumbel_key is None or row.gumbel_key < min_kept_key
            for row in rows
            if not row.kept
        )

    on_every_corpus(check)


@pytest.mark.parametrize("max_labels", [200_000, 120])
def test_held_out_labels_are_predicted(spark, corpus, max_labels):
    docs_df = read_documents(spark, corpus.folder)
    labels_df = read_labels(spark, corpus.folder)
    sample = select_quality(docs_df, labels_df.filter("doc_id % 3 != 1"), max_labels)
    held_out_df = sample.report.join(labels_df.filter("doc_id % 3 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.25


def test_filter_predicate_matches_report_regardless_of_partitioning(
    spark, hostile_corpus
):
    docs_df = read_documents(spark, hostile_corpus.folder)
    labels_df = read_labels(spark, hostile_corpus.folder)
    sample = select_quality(docs_df, labels_df)
    sampled_df = sample.report.filter("kept").select("doc_id")
    assert_rows(
        docs_df.repartition(5).filter(sample.contains).select("doc_id"), sampled_df
    )
    assert_rows(select_quality(docs_df.repartition(3), labels_df).report, sample.report)


def test_sample_size_depends_on_corpus_not_label_distribution(spark):
    generator = TextGenerator(seed=1)
    junk = [" ### ".join(generator.words(80)) for _ in range(4)]
    docs_df = to_dataframe(
        spark,
        make_numbered_docs(
            [*junk, *(generator.prose(40) for _ in range(16)), None, " "]
        ),
    )
    labels_df = spark.createDataFrame(
        [(n, int(n > 3)) for n in range(1, 7)] + [(99, 0)], "doc_id long, quality int"
    )
    assert_rows(
        select_quality(docs_df, labels_df).report.filter("kept").select("doc_id"),
        [(n,) for n in range(4, 20)],
    )
    assert (
        select_quality(docs_df, labels_df.limit(0)).report.filter("kept").count() == 20
    )
    assert [
        resample(docs_df, np.zeros(BUCKETS), k).report.filter("kept").count()
        for k in (0, 3, 99)
    ] == [0, 3, 20]


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    df = spark.range(60_000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    keys_df = df.withColumn("weight", col("doc_id") % 3 + 1).withColumn(
        "key", log("weight") + gumbel_noise(7)
    )
    counts = dict(
        keys_df.filter(col("key") >= kth_largest(keys_df, "key", 3000))
        .groupBy("weight")
        .count()
        .collect()
    )
    assert sum(counts.values()) == 3000
    assert np.allclose([counts[1], counts[2], counts[3]], [500, 1000, 1500], rtol=0.12)
