import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from quayside.llm.documents import read_labels
from quayside.llm.quality_rules import COUNTS, judge_quality, quality_verdicts
from quayside.llm.quantiles import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.comparison import assert_rows
from tests.llm.made_up import TextGenerator, Doc, to_dataframe, make_numbered_docs
from tests.llm.statements import run_statement


def test_counts_match_reference_sql_and_base_rules_are_applied(spark, on_every_corpus):
    def check(folder, _):
        rows = quality_verdicts(spark, folder).collect()
        assert_rows(
            [row[: 1 + len(COUNTS)] for row in rows],
            run_statement("text_counts", folder),
        )
        for row in rows:
            assert row.base_failed is (
                row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
            )
            assert row.kept is not (row.base_failed or bool(row.broken_rules))

    on_every_corpus(check)


def test_counts_match_hand_computed_values(spark):
    texts = ["a b c d a b c", "x x x x", "é#\n \né#\n \né# \n<é>", None]
    assert_rows(
        judge_quality(to_dataframe(spark, make_numbered_docs(texts))).select(
            "doc_id", *COUNTS
        ),
        [
            (0, 7, 7, 0, 0, 6),
            (1, 4, 4, 0, 0, 4),
            (2, 4, 9, 5, 1, 0),
            (3, 0, 0, 0, 0, 0),
        ],
    )


def test_drops_low_quality_and_keeps_high_quality_documents(spark, corpus):
    labelled_df = quality_verdicts(spark, corpus.folder).join(
        read_labels(spark, corpus.folder), "doc_id"
    )
    by_label = labelled_df.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05


def test_quality_thresholds_are_group_specific(spark):
    generator = TextGenerator(seed=6)

    def make_markup():
        return " ".join(f"<{word}>" for word in generator.words(80))

    docs = [Doc(doc_id, generator.prose(), source=None) for doc_id in range(100, 400)]
    docs += [Doc(doc_id, make_markup(), source="code") for doc_id in range(400, 440)]
    docs += [
        Doc(doc_id, make_markup(), "markup", str(doc_id)) for doc_id in range(500, 530)
    ]
    groups = [
        ("aa", "code"),
        ("aa", None),
        ("aa", "tiny"),
        ("markup", "tiny"),
        (None, "tiny"),
    ]
    text = make_markup()
    docs += [Doc(doc_id, text, *group) for doc_id, group in enumerate(groups)]
    rows = (
        judge_quality(to_dataframe(spark, docs), min_group=20)
        .filter("doc_id < 100")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True, False, False, True, False]
    assert rows[1].broken_rules == ["word_length", "symbols"]


def test_sketches_merge_exactly_and_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 5000), np.zeros(1000))
    df = spark.createDataFrame(
        [(0, i % 7, float(x)) for i, x in enumerate(values)],
        "key int, part int, x double",
    )
    merged_df = merge_sketches(build_sketches(df, ["key", "part"], "x"), ["key"])
    assert_rows(merged_df, build_sketches(df, ["key"], "x"))
    probabilities = {"p10": 0.1, "p50": 0.5, "p99": 0.99, "most": 1.0}
    estimates = sketch_quantiles(merged_df, ["key"], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert [estimates[name] for name in probabilities] == pytest.approx(
        exact, rel=RELATIVE_ERROR
    )
