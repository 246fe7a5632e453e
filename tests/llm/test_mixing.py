from collections import Counter, defaultdict

import pytest

from quayside.llm.documents import read_documents
from quayside.llm.mixing import MixtureSpec, mix_sources, plan_mix, source_mix
from tests.comparison import assert_rows
from tests.llm.brute_force import compute_source_targets, words
from tests.llm.made_up import Doc, to_dataframe


def test_every_source_meets_its_target_word_count(spark, on_every_corpus):
    def check(folder, docs):
        rows = source_mix(spark, folder).collect()
        targets = compute_source_targets(docs)
        assert_rows(
            [(row.doc_id, row.source, row.size, row.target) for row in rows],
            [
                (
                    doc.doc_id,
                    doc.source,
                    len(words(doc.text)),
                    float(targets[doc.source]),
                )
                for doc in docs
            ],
        )
        rows_by_source = defaultdict(list)
        for row in sorted(rows, key=lambda row: (row.position, row.size)):
            assert row.position == sum(
                previous.size for previous in rows_by_source[row.source]
            )
            rows_by_source[row.source].append(row)
        for source, source_rows in rows_by_source.items():
            assert {row.source_size for row in source_rows} == {
                sum(row.size for row in source_rows)
            }
            assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
            epochs = [row.taken / row.size for row in source_rows if row.size]
            assert (
                epochs == sorted(epochs, reverse=True)
                and sum(n_epochs % 1 > 0 for n_epochs in epochs) <= 1
            )
            assert all(0 <= row.taken <= 2 * row.size for row in source_rows)

    on_every_corpus(check)


def test_mixture_word_counts_match_plan(spark, on_every_corpus):
    def check(folder, docs):
        planned, actual = Counter(), Counter()
        for row in source_mix(spark, folder).collect():
            planned[row.doc_id, row.source] += row.taken
        for row in mix_sources(read_documents(spark, folder)).collect():
            actual[row.doc_id, row.source] += len(words(row.text))
            assert row.n_chars == len(row.text)
            assert any(
                doc.doc_id == row.doc_id and (doc.text or "").startswith(row.text)
                for doc in docs
            )
        assert actual == planned

    on_every_corpus(check)


def test_order_depends_on_seed_not_partitioning(spark, settings, small_corpus):
    docs_df = read_documents(spark, small_corpus.folder)
    plan = plan_mix(docs_df).collect()
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_rows(plan_mix(docs_df.repartition(7)), plan)
    assert sorted(plan_mix(docs_df, MixtureSpec(seed=1)).collect()) != sorted(plan)


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        (MixtureSpec({"a": 1}, scale=1, max_epochs=5), [" 1  2\n3 4 "] * 2 + [" 1  2"]),
        (MixtureSpec({"a": 3, None: 2}, scale=0.5), [" 1  2\n3", "u v"]),
        (
            MixtureSpec({"a": 1, None: 1}, scale=9, max_epochs=1),
            [" 1  2\n3 4 ", "u v w x y z"],
        ),
        (MixtureSpec({"absent": 1}), []),
    ],
)
def test_applies_explicit_weights_epoch_limit_and_truncation(spark, recipe, expected):
    docs_df = to_dataframe(
        spark, [Doc(1, " 1  2\n3 4 ", source="a"), Doc(2, "u v w x y z", source=None)]
    )
    assert_rows(
        mix_sources(docs_df, recipe).select("text"), [(text,) for text in expected]
    )
