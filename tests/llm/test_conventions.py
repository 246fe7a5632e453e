"""What holds for all corpus operators: other columns are safe, and the plans are those that scale."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from quayside.llm import (
    documents,
    exact_dedup,
    line_dedup,
    mixing,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
)
from quayside.llm.language import fit_language_filters, identify_languages
from quayside.session import map_in_parallel
from quayside.storage.scratch import materialize, materialized
from tests.comparison import assert_rows
from tests.llm.made_up import TextGenerator, Doc, to_dataframe, make_numbered_docs

INTERNAL_COLUMN_NAMES = (
    "row doc doc_rank text_hash line line_no position key block taken target owed edited first leader group point "
    "fingerprint bucket word mask bits ones claim content segments start kept good is_target noise rank count "
    "removed_lines n_words fences value rule _position _block axis_0 row_id Number a.b a`b"
).split()

REPORTS = [
    mixing.plan_mix,
    quality_rules.judge_quality,
    simhash.find_near_duplicates,
    exact_dedup.find_exact_duplicates,
]
NATIVE_TRANSFORMS = [
    mixing.mix_sources,
    line_dedup.drop_repeated_lines,
    quality_rules.judge_quality,
    partial(sharding.assign_shards, shards=2),
    exact_dedup.drop_exact_duplicates,
]


@pytest.fixture
def docs(spark):
    author = TextGenerator(seed=9)
    texts = [author.prose() for _ in range(6)]
    return to_dataframe(
        spark, [*make_numbered_docs(texts * 2), Doc(None, None, None, None)]
    )


@pytest.fixture
def plans(monkeypatch):
    """A function that runs an operator and gives the executed plans of its result and of all that it stores."""

    def executed(rows):
        rows.collect()
        return (
            rows._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )

    def run(operator, docs):
        found = []

        def noted(write, rows):
            found.append(executed(rows))
            return write(rows)

        for write in (materialize, materialized):
            monkeypatch.setattr(documents, write.__name__, partial(noted, write))
        last = executed(operator(docs))
        return [*found, last]

    return run


def test_columns_named_like_working_columns_change_nothing_and_come_back(
    spark, docs, hostile_corpus
):
    crowded = docs.select(
        "*", *(lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES)
    )
    carriers = [
        *(
            partial(stage, spark, sf_dir=hostile_corpus.folder)
            for _, stage in corpus_pipeline.STAGES
        ),
        lambda rows: identify_languages(rows, fit_language_filters(rows)),
        partial(sharding.assign_shards, shards=2),
        substring_dedup.cut_repeated_spans,
        exact_dedup.drop_exact_duplicates,
    ]

    def check(operator):
        plain = operator(docs)
        rows = operator(crowded).collect()
        assert_rows([[row[name] for name in plain.columns] for row in rows], plain)
        assert rows and (
            operator in REPORTS
            or all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
        )

    map_in_parallel(spark, check, [*carriers, *REPORTS])


def test_a_result_replaces_a_column_of_its_name(docs):
    assigned = sharding.assign_shards(docs.withColumn("Shard", lit("old")), shards=1)
    assert assigned.columns == [*docs.columns, "Shard", "size", "slot"]
    assert {row.Shard for row in assigned.collect()} == {0}


@pytest.mark.parametrize("operator", NATIVE_TRANSFORMS)
def test_native_operators_have_no_python_step_or_cross_join(plans, docs, operator):
    for plan in plans(operator, docs):
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
        )


def test_lines_are_ordered_where_they_lie_and_their_prefixes_shuffled_once(
    spark, plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = to_dataframe(spark, make_numbered_docs(["a b c d e", "a b c d e f"]))
    _, _, profiles, _, _, screen, *_ = plans(
        line_dedup.drop_repeated_lines, materialize(docs)
    )
    assert (
        "Subquery" in profiles
        and "AS levels" not in profiles
        and "Exchange" not in profiles
    )
    assert screen.count("FileScan") == 1 and "ReusedExchange" in screen


def test_storing_leaves_the_session_as_it_was(spark):
    before = spark.conf.getAll
    documents.store(spark.range(3))
    assert spark.conf.getAll == before
