import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, when

from quayside.llm.documents import read_documents
from quayside.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_rows
from tests.llm.made_up import Doc, to_dataframe
from tests.llm.statements import run_statement


def test_duplicate_groups_match_reference_sql(spark, on_every_corpus):
    def check(source_dir, _):
        expected = run_statement("exact_duplicates", source_dir)
        assert_rows(exact_duplicates(spark, source_dir), expected)
        retained_ids = [
            (doc_id,) for doc_id, _, _, is_retained, _ in expected if is_retained
        ]
        assert_rows(
            drop_exact_duplicates(read_documents(spark, source_dir)).select("doc_id"),
            retained_ids,
        )

    on_every_corpus(check)


def test_saturated_bloom_filter_does_not_affect_results(spark, hostile_corpus):
    actual = find_exact_duplicates(
        read_documents(spark, hostile_corpus.folder), max_filter_words=1
    )
    assert_rows(actual, run_statement("exact_duplicates", hostile_corpus.folder))


def test_keeps_longest_raw_text_and_breaks_ties_by_smallest_id(spark):
    docs = [
        Doc(1, "ab"),
        Doc(None, "a\tb"),
        Doc(3, "a b"),
        Doc(2, "ab\n"),
        Doc(4, "a\xa0b"),
        Doc(5, None),
        Doc(6, " "),
    ]
    assert_rows(
        find_exact_duplicates(to_dataframe(spark, docs)).select(
            "doc_id", "keep_id", "group_size"
        ),
        [
            (1, 2, 4),
            (None, 2, 4),
            (3, 2, 4),
            (2, 2, 4),
            (4, 4, 1),
            (5, 6, 2),
            (6, 6, 2),
        ],
    )


@pytest.mark.parametrize("copies", [2, 15, 16, 17, 4096])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, copies):
    value = when(col("id") < 5 * copies, col("id") % 5).otherwise(col("id"))
    digests = spark.range(50_000).withColumn(
        "text_sha256", sha2(value.cast("string"), 256)
    )
    unique_df, _ = DuplicateBloomFilter(digests).split(digests)
    min_id, unique_count = unique_df.agg(F.min("id"), count("*")).first()
    assert min_id >= 5 * copies and unique_count > 0.96 * (50_000 - 5 * copies)
