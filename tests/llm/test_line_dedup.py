from fractions import Fraction

import pytest
from pyspark.sql.functions import udf

from quayside.llm import rarity
from quayside.llm.line_dedup import (
    deduplicated_lines,
    drop_repeated_lines,
    find_duplicate_lines,
)
from quayside.llm.set_similarity import SimilarityJoin
from quayside.session import map_in_parallel
from tests.comparison import assert_rows
from tests.llm.brute_force import repeated_lines
from tests.llm.made_up import TextGenerator, Doc, to_dataframe, make_numbered_docs


def remove_lines(text, line_numbers):
    return text and "\n".join(
        line for i, line in enumerate(text.split("\n")) if i not in line_numbers
    )


def test_removed_lines_match_brute_force(spark, on_every_corpus):
    def check(folder, docs):
        removed = repeated_lines(docs)
        expected = (
            (doc.doc_id, doc.text, removed[doc.doc_id, doc.text]) for doc in docs
        )
        rows = [
            (doc_id, remove_lines(text, lines), len(lines), lines)
            for doc_id, text, lines in expected
        ]
        assert_rows(deduplicated_lines(spark, folder), rows)

    on_every_corpus(check)


@pytest.mark.parametrize("common_uses", [3, 10**9])
def test_candidate_filters_have_no_false_negatives_near_threshold(
    spark, monkeypatch, common_uses
):
    monkeypatch.setattr(rarity, "COMMON_USES", common_uses)
    generator, lines = TextGenerator(seed=5), []
    for size in (1, 2, 4, 5, 9, 10, 20, 75, 85, 170, 300, 600):
        original = " ".join(generator.words(size))
        lines += [
            generator.edited(original, generator.random.randint(0, size // 3 + 1))
            for _ in range(30)
        ]
    generator.random.shuffle(lines)
    docs = make_numbered_docs(
        "\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)
    )

    def check(threshold):
        removed = repeated_lines(docs, threshold)
        assert 0 < sum(map(len, removed.values())) < len(lines) - 12
        deduped_df = drop_repeated_lines(
            to_dataframe(spark, docs), float(threshold)
        ).select("doc_id", "text")
        assert_rows(
            deduped_df,
            [
                (doc_id, remove_lines(text, lines))
                for (doc_id, text), lines in removed.items()
            ],
        )

    map_in_parallel(
        spark, check, [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs = [
        Doc(1, "a b c d\n\n\nd c b a a"),
        Doc(2, "a b c d e\nnew"),
        Doc(3, "a b c d e f"),
        Doc(4, "a b c x\nA B C D"),
        Doc(None, "new\nlast"),
    ]
    assert_rows(
        drop_repeated_lines(to_dataframe(spark, docs)).select(
            "doc_id", "text", "n_chars"
        ),
        [
            (1, "a b c d\n\n", 9),
            (2, "new", 3),
            (3, "", 0),
            (4, "a b c x\nA B C D", 15),
            (None, "last", 4),
        ],
    )


def test_any_whitespace_delimits_words_and_is_preserved_in_retained_lines(spark):
    docs = [
        Doc(1, "a\tb  c\fd\r\n \t\r\n"),
        Doc(2, " d c\vb a e \n \t\r\nx\ty"),
        Doc(3, "y  x\r\n a b c "),
    ]
    assert_rows(
        drop_repeated_lines(to_dataframe(spark, docs)).select("doc_id", "text"),
        [(1, "a\tb  c\fd\r\n \t\r\n"), (2, " \t\r\nx\ty"), (3, " a b c ")],
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        drop_repeated_lines(to_dataframe(spark, []), 0)


def test_counting_and_ordering_share_a_single_scan(spark, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    reads_before_screen = []
    original_screen = SimilarityJoin.screen

    @udf("string")
    def count_reads(text):
        reads.add(1)
        return text

    def screen_spy(join, sets_df):
        reads_before_screen.append(reads.value)
        return original_screen(join, sets_df)

    monkeypatch.setattr(SimilarityJoin, "screen", screen_spy)
    docs_df = to_dataframe(
        spark, make_numbered_docs(["a b c d e", "a b c d e f", "x y"])
    )
    deduped_df = drop_repeated_lines(
        docs_df.withColumn("text", count_reads.asNondeterministic()("text"))
    )
    assert reads_before_screen == [3]
    assert sorted(row.text for row in deduped_df.collect()) == ["", "a b c d e", "x y"]


def test_sets_too_small_for_near_duplicates_are_not_fetched(spark, monkeypatch):
    fetched_lines = []
    original_later_matches = SimilarityJoin.later_matches

    def later_matches_spy(join, sets_df):
        fetched_lines.extend(row.line for row in sets_df.collect())
        return original_later_matches(join, sets_df)

    monkeypatch.setattr(rarity, "COMMON_USES", 0)
    monkeypatch.setattr(SimilarityJoin, "later_matches", later_matches_spy)
    deduped_df = drop_repeated_lines(
        to_dataframe(spark, [Doc(1, "a\na b\na b c\na b c d\na b c d e\nb a")])
    )
    assert deduped_df.first().text == "a\na b\na b c\na b c d"
    assert sorted(fetched_lines) == ["a b c d", "a b c d e"]


def test_finds_duplicate_lines_throughout_long_document(spark):
    text = "\n".join("same" if i % 3 == 0 else f"word{i}" for i in range(200))
    rows = find_duplicate_lines(to_dataframe(spark, [Doc(1, text)] * 2)).collect()
    assert [row.removed_lines for row in rows] == [list(range(3, 200, 3))]
