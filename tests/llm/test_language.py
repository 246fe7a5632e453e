import zlib
from collections import Counter

import numpy as np
import regex

from quayside.llm.language import (
    SLOT_BITS,
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    language_predictions,
)
from tests.comparison import assert_rows
from tests.llm.conftest import write_corpus
from tests.llm.made_up import TextGenerator, Doc, to_dataframe, make_numbered_docs


def is_held_out(doc):
    return doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % 3 == 1


def test_texts_with_letters_are_assigned_a_training_language(spark, on_every_corpus):
    def check(folder, docs):
        rows = language_predictions(spark, folder).collect()
        assert Counter(
            (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
        ) == Counter(
            (doc.doc_id, is_held_out(doc), not regex.search(r"\p{L}", doc.text or ""))
            for doc in docs
        )
        training_langs = {doc.lang for doc in docs if doc.lang and not is_held_out(doc)}
        assert all(
            row.lang_pred in training_langs | {"und"} and 0 <= row.score <= 1
            for row in rows
        )

    on_every_corpus(check)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    rows = language_predictions(spark, corpus.folder).collect()
    true_langs = {doc.doc_id: doc.lang for doc in corpus.docs}
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )

    relabelled = [
        doc._replace(lang="xx", source=None) if is_held_out(doc) else doc
        for doc in corpus.docs
    ]
    assert_rows(
        language_predictions(spark, write_corpus(tmp_path, relabelled).folder), rows
    )


def test_prediction_uses_full_text_and_tolerates_shared_boilerplate(spark):
    generator = TextGenerator(seed=3)
    boilerplate = generator.prose(1, "aa")
    examples = [
        Doc(0, f"{boilerplate}\n{generator.prose(60, lang)}", lang)
        for lang in ("aa", "bb", "cc")
    ]
    texts = [
        generator.prose(20, "aa") + generator.prose(200, "bb"),
        generator.prose(1, "aa").upper(),
        "жи",
    ]
    result_df = identify_languages(
        to_dataframe(spark, make_numbered_docs(texts)),
        fit_language_filters(to_dataframe(spark, examples)),
    )
    assert_rows(
        result_df.select("doc_id", "lang_pred"), [(0, "bb"), (1, "aa"), (2, "cc")]
    )


def test_supports_more_languages_than_bits_in_a_byte(spark):
    docs = [
        Doc(doc_id, f"{letter * 6} {letter * 2}", letter)
        for doc_id, letter in enumerate("abcdefghijklmnopqrs")
    ]
    result_df = identify_languages(
        to_dataframe(spark, docs), fit_language_filters(to_dataframe(spark, docs))
    )
    assert_rows(
        result_df.select("lang", "lang_pred", "score"),
        [(doc.lang, doc.lang, 1.0) for doc in docs],
    )


def test_saturated_filter_false_positives_do_not_determine_prediction(spark):
    generator = TextGenerator(seed=4)
    [sparse_plane] = fit_language_filters(
        to_dataframe(spark, [Doc(0, generator.prose(5))])
    ).planes
    noise = np.random.default_rng(0).random(1 << SLOT_BITS) < 0.95
    filters = LanguageFilters(
        ["aa", "crowded"], (sparse_plane | noise.astype(np.uint8) << 1)[None]
    )
    [row] = identify_languages(
        to_dataframe(spark, [Doc(0, generator.prose(300))]), filters
    ).collect()
    assert row.lang_pred == "aa" and row.score < filters.false_positive_rates()[1]
