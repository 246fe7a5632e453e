import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from quayside.llm.anchors import split_into_segments
from quayside.llm.batches import iter_text_blocks
from quayside.llm.substring_dedup import cut_repeated_spans, repeated_passages
from quayside.llm.suffix_array import build_plcp_array, build_suffix_array
from quayside.session import map_in_parallel
from tests.comparison import assert_rows
from tests.llm.brute_force import find_duplicate_spans
from tests.llm.made_up import TextGenerator, to_dataframe, make_numbered_docs

many_examples = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
repetitive_texts = some.lists(
    some.tuples(some.text("abc", max_size=5), some.integers(1, 9)), max_size=8
).map(lambda runs: "".join(pattern * repeats for pattern, repeats in runs))


@many_examples
@given(repetitive_texts)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    symbols = [*text.encode(), 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_array = build_suffix_array(np.array(symbols, np.uint32))
    assert suffix_array.tolist() == expected
    lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected, expected[1:], strict=False)
    ]
    assert build_plcp_array(np.array(symbols), suffix_array)[suffix_array].tolist() == [
        0,
        *lcp,
    ]


def test_builds_suffix_array_for_long_text():
    data = TextGenerator(seed=1).prose(1500).encode() + b"\0"
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start : start + 80]
    )


@many_examples
@given(
    some.lists(repetitive_texts, min_size=1, max_size=4),
    some.integers(1, 6),
    some.integers(0, 8),
)
def test_segments_cover_each_window_once_and_duplicates_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    window_size = anchor_bytes + extra_bytes
    [block] = iter_text_blocks(pa.array(texts))
    covered, anchor_by_window = [], {}
    for i, start, count, anchor, may_repeat in zip(
        *split_into_segments(*block, window_size, anchor_bytes), strict=True
    ):
        windows = [
            texts[i][offset : offset + window_size]
            for offset in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert count <= window_size and (may_repeat or len(set(windows)) == count)
        covered += [(i, offset) for offset in range(start, start + count)]
    assert covered == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_removed_bytes_match_brute_force(spark, on_every_corpus):
    def check(folder, docs):
        results = find_duplicate_spans(docs, 100)
        expected = []
        for doc in docs:
            (spans, deduped), size = results[doc.doc_id, doc.text], len(
                (doc.text or "").encode()
            )
            expected.append(
                (
                    doc.doc_id,
                    size,
                    size - len(deduped),
                    len(spans),
                    hashlib.sha256(deduped).hexdigest(),
                )
            )
        assert_rows(repeated_passages(spark, folder), expected)

    on_every_corpus(check)


def test_small_shards_and_skewed_anchors_do_not_affect_results(spark):
    rng = random.Random(3)
    docs = make_numbered_docs(
        "".join(rng.choices("aabé", k=rng.randint(0, 150))) for _ in range(50)
    )

    def check(window_size):
        expected = find_duplicate_spans(docs, window_size)
        rows = cut_repeated_spans(
            to_dataframe(spark, docs), window_size, shard_segments=4
        ).collect()
        actual = [
            (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept_bytes))
            for row in rows
        ]
        assert_rows(
            actual, [(doc_id, *result) for (doc_id, _), result in expected.items()]
        )

    map_in_parallel(spark, check, [1, 12, 20])


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    docs = make_numbered_docs(
        ["abcd", "efgh", "cdef", "zzzzzz", "abcdefgh-abcd", "123é 123è"]
    )
    assert_rows(
        cut_repeated_spans(to_dataframe(spark, docs), window=4).selectExpr(
            "kept_text", "size(spans)"
        ),
        [("abcd", 0), ("efgh", 0), ("cdef", 0), ("z", 1), ("-", 2), ("123é �", 1)],
    )
