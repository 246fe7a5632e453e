import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from quayside.llm.documents import read_documents
from quayside.llm.golay import (
    CHECK_BITS,
    WORD_BITS,
    iter_fuzzy_keys,
    find_nearby_codewords,
    compute_syndromes,
)
from quayside.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicates,
    simhash,
    find_spanning_edges,
)
from tests.comparison import assert_rows
from tests.llm.brute_force import (
    fingerprint,
    sort_in_corpus_order,
    find_connected_components,
)
from tests.llm.made_up import EDGE_CASE_TEXTS


def get_group_representatives(docs):
    """Map each document to its fingerprint and the first document in its near-duplicate group."""
    fingerprints = {doc: fingerprint(doc[1]) for doc in sort_in_corpus_order(docs)}
    group_ids = {
        member: min(group)
        for group in find_connected_components(fingerprints.values())
        for member in group
    }
    representatives = {}
    return {
        doc: (fp, representatives.setdefault(group_ids[fp], doc))
        for doc, fp in fingerprints.items()
    }


def test_near_duplicate_groups_match_brute_force(spark, on_every_corpus):
    def check(folder, docs):
        representatives = get_group_representatives(docs)
        expected = (
            (doc.doc_id, *representatives[doc.doc_id, doc.text]) for doc in docs
        )
        assert_rows(
            near_duplicates(spark, folder),
            [(doc_id, f"{fp:016x}", rep[0]) for doc_id, fp, rep in expected],
        )

    on_every_corpus(check)


def test_keeps_one_row_per_group(spark, on_every_corpus):
    def check(folder, docs):
        deduped_df = drop_near_duplicates(read_documents(spark, folder)).select(
            "doc_id", "text"
        )
        assert_rows(
            deduped_df, {rep for _, rep in get_group_representatives(docs).values()}
        )

    on_every_corpus(check)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_simhash_matches_reference_for_edge_case_and_long_texts(width):
    for text in (*EDGE_CASE_TEXTS[1:], "same " * 70_000 + "other " * 5):
        assert simhash(text.encode(), width) == fingerprint(text, width)


def test_golay_decoding_returns_codewords_of_word_and_one_bit_neighbours():
    words = np.random.default_rng(0).integers(0, 1 << WORD_BITS, 3000, dtype=np.uint64)
    indices = find_nearby_codewords(words)
    codewords = indices[:, 0] << CHECK_BITS | compute_syndromes(
        indices[:, 0] << CHECK_BITS
    )
    assert (
        not compute_syndromes(codewords).any()
        and np.bitwise_count(codewords ^ words).max() == 3
    )
    neighbours = np.column_stack(
        [find_nearby_codewords(words ^ 1 << bit)[:, 0] for bit in range(WORD_BITS)]
    )
    assert list(map(set, neighbours)) == list(map(set, indices))


@pytest.mark.parametrize("max_distance", range(5))
def test_fingerprints_within_max_hamming_distance_share_a_key(max_distance):
    bit_positions = (
        bits
        for distance in range(max_distance + 1)
        for bits in combinations(range(64), distance)
    )
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    hashes = np.random.default_rng(1).integers(
        0, 2**64, len(error_masks), dtype=np.uint64
    )
    has_shared_key = np.zeros(len(error_masks), bool)
    pairs = zip(
        iter_fuzzy_keys(hashes, max_distance),
        iter_fuzzy_keys(hashes ^ error_masks, max_distance),
        strict=True,
    )
    for (rows, keys), (other_rows, other_keys) in pairs:
        row_keys = [
            keys + rows.astype(np.uint64),
            other_keys + other_rows.astype(np.uint64),
        ]
        has_shared_key[
            rows[np.intersect1d(*row_keys, assume_unique=True, return_indices=True)[1]]
        ] = True
    assert has_shared_key.all()


@pytest.mark.parametrize("max_bucket", [16, 2048])
def test_bucket_splitting_preserves_chained_and_dense_groups(spark, max_bucket):
    rng = random.Random(8)
    centre, hashes = rng.getrandbits(64), [rng.getrandbits(64)]
    for _ in range(120):
        hashes.append(
            hashes[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3] * 20 + [4])))
        )
    hashes += [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 5))
        for _ in range(300)
    ]

    signed = [(int.from_bytes(fp.to_bytes(8), signed=True),) for fp in set(hashes)]
    actual = defaultdict(set)
    for member, group in cluster_fingerprints(
        spark.createDataFrame(signed, "fingerprint long"), 3, max_bucket
    ).collect():
        actual[group].add(member % 2**64)
    expected = [group for group in find_connected_components(hashes) if len(group) > 1]
    assert len(expected) > 3 and sorted(actual.values(), key=min) == sorted(
        expected, key=min
    )


def test_dense_bucket_yields_one_edge_per_non_root_member():
    members, roots = find_spanning_edges(np.zeros(1024, np.int64), np.arange(1024), 3)
    assert members.tolist() == list(range(1, 1024)) and not roots.any()
