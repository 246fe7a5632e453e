"""Near-duplicate detection with SimHash.

Documents share an edge if their fingerprints are within a small Hamming distance, and each connected component is
a group. All steps after fingerprinting run on distinct fingerprints, so exact duplicates collapse to one row.
Fingerprints are bucketed by Golay key, and distances are verified within each bucket. Each task emits only a
spanning forest of the edges it finds, so a dense group yields about as many rows as it has members.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quayside.llm.batches import rebatch_by_key
from quayside.llm.documents import (
    KEY,
    document_key_columns,
    read_documents,
    row_tiebreaker,
    store,
    unpack,
    pack_row,
)
from quayside.llm.golay import iter_fuzzy_keys
from quayside.operators.components import connected_components
from quayside.operators.dedup import keep_first
from quayside.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
MAX_BUCKET = 2048

_SHINGLE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a shingle is
    treated as one shingle, and a text without words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the :func:`simhash` of a text column as a signed long. Null is treated as empty."""

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    return fingerprints(text)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest connecting fingerprints within ``max_distance`` in each bucket.

    The input must be sorted by bucket.
    """
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    indices = np.arange(len(buckets))
    remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - indices - 1
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        _union_pairs(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(roots))
    return distinct[has_parent], distinct[roots[has_parent]]


def _split_oversized_buckets(keyed: DataFrame, max_bucket_size: int) -> DataFrame:
    """Salt oversized buckets and create one bucket per pair of salts, so that all members are still compared."""
    num_salts = ceil(count("*") * 2 / max_bucket_size).alias("parts")
    oversized = store(keyed.groupBy("bucket").agg(num_salts).filter(col("parts") > 2))
    with_salt_counts = lookup_join(keyed, oversized, ["bucket"]).fillna({"parts": 1})
    replicated = with_salt_counts.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    salt = pmod(xxhash64("fingerprint"), "parts")
    salted_bucket = xxhash64("bucket", least(salt, "other"), greatest(salt, "other"))
    return replicated.select(salted_bucket.alias("bucket"), "fingerprint")


def cluster_fingerprints(
    distinct: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``(fingerprint, group)`` for each of the ``distinct`` fingerprints that has a near-duplicate.

    Buckets with more than ``max_bucket_size`` rows are split across tasks; this limit does not affect the result.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for positions, keys in iter_fuzzy_keys(
                fingerprints.view(np.uint64), max_distance
            ):
                yield pa.record_batch(
                    {
                        "bucket": keys.view(np.int64),
                        "fingerprint": fingerprints[positions],
                    }
                )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", _ROW_BATCH_SIZE):
            edges = find_spanning_edges(
                batch["bucket"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                max_distance,
            )
            yield pa.record_batch(list(edges), ["member", "root"])

    keyed = distinct.select("fingerprint").mapInArrow(
        assign_buckets, "bucket long, fingerprint long"
    )
    buckets = (
        _split_oversized_buckets(keyed, max_bucket_size)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = buckets.mapInArrow(find_edges, "member long, root long")
    return connected_components(edges, "member", "root").toDF("fingerprint", "group")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each distinct fingerprint's ``first`` document and group ``leader``."""
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashes = store(docs.select("doc_id", *document_key_columns(), fingerprint_col))
    distinct = store(
        hashes.groupBy("fingerprint").agg(F.min(struct(*KEY, "doc_id")).alias("first"))
    )
    clustered = store(
        distinct.join(cluster_fingerprints(distinct, max_distance), "fingerprint")
    )
    representatives = clustered.groupBy("group").agg(F.min("first").alias("leader"))
    lookup = lookup_join(clustered, representatives, ["group"], "inner").select(
        "fingerprint", "leader"
    )
    return hashes, distinct.join(lookup, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest document id in its connected component.

    Null, empty and blank texts hash to zero and are matched like any other text. A component's id is null only
    if all of its document ids are null.
    """
    hashes, representatives = _with_representatives(docs, shingle_words, max_distance)
    components = representatives.select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    return lookup_join(
        hashes.select("doc_id", "fingerprint"), components, ["fingerprint"], "inner"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate group, keeping the first in corpus order with all columns."""
    _, representatives = _with_representatives(docs, shingle_words, max_distance)
    retained_keys = store(
        representatives.filter(col("first") == col("leader"))
        .select("leader.*")
        .select(*KEY)
    )
    retained_rows = docs.select(pack_row(), *document_key_columns()).join(
        retained_keys, list(KEY), "left_semi"
    )
    return unpack(keep_first(retained_rows, KEY, [row_tiebreaker(retained_rows)]))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Hamming distance of at most three per edge."""
    components = find_near_duplicates(read_documents(spark, source_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
