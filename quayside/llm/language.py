"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its byte n-grams. The filters share hash functions and are interleaved, one
bit per language in every slot, so ANDing an n-gram's slots gives a bitmask of the languages that contain it. A
text's hits are counted per language and corrected for each filter's false positive rate. The language with the
highest score is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    col,
    concat,
    crc32,
    desc,
    lit,
    when,
)

from quayside.llm.batches import valid_window_mask, mix64, iter_text_blocks
from quayside.llm.documents import read_documents, store
from quayside.llm.expressions import bit, integer_divide
from quayside.operators.literals import create_literal_df

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 5)
NUM_PROBES = 3
SLOT_BITS = 21

# Each language's filter takes 256 KiB, so the broadcast model is at most 256 MiB.
MAX_LANGUAGES = 1024

_COUNTING_BLOCK_BYTES = 1 << 21
_NORMALIZED_BYTES = np.array(
    [
        (
            ord(chr(byte).lower())
            if bytes([byte]).isalpha()
            else byte if byte > 127 else ord(" ")
        )
        for byte in range(256)
    ],
    np.uint8,
)
_BITS_OF_MASK = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _pad_text(text: Column) -> Column:
    """Pad the text with a space on each side to mark the outer word boundaries. Return null if it has no letters."""
    return when(text.rlike(r"\p{L}"), concat(lit(" "), text, lit(" ")))


def extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of start positions and the integer-packed n-grams of the given order in a block.

    ASCII letters are lowercased and other ASCII bytes become spaces. N-grams containing only spaces are skipped.
    """
    normalized = np.append(_NORMALIZED_BYTES[data], np.zeros(order, np.uint8))
    ngrams = np.zeros(len(data), np.int64)
    for i in range(order):
        ngrams <<= 8
        ngrams |= normalized[i : i + len(data)]
    start_mask = valid_window_mask(offsets, order) & (
        ngrams != int.from_bytes(b" " * order)
    )
    return start_mask, ngrams[start_mask]


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    hashes = mix64(ngrams.view(np.uint64)).view(np.int64)
    return [
        (hashes >> probe * SLOT_BITS) & ((1 << SLOT_BITS) - 1)
        for probe in range(NUM_PROBES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for data, offsets in iter_text_blocks(texts, _COUNTING_BLOCK_BYTES):
                for order in NGRAM_ORDERS:
                    ngrams, counts = np.unique(
                        extract_byte_ngrams(data, offsets, order)[1], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "uses": counts,
                        }
                    )


def _find_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slots in _hash_to_slots(batch["gram"].to_numpy()):
            yield pa.record_batch({"number": batch["number"], "slot": slots})


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, largest training set first. Language ``i`` is bit ``i % 8`` of ``planes[i // 8]``."""

    languages: list[str]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return, per language, the probability that all probes for an unseen n-gram hit set bits."""
        set_bits = np.ravel(
            [np.bincount(plane, minlength=256) @ _BITS_OF_MASK for plane in self.planes]
        )
        return (set_bits[: len(self.languages)] / (1 << SLOT_BITS)) ** NUM_PROBES

    def hit_shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each text in a block, the fraction of its n-grams that match each language's filter."""
        num_texts = len(offsets) - 1
        bin_offsets = np.repeat(np.arange(num_texts) * 256, np.diff(offsets))
        hits = np.zeros((num_texts, len(self.planes), 8))
        totals = np.zeros(num_texts)
        for order in NGRAM_ORDERS:
            start_mask, ngrams = extract_byte_ngrams(data, offsets, order)
            base_bins, probes = bin_offsets[start_mask], _hash_to_slots(ngrams)
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[slots] for slots in probes])
                mask_counts = np.bincount(
                    base_bins + masks, minlength=num_texts * 256
                ).reshape(num_texts, 256)
                hits[:, plane_idx] += mask_counts @ _BITS_OF_MASK
            totals += mask_counts.sum(axis=1)
        return (
            hits.reshape(num_texts, -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )


def fit_language_filters(
    docs: DataFrame, min_freq: float = 1e-6, max_freq_ratio: float = 8.0
) -> LanguageFilters:
    """Fit the filters on all documents with a non-null ``lang`` and at least one letter in ``text``.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_freq``, which bounds the
    filter's load, and it is at most ``max_freq_ratio`` times as frequent in any other language. Otherwise,
    quotations and boilerplate in a large corpus would put every n-gram into every filter.
    """
    spark = docs.sparkSession
    examples = docs.select("lang", _pad_text(col("text")).alias("text")).filter(
        col("lang").isNotNull()
    )
    counts = store(
        examples.mapInArrow(_count_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    ranked = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; it should hold language codes"
        )

    records = (
        {"number": lang_idx, **row.asDict()} for lang_idx, row in enumerate(ranked)
    )
    languages = create_literal_df(spark, records, "lang string, number int, total long")
    freq = col("uses") / col("total")
    selected_ngrams = (
        counts.join(broadcast(languages), "lang")
        .filter(freq >= min_freq)
        .withColumn("highest", F.max(freq).over(Window.partitionBy("gram")))
        .filter(freq * max_freq_ratio >= col("highest"))
    )
    packed_bits = (
        selected_ngrams.select("number", "gram")
        .mapInArrow(_find_slots, "number int, slot long")
        .groupBy(
            integer_divide(col("number"), 8).alias("plane"),
            integer_divide(col("slot"), 8).alias("word"),
        )
        .agg(bit_or(bit(col("slot") % 8 * 8 + col("number") % 8)).alias("bits"))
        .toArrow()
    )
    planes = np.zeros((-(-len(ranked) // 8), (1 << SLOT_BITS) // 8), "<i8")
    planes[packed_bits["plane"].to_numpy(), packed_bits["word"].to_numpy()] = (
        packed_bits["bits"].to_numpy()
    )
    return LanguageFilters([row.lang for row in ranked], planes.view(np.uint8))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the full text's n-grams found in that language.

    Reads only the text column and does not shuffle. Ties go to the language with the most training text. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(
        (filters.languages, filters.planes)
    )
    fp_rates = filters.false_positive_rates()

    @arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageFilters(*broadcast_filters.value)
        lang_codes = pa.array([*model.languages, UNDETERMINED])
        for texts in batches:
            for data, offsets in iter_text_blocks(texts):
                scores = np.clip(
                    (model.hit_shares(data, offsets) - fp_rates) / (1 - fp_rates), 0, 1
                )
                best = np.where(
                    np.diff(offsets) > 0, scores.argmax(axis=1), len(model.languages)
                )
                yield pa.StructArray.from_arrays(
                    [lang_codes.take(best), scores.max(axis=1)], ["lang_pred", "score"]
                )

    prediction = predict_language(_pad_text(col("text")))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the filters on two thirds of the documents and predict the language of every document."""
    docs = read_documents(spark, source_dir)
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    filters = fit_language_filters(docs.filter(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
