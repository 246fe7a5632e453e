"""SentencePiece encoding and decoding, with byte offsets into the original text.

Text is first normalized here, recording the source offset of each normalized byte. The sentencepiece library then
tokenizes it with its own normalizer disabled. Piece lengths give the token boundaries in the normalized text, and
the recorded offsets map those back to the original UTF-8 bytes. No shuffle is required.
"""

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size
from sentencepiece import SentencePieceProcessor

from quayside.llm.batches import iter_text_blocks
from quayside.llm.documents import read_documents
from quayside.llm.piece_model import Normalizer, without_normalizer

MODEL_FILE = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """Read a model file as bytes, defaulting to ``MODEL_FILE`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a model, or set TOKENIZER_DIR to the folder that holds {MODEL_FILE}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()


class PieceEncoder:
    """A SentencePiece encoder that tracks source offsets. Each task creates its own instance."""

    def __init__(self, model: bytes):
        self._normalizer = Normalizer.of(model)
        self._cutter = sp = SentencePieceProcessor(
            model_proto=without_normalizer(model)
        )
        ids = list(range(sp.piece_size()))
        self._lengths = np.where(
            sp.is_byte(ids), 1, [len(piece.encode()) for piece in sp.id_to_piece(ids)]
        )
        self._end = [sp.eos_id()] if sp.eos_id() >= 0 else []
        self._lengths[self._end] = 0

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a UTF-8 text, with EOS appended, and the source offsets of all token boundaries."""
        normalized, source_offsets = self._normalizer.normalize(text)
        ids = np.array(self._cutter.encode(normalized.decode()) + self._end, np.int32)
        lengths = self._lengths[ids]
        if len(unk_indices := np.flatnonzero(ids == self._cutter.unk_id())):
            pieces = self._cutter.encode(normalized.decode(), out_type=str)
            lengths[unk_indices] = [len(pieces[i].encode()) for i in unk_indices]
        return ids, source_offsets[np.append(0, np.cumsum(lengths))]


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def encode_documents(
    docs: DataFrame, model_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids`` and ``offsets``, where token ``i`` spans bytes ``offsets[i]:offsets[i + 1]`` of the text.

    The ids match the sentencepiece library's, with EOS and without BOS. Null and empty texts encode to EOS only.
    EOS has an empty span. If a character is split across several tokens, its span is assigned to the last one.
    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    fields = {"ids": "array<int>", "offsets": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in fields.items()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = decoder = None
        for texts in batches:
            if encoder is None:
                encoder, decoder = PieceEncoder(model.value), SentencePieceProcessor(
                    model_proto=model.value
                )
            for data, text_offsets in iter_text_blocks(texts):
                encoded = [
                    encoder.encode(data[start:end].tobytes())
                    for start, end in pairwise(text_offsets)
                ]
                columns = [
                    _to_list_array(arrays) for arrays in zip(*encoded, strict=True)
                ]
                if with_decoded:
                    columns.append(
                        pa.array(
                            [decoder.decode(ids.tolist()) for ids, _ in encoded],
                            pa.string(),
                        )
                    )
                yield pa.StructArray.from_arrays(columns, list(fields))

    pieces = encode(col("text"))
    return docs.withColumns({name: pieces[name] for name in fields})


def decode_documents(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. An empty array gives an empty string; null stays null."""
    model = df.sparkSession.sparkContext.broadcast(read_model(model_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield pa.array(
                [
                    decoder.decode(ids.as_py()) or "" if ids.is_valid else None
                    for ids in batch
                ],
                pa.string(),
            )

    return df.withColumn("decoded", decode(col("ids")))


def piece_digests() -> dict[str, Column]:
    """Return columns for comparing encodings: ``n_tokens`` and SHA-256 digests of the ids and the decoded text."""
    return {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        "decoded_sha256": sha2("decoded", 256),
    }


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and the digests of both results."""
    encoded = encode_documents(
        read_documents(spark, source_dir).select("doc_id", "text"), with_decoded=True
    )
    digests = piece_digests()
    return encoded.withColumns(digests).select("doc_id", *digests)
