import hashlib
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quayside.llm.pieces import (
    PieceEncoder,
    decode_documents,
    encode_documents,
    piece_round_trip,
    read_model,
)
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, to_dataframe, make_numbered_docs

# Characters that normalization composes, expands, deletes or maps to spaces, plus some it leaves unchanged.
EDGE_CASE_FRAGMENTS = [
    *"ae <>\t\n\0\x01̣́\xa0​　¨ﬁ①㍿ｚｶﾞ▁🙂한ﷺ\U00020000",
    "  ",
    "ｘｙ",
]


def encode_proto_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    length_bytes = [len(payload) >> shift & 0x7F | 0x80 for shift in range(0, 28, 7)]
    return bytes([field_number << 3 | 2, *length_bytes, 0]) + payload


@cache
def variant(name):
    """Return a PieceEncoder and a reference SentencePieceProcessor for the default model with the named overrides."""
    character_map = encode_proto_field(
        3, SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )
    keep_spaces = encode_proto_field(3, b"\x18\x01\x20\x00\x28\x01")
    collapse_spaces = encode_proto_field(3, b"\x18\x01\x20\x01\x28\x01")
    overrides = {
        "default": b"",
        "character map": character_map + keep_spaces,
        "squeezed spaces": character_map + collapse_spaces,
        "no dummy space": encode_proto_field(3, b"\x18\x00"),
        "space as suffix": encode_proto_field(2, b"\xc0\x01\x01"),
        "own symbol": character_map
        + keep_spaces
        + encode_proto_field(1, encode_proto_field(1, "ｘｙ".encode()) + b"\x18\x04"),
    }
    model = read_model() + overrides[name]
    return PieceEncoder(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    "name",
    [
        "default",
        "character map",
        "squeezed spaces",
        "no dummy space",
        "space as suffix",
        "own symbol",
    ],
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    text=some.lists(some.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
)
def test_ids_and_spans_match_sentencepiece(name, text):
    encoder, reference = variant(name)
    ids, offsets = encoder.encode(text.encode())
    assert ids.tolist() == reference.encode(text, add_eos=True)
    spans = reference.encode_as_offset_mapping(text.encode())["offsets"]
    assert list(pairwise(offsets.tolist()))[:-1] == list(map(tuple, spans))


def test_digests_match_sentencepiece(spark, on_every_corpus):
    _, reference = variant("default")

    def compute_digests(doc):
        ids = reference.encode(doc.text or "", add_eos=True)
        texts = " ".join(map(str, ids)), reference.decode(ids)
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    on_every_corpus(
        lambda folder, docs: assert_rows(
            piece_round_trip(spark, folder), map(compute_digests, docs)
        )
    )


def test_spans_cover_text_and_ids_round_trip(spark):
    for row in decode_documents(
        encode_documents(to_dataframe(spark, make_numbered_docs(EDGE_CASE_TEXTS)))
    ).collect():
        text = row.text or ""
        assert row.decoded == text.replace("▁", " ")
        assert len(row.offsets) == len(row.ids) + 1 and row.offsets == sorted(
            row.offsets
        )
        assert (row.offsets[0], row.offsets[-2]) == (0, len(text.encode()))


def test_decodes_null_and_empty_ids(spark):
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert_rows(decode_documents(ids_df), [(None, None), ([], "")])


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_model()
