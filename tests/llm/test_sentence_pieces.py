"""Tests for token IDs, byte spans and decoded text against the SentencePiece library."""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import documents, edge_case_rows
from tests.support import assert_same_rows
from tracekiln.llm.corpus import tokenizer_path
from tracekiln.llm.queries import SENTENCEPIECE_MODEL_FILE
from tracekiln.llm.sentence_pieces import SentencePieceModel, decode, encode, round_trip

# Characters that normalization composes, expands, drops or maps to spaces, plus out-of-vocabulary ones.
TEXT_FRAGMENTS = [*"ae ZÉ  \t\n\0\x01\u0301\u0308\u0304\u00a0¨\u200b▁"]
TEXT_FRAGMENTS += [*"ﬁ㍿Ａ①ｶﾞ한\u1112\u1161\u11ab😀𝔘\ue000", "<s>"]


def field(field_number: int, value: bytes | int) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


@cache
def variant(rules: str, leading_space: bool, squeeze: bool):
    """Return (model, reference processor) for the bundled vocabulary with the given normalizer settings."""
    charsmap = (
        (files("sentencepiece") / f"package_data/{rules}.bin").read_bytes()
        if rules
        else b""
    )
    normalizer_spec = field(2, charsmap) + field(3, leading_space) + field(4, squeeze)
    model_proto = tokenizer_path(SENTENCEPIECE_MODEL_FILE).read_bytes() + field(
        3, normalizer_spec
    )
    return SentencePieceModel(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


def assert_matches_reference(
    model: SentencePieceModel, reference: SentencePieceProcessor, texts: list[str]
):
    encoded = model.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    for text, actual in zip(texts, encoded, strict=True):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == [
            reference.bos_id(),
            *expected["ids"],
            reference.eos_id(),
        ]
        assert list(pairwise(actual["offsets"]))[1:-1] == expected["offsets"]


@pytest.mark.parametrize(
    "options", [*product(["", "nmt_nfkc_cf"], [True, False], [True, False])]
)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_ids_and_spans_match_reference(options, texts):
    assert_matches_reference(*variant(*options), texts)


@pytest.mark.parametrize("more", [[], ["a▁b"]])
def test_unknown_tokens_match_reference(more):
    special_tokens = [("<unk>", 2), ("<s>", 3), ("</s>", 3)]
    pieces = [*special_tokens, *((piece, 1) for piece in ["▁", "a", "b", "▁a", *more])]
    model_proto = b"".join(
        field(1, field(1, text.encode()) + field(3, kind)) for text, kind in pieces
    )
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert_matches_reference(
        SentencePieceModel(model_proto), reference, ["a b", "aéé😀b  xy a", "", "é"]
    )


def test_round_trips_edge_case_documents(spark):
    model, reference = variant("", True, False)
    expected = []
    for doc_id, text in edge_case_rows():
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        expected.append(
            (doc_id, ids, len((text or "").encode()), reference.decode(ids))
        )

    docs_df = documents(spark, edge_case_rows())
    round_trip_df = docs_df.select("doc_id", round_trip("text", model).alias("both"))
    end_offset = F.element_at("both.offsets", -1)
    assert_same_rows(
        round_trip_df.select("doc_id", "both.ids", end_offset, "both.decoded"), expected
    )
    decoded_df = docs_df.select("doc_id", decode(encode("text", model)["ids"], model))
    assert_same_rows(decoded_df, [(row[0], row[3]) for row in expected])
    assert docs_df.limit(0).select(encode("text", model)).isEmpty()


def test_handles_invalid_utf8_and_null_ids(spark):
    model, _ = variant("", True, False)
    # Synthetic input whose second byte is invalid UTF-8.
    decoded_invalid = round_trip(F.lit(b"a\xffb").cast("string"), model)["decoded"]
    decoded_null = decode(F.lit(None).cast("array<int>"), model)
    assert tuple(spark.range(1).select(decoded_invalid, decoded_null).first()) == (
        "a�b",
        "",
    )
