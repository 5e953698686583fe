"""Tests that token stores return the same token IDs as the tokenizers library."""

from __future__ import annotations

from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import assert_same_rows
from tracekiln.llm.corpus import tokenizer_path
from tracekiln.llm.queries import BYTE_PAIR_VOCABULARY
from tracekiln.llm.ragged import RaggedArray
from tracekiln.llm.token_ids import Vocabulary
from tracekiln.llm.token_store import TokenStore, write_token_store

TEXT_FRAGMENTS = [*"ab1é😀.   \n\t\u00a0\u3000\0", "'s", "'ll", " the", "<|endoftext|>"]
SHORT_DOCUMENTS = [(doc_id, random_text(doc_id, 25)) for doc_id in range(600)]


@cache
def both(
    name: str = BYTE_PAIR_VOCABULARY, plain: bool = False
) -> tuple[Vocabulary, Tokenizer]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    tokenizer.encode_special_tokens = plain
    return Vocabulary.from_file(tokenizer_path(name), plain), tokenizer


def reference_token_ids(text: str | None, tokenizer: Tokenizer) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "options",
    [(BYTE_PAIR_VOCABULARY,), (BYTE_PAIR_VOCABULARY, True), ("word_bpe_49k.json",)],
)
@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_token_ids_match_reference_tokenizer(options, texts):
    vocabulary, tokenizer = both(*options)
    actual = vocabulary.encode(RaggedArray.from_binary(pa.array(texts, pa.string())))
    assert [row.tolist() for row in actual] == [
        reference_token_ids(text, tokenizer) for text in texts
    ]


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, end_id):
    vocabulary, tokenizer = both()
    write_token_store(documents(spark, edge_case_rows()), vocabulary, end_id, tmp_path)
    stored = TokenStore(spark, tmp_path).read().orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored],
        [
            (doc_id, [*reference_token_ids(text, tokenizer), end_id])
            for doc_id, text in edge_case_rows()
        ],
    )
    non_null_ids = sorted(
        doc_id for doc_id, _ in edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in stored] == [None, None, *non_null_ids]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]


def test_dictionary_improves_short_document_compression_with_random_access(
    spark, tmp_path
):
    vocabulary, tokenizer = both()
    documents_df = documents(spark, SHORT_DOCUMENTS)
    store = write_token_store(documents_df, vocabulary, 0, tmp_path / "with")
    baseline = write_token_store(
        documents_df, vocabulary, 0, tmp_path / "without", dictionary_bytes=0
    )
    sizes = [
        sum(entry.length for entry in variant.index.collect())
        for variant in (store, baseline)
    ]
    assert sizes[0] < 0.8 * sizes[1]
    expected = [
        (doc_id, [*reference_token_ids(SHORT_DOCUMENTS[doc_id][1], tokenizer), 0])
        for doc_id in (3, 4, 9, 599)
    ]
    assert_same_rows(store.read(3, 4, 9, 599).select("doc_id", "ids"), expected)

    # A shard can be read as a standard Zstandard stream.
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "with/dictionary").read_bytes()
    )
    first_shard = min((tmp_path / "with/shards").iterdir()).read_bytes()
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        first_shard, read_across_frames=True
    )
    expected_prefix = reference_token_ids(SHORT_DOCUMENTS[0][1], tokenizer)
    assert (
        np.frombuffer(stream.read(), "<u2")[: len(expected_prefix)].tolist()
        == expected_prefix
    )


@pytest.mark.parametrize(("count", "words"), [(200, 700), (1, 700), (2, 30_000)])
def test_trains_dictionary_for_long_documents(spark, tmp_path, count, words):
    vocabulary, tokenizer = both()
    rows = [(doc_id, random_text(doc_id, words)) for doc_id in range(count)]
    store = write_token_store(
        documents(spark, rows), vocabulary, 0, tmp_path, sample_stretches=50
    )
    assert (
        zstandard.ZstdCompressionDict((tmp_path / "dictionary").read_bytes()).dict_id()
        > 0
    )
    assert store.read(0).first().ids == [*reference_token_ids(rows[0][1], tokenizer), 0]


def test_logs_when_corpus_is_too_small_to_train_dictionary(spark, tmp_path, caplog):
    write_token_store(documents(spark, SHORT_DOCUMENTS[:2]), both()[0], 0, tmp_path)
    assert "too few ids" in caplog.text


def test_handles_empty_missing_existing_and_corrupt_stores(spark, tmp_path):
    vocabulary, _ = both()
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, tmp_path)
    assert (
        write_token_store(documents(spark, []), vocabulary, 0, tmp_path)
        .read()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, SHORT_DOCUMENTS), vocabulary, 0, tmp_path)

    (tmp_path / ".dictionary.crc").unlink()
    (tmp_path / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the one that its manifest names"):
        TokenStore(spark, tmp_path)
