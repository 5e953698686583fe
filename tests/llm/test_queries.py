"""Tests for text queries on the sample tables against reference SQL and tokenizer libraries."""

from __future__ import annotations

import hashlib
import zlib
from importlib.resources import files

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_byte_pairs import build_reference_encoding
from tests.support import assert_same_rows, connect_duckdb, read_table_rows
from tracekiln.llm import queries
from tracekiln.llm.corpus import read_embeddings, tokenizer_path
from tracekiln.llm.rank_codec import BytePairRanks


def texts(data_dir: str) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"] or "")
        for row in read_table_rows(data_dir, "documents")
    )


def run_reference_sql(data_dir: str, query_name: str):
    return connect_duckdb(data_dir).sql(
        (files("tracekiln.llm") / f"sql/{query_name}.sql").read_text()
    )


def test_token_output_matches_reference_tokenizer(spark, data_dir):
    reference = Tokenizer.from_file(str(tokenizer_path(queries.BYTE_PAIR_VOCABULARY)))
    expected, offset = [], 0
    for doc_id, text in texts(data_dir):
        ids = np.array(
            [*reference.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_output(spark, data_dir), expected)


def test_piece_encoding_matches_reference_tokenizer(spark, data_dir):
    reference = SentencePieceProcessor(
        model_file=str(tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))
    )
    expected = []
    for doc_id, text in texts(data_dir):
        ids = reference.encode(text, add_bos=True, add_eos=True)
        payloads = (np.array(ids, "<u4"), reference.decode(ids).encode())
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_same_rows(queries.piece_encoding(spark, data_dir), expected)


def test_standard_triplets_match_reference_sql(spark, larger_data_dir):
    actual_df = queries.standard_triplets(read_embeddings(spark, larger_data_dir))
    assert_same_rows(
        actual_df, run_reference_sql(larger_data_dir, "standard_triplets").fetchall()
    )


def test_byte_pair_encoding_matches_reference_tokenizer(spark, data_dir):
    reference = build_reference_encoding(
        BytePairRanks.from_file(tokenizer_path(queries.BYTE_PAIR_RANKS_FILE))
    )
    expected = []
    for doc_id, text in texts(data_dir):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_pair_encoding(spark, data_dir), expected)
