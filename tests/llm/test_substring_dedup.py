"""Tests for the column-wise suffix index and substring deduplication against brute-force references."""

from __future__ import annotations

import re
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)
from tests.support import assert_same_rows, final_plan, read_table_rows
from tracekiln.llm import substring_dedup
from tracekiln.llm.bwt import RoundFiles, build_suffix_indexes
from tracekiln.llm.corpus import read_documents
from tracekiln.llm.ragged import RaggedArray
from tracekiln.llm.substring_dedup import find_repeated_spans, remove_repeated_spans

STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=12).map(bytes)


def brute_force_spans(rows: list[tuple], size: int = 50) -> list[tuple]:
    """Return (document ID, byte length, removed spans, retained bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - size + 1):
            min_id_by_window.setdefault(text[start : start + size], doc_id)
    expected = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + size]] < doc_id
            ):
                removal_mask[start : start + size] = b"x" * size
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        retained = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        expected.append((doc_id, len(text), spans, retained))
    return expected


def collect_spans(docs_df, size: int = 50) -> list[tuple]:
    rows = find_repeated_spans(docs_df, size).collect()
    return [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(STRINGS, min_size=1, max_size=8), min_size=1, max_size=3),
    st.sampled_from([1, 3, 16, 1000]),
)
@example([[b"abc"], [b"ab" * 200, b"ba" * 150], [b"cab"]], 64)
def test_index_matches_sorted_suffixes(tmp_path_factory, collections, window):
    scratch_dir = tmp_path_factory.mktemp("rounds")
    with RoundFiles(scratch_dir.as_uri()) as files:
        arrays = [RaggedArray.from_binary(pa.array(strings)) for strings in collections]
        indexes = list(build_suffix_indexes(arrays, files, window))
    for strings, index in zip(collections, indexes, strict=True):
        suffixes = [
            string[start:] for string in strings for start in range(len(string))
        ]
        sorted_suffixes = sorted(suffixes)
        assert sorted(index.starts) == list(range(len(suffixes)))
        assert [suffixes[start] for start in index.starts] == sorted_suffixes
        assert list(index.common) == [
            len(commonprefix(pair))
            for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
        ]
    assert not any(scratch_dir.iterdir())


def test_collections_in_same_task_share_scratch_files(tmp_path, monkeypatch):
    texts = [random_text(n // 2, 20).encode()[n % 2 : 60 + n % 2] for n in range(240)]
    constant_cols = {"block": [0] * len(texts), "windows": [11] * len(texts)}
    sequence_cols = {
        "doc_id": range(len(texts)),
        "start": range(0, 100 * len(texts), 100),
    }
    routes = [n // 2 for n in range(len(texts))]
    passages = pa.record_batch(
        {"route": routes, "passage": texts} | sequence_cols | constant_cols
    )
    original_next_round = RoundFiles.next_round
    calls = []
    monkeypatch.setattr(
        RoundFiles,
        "next_round",
        lambda self: calls.append(1) or original_next_round(self),
    )

    def search() -> tuple[list[dict], int]:
        calls.clear()
        batches = (passages[start : start + 20] for start in range(0, len(texts), 20))
        results = substring_dedup._find_repeated_windows(
            batches, 50, tmp_path.as_uri(), collection_bytes=1000
        )
        return [row for batch in results for row in batch.to_pylist()], len(calls)

    batched_rows, batched_file_count = search()
    monkeypatch.setattr(substring_dedup, "COLLECTIONS_AT_ONCE", 1)
    unbatched_rows, unbatched_file_count = search()
    assert batched_rows == unbatched_rows and len(batched_rows) == len(texts) // 2
    assert 10 * batched_file_count < unbatched_file_count


@pytest.mark.parametrize("crowd", [3, 20_000])
def test_deduplication_matches_brute_force(spark, settings, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "MAX_CROWD", crowd)
    monkeypatch.setattr(substring_dedup, "COLLECTION_BYTES", 3000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = Random(1)
    base = random_text(1, 300)
    shared_line = random_text(2, 12)
    texts = [replace_random_words(base, edits, seed=edits) for edits in range(12)]
    texts += [
        f"{random_text(n, n % 9)} {shared_line} {random_text(n + 50, n % 7)}"
        for n in range(10, 60)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)]
    texts += [
        "q" * 49,
        "q" * 49,
        "r" * 50,
        "r" * 50,
        "a" * 9000,
        "s" * 30,
        "s" * 30,
        "s" * 60,
    ]
    rows = [
        *edge_case_rows(),
        *zip(rng.sample(range(100, 900), len(texts)), texts, strict=True),
    ]
    assert_same_rows(collect_spans(documents(spark, rows)), brute_force_spans(rows))


@pytest.mark.parametrize("size", [16, 200])
def test_supports_custom_minimum_repeat_length(spark, size):
    rows = [
        (edits, replace_random_words(random_text(1, 200), edits, seed=edits))
        for edits in range(0, 90, 10)
    ]
    assert_same_rows(
        collect_spans(documents(spark, rows), size), brute_force_spans(rows, size)
    )


def test_sample_documents_match_brute_force_and_are_scanned_once(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        collect_spans(read_documents(spark, data_dir)), brute_force_spans(rows)
    )
    assert (
        final_plan(remove_repeated_spans(read_documents(spark, data_dir))).count(
            "FileScan"
        )
        == 1
    )


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    shared = "x" * 20 + random_text(3, 10)
    # In UTF-8, "é" and "©" share their last byte; "è" and "ü" share their first.
    rows = [(1, f"é{shared}è"), (2, f"a©{shared}üb"), (3, shared), (4, None), (5, "")]
    docs_df = documents(spark, rows).withColumnRenamed("row", "odd.`name")
    expected_df = documents(spark, [rows[0], (2, "ab"), *rows[3:]])
    deduped_df = remove_repeated_spans(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df, expected_df.collect())
    assert remove_repeated_spans(docs_df.limit(0)).isEmpty()
