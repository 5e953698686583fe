"""Tests for the block-based inverted index against exhaustive BM25 scoring, using synthetic texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import documents, lower_ascii, edge_case_rows
from tests.support import assert_same_rows
from tracekiln.llm.lexical_search import LexicalIndex, build_lexical_index
from tracekiln.llm.posting_blocks import (
    CorpusSize,
    BM25Scorer,
    Shard,
    build_shard,
    compute_level_bounds,
)
from tracekiln.storage.files import Location


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force(
    rows: list[tuple], queries: list[tuple], top: int, k1=12, b=75
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    n_docs = len(doc_terms)
    total_tokens = sum(terms.total() for _, terms in doc_terms)
    hits = []
    for query_id, text in queries:
        query_terms, scored = Counter(tokenize(text)), []
        for doc_id, terms in doc_terms:
            length_norm = 100 - b + b * terms.total() * n_docs // total_tokens
            score = sum(
                query_terms[term]
                * math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
                for term in query_terms.keys() & terms.keys()
            )
            scored += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        hits += [
            (query_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(sorted(scored)[:top], 1)
        ]
    return hits


def make_topic_corpus(n_docs: int, seed: int) -> list[tuple[int, str]]:
    """Generate documents with stop words, terms from one of eight topics, and an optional rare term."""
    rng, rows = Random(seed), []
    for doc_id in range(n_docs):
        topic = rng.randrange(8)
        words = [
            f"Topic{topic}wörd{rng.randrange(12)}" for _ in range(rng.randint(2, 25))
        ]
        words += rng.choices(["the", "of", "and"], k=rng.randint(1, 6))
        words += [f"rare{rng.randrange(200)}"] * rng.randrange(2)
        rows.append((doc_id, ", ".join(words)))
    return rows


def searched(spark, folder, rows, queries, top, **options):
    index = build_lexical_index(documents(spark, rows), str(folder), **options)
    return index.search(documents(spark, queries, "query_id long, text string"), top)


@pytest.mark.parametrize(
    ("k1", "b", "shard_bytes"), [(12, 75, 1 << 20), (0, 0, 40_000), (20, 100, 9000)]
)
def test_hits_match_brute_force(spark, tmp_path, k1, b, shard_bytes):
    rows = make_topic_corpus(2000, 1)
    queries = [*make_topic_corpus(25, 2), (30, "the"), (31, "rare7 unknown")]
    Random(1).shuffle(rows)
    options = {
        "saturation_tenths": k1,
        "length_percent": b,
        "text_bytes_per_shard": shard_bytes,
    }
    hits_df = searched(spark, tmp_path, rows, queries, 10, **options)
    assert_same_rows(hits_df, brute_force(rows, queries, 10, k1, b))


def test_breaks_ties_between_duplicates_by_id_across_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tracekiln.llm.query_blocks.BLOCK_BYTES", 400)
    rows = [
        (-n, text if n % 3 else "the same old text")
        for n, text in make_topic_corpus(15_000, 3)
    ]
    queries = [*make_topic_corpus(9, 4), (10, "same text"), (11, "the")]
    assert_same_rows(
        searched(spark, tmp_path, rows, queries, 7), brute_force(rows, queries, 7)
    )


def test_handles_edge_case_documents_and_queries(spark, tmp_path):
    rows = edge_case_rows()
    assert_same_rows(
        searched(spark, tmp_path, rows, rows, 5), brute_force(rows, rows, 5)
    )


def test_empty_inputs_return_no_hits(spark, tmp_path):
    assert searched(spark, tmp_path / "none", [], [(1, "word")], 3).collect() == []
    assert (
        searched(spark, tmp_path / "blank", [(1, "?")], [(1, "word")], 3).collect()
        == []
    )
    assert searched(spark, tmp_path / "one", [(1, "word")], [], 3).collect() == []
    reopened = LexicalIndex(spark, str(tmp_path / "one"))
    queries_df = documents(spark, [(7, "WORD")], "n long, text string")
    assert reopened.search(queries_df, 3, "n").count() == 1
    with pytest.raises(FileExistsError):
        build_lexical_index(documents(spark, []), str(tmp_path / "one"))
    with pytest.raises(FileNotFoundError):
        LexicalIndex(spark, str(tmp_path))


def make_queries_df(spark, rows):
    return documents(spark, rows, "query_id long, text string")


def test_documents_are_read_once(spark, tmp_path):
    docs_df = documents(spark, make_topic_corpus(300, 1))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    index = build_lexical_index(
        docs_df.mapInArrow(count_rows, docs_df.schema), str(tmp_path)
    )
    assert index.search(make_queries_df(spark, [(1, "the")]), 3).count() == 3
    assert rows_read.value == 300


def test_incremental_index_matches_brute_force_across_bm25_parameters(spark, tmp_path):
    short_docs = make_topic_corpus(3000, 1)
    queries = [*make_topic_corpus(20, 2), (30, "the of")]
    long_docs = [
        (5000 + n, f"{text} " + "filler " * (n % 900))
        for n, text in make_topic_corpus(1500, 3)
    ]
    build_lexical_index(
        documents(spark, short_docs), str(tmp_path), text_bytes_per_shard=30_000
    )
    index = LexicalIndex(spark, str(tmp_path))
    for name, rows in [
        ("2024/01", long_docs),
        ("odd", edge_case_rows()),
        ("none", []),
        ("2024/01", long_docs),
    ]:
        index.add(documents(spark, rows), name)
    for k1, b in [(12, 75), (3, 100), (0, 10)]:
        hits_df = index.search(
            make_queries_df(spark, queries), 5, scoring=BM25Scorer(k1, b)
        )
        assert_same_rows(
            hits_df,
            brute_force(
                [*short_docs, *long_docs, *edge_case_rows()], queries, 5, k1, b
            ),
        )


def test_interrupted_write_is_not_searchable_until_retried(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    rows = make_topic_corpus(200, 1)
    queries = make_topic_corpus(5, 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", interrupt)
        build_lexical_index(documents(spark, rows), str(tmp_path))
    index = LexicalIndex(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="never finished"):
        index.search(make_queries_df(spark, queries), 5)
    index.add(documents(spark, rows), "initial")
    assert_same_rows(
        index.search(make_queries_df(spark, queries), 5), brute_force(rows, queries, 5)
    )


@given(st.lists(st.tuples(*(st.integers(low, 10**7) for low in (1, 1, 0))), min_size=1))
def test_quantized_levels_upper_bound_impacts_when_norms_change(postings):
    counts, old_norms, new_norms = map(np.array, zip(*postings, strict=True))
    levels = np.searchsorted(
        compute_level_bounds(old_norms, old_norms),
        1e9 * counts / (1000 * counts + old_norms),
    )
    assert (
        compute_level_bounds(old_norms, new_norms)[levels]
        >= 10**9 * counts // (1000 * counts + new_norms)
    ).all()


def search_two_shards(transform=lambda row: row) -> tuple[list[int], int]:
    """Query one topic and many authors; return the second shard's hits and scored document count.

    Every author appears in every topic, so pruning depends on grouping similar documents into blocks.
    """
    query_terms = [
        *(f"topic0wörd{n}" for n in range(12)),
        *(f"author{n}" for n in range(16)),
    ]
    top_scores = np.zeros(10, np.int64)
    for seed, prepare in ((5, lambda row: row), (6, transform)):
        texts = [f"{text} author{n % 16}" for n, text in make_topic_corpus(4000, seed)]
        corpus_size = CorpusSize(len(texts), sum(len(tokenize(text)) for text in texts))
        (row,) = build_shard(
            pa.record_batch({"doc_id": range(4000), "text": texts}), BM25Scorer()
        )
        shard = Shard(prepare(row), BM25Scorer(), corpus_size)
        term_ids = np.array([shard.terms.index(term).as_py() for term in query_terms])
        hits, _ = shard.search(term_ids, np.full(len(term_ids), 1000), top_scores)
    return hits.tolist(), shard.scored


def test_block_summaries_control_pruning():
    def override_summaries(level: int):
        def transform(row: pa.RecordBatch) -> pa.RecordBatch:
            summaries = pa.array([bytes([level]) * len(row["summaries"][0].as_py())])
            return row.set_column(
                row.schema.get_field_index("summaries"), "summaries", summaries
            )

        return transform

    hits, n_scored = search_two_shards()
    unpruned_hits, n_scored_unpruned = search_two_shards(override_summaries(255))
    assert hits == unpruned_hits != []
    assert n_scored < 0.7 * n_scored_unpruned
    assert search_two_shards(override_summaries(0))[0] == []
