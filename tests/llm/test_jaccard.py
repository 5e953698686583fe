"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.samples import (
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    replace_random_words,
    split_words,
)
from tests.support import assert_same_rows, read_table_rows
from tracekiln.llm import tiles
from tracekiln.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    find_similarity_components,
)
from tracekiln.llm.queries import jaccard_join


def shingles(text: str | None, size: int) -> frozenset:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> list[tuple[int, int]]:
    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]


def brute_force_components(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    """Return (document ID, shingle count, connected component ID) for each row."""
    sets = [shingles(text, config.words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in find_similar_pairs(sets, config.exact_threshold):
        merged = components[left] | components[right]
        for i in merged:
            components[i] = merged
    labels = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), label)
        for row, shingle_set, label in zip(rows, sets, labels, strict=True)
    ]


def near_duplicate_rows() -> list[tuple]:
    """Build near-threshold duplicates, a chain of growing prefixes, and texts sharing only a passage."""
    base = random_text(1, 150)
    words = random_text(2, 400).split()
    passage = random_text(3, 50)
    texts = [replace_random_words(base, seed % 6, seed) for seed in range(60)]
    texts += [" ".join(words[: int(20 * 1.15**step)]) for step in range(21)]
    texts += [f"{random_text(seed, 5 + seed % 9)} {passage}" for seed in range(10, 30)]
    texts += ["Two  WORDS", "two words x", "ÄB c", "äb c", base.upper()]
    # The first pair (80 and 100 shingles) is exactly at the threshold; the second is just below it.
    texts += [
        random_text(4, 84),
        random_text(4, 104),
        random_text(5, 83),
        random_text(5, 104),
    ]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("chunk_items", [4, 256])
def test_components_match_brute_force(spark, monkeypatch, chunk_items):
    monkeypatch.setattr(tiles, "CHUNK_ITEMS", chunk_items)
    rows = [*edge_case_rows(), *near_duplicate_rows()]
    actual_df = find_similarity_components(documents(spark, rows)).drop(
        "representative_id"
    )
    assert_same_rows(actual_df, brute_force_components(rows, SimilarityConfig()))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(tiles, "CHUNK_ITEMS", 7)
    first_id_by_set = {
        shingles(text, 5): doc_id for doc_id, text in reversed(near_duplicate_rows())
    }
    ids = list(first_id_by_set.values())
    expected = [
        sorted([ids[a], ids[b]])
        for a, b in find_similar_pairs(list(first_id_by_set), Fraction(4, 5))
    ]
    assert_same_rows(similar_pairs(documents(spark, near_duplicate_rows())), expected)


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    actual_df = jaccard_join(spark, data_dir).drop("representative_id")
    assert_same_rows(actual_df, brute_force_components(rows, SimilarityConfig(4, 0.85)))


def test_join_scales_linearly_for_documents_chained_by_shared_paragraphs(
    spark, monkeypatch
):
    tile_row_counts = []
    original_in_tiles = tiles._in_tiles

    def spy_in_tiles(items_df):
        tile_row_counts[-1]["payload" in items_df.columns] += original_in_tiles(
            items_df
        ).count()
        return original_in_tiles(items_df)

    monkeypatch.setattr(tiles, "_in_tiles", spy_in_tiles)
    for n_docs in (1000, 4000):
        # Each paragraph appears in two documents, but no two documents are near-duplicates.
        paragraphs = [random_text(n, 20) for n in range(5 * n_docs // 2)] * 2
        Random(n_docs).shuffle(paragraphs)
        rows = [(n, " ".join(paragraphs[5 * n : 5 * n + 5])) for n in range(n_docs)]
        tile_row_counts.append({False: 0, True: 0})
        actual_df = find_similarity_components(documents(spark, rows))
        assert actual_df.where("doc_id = component_id").count() == n_docs
    small_run, large_run = tile_row_counts
    assert (
        0 < large_run[False] <= 5 * small_run[False]
        and large_run[True] < large_run[False] / 100
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    expected = [(1, text), (3, None), (4, ""), (None, other_text)]
    rows = [
        *expected,
        (1, text),
        (2, replace_random_words(text, 1)),
        (None, text),
        (None, other_text),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, expected).collect(),
    )
