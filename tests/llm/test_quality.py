"""Tests for repetition metrics against brute-force word n-gram counts."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import documents, edge_case_rows, random_text, split_words
from tests.support import assert_same_rows, final_plan
from tracekiln.llm.quality import evaluate_quality, filter_by_quality
from tracekiln.llm.suffix_array import build_suffix_array


def repeated_windows(words: list[str], size: int) -> list[int]:
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeat_positions = sorted(
        {start + offset for start in repeated_windows(words, 5) for offset in range(5)}
    )
    longest_repeat = 4 if repeat_positions else 0
    while repeat_positions and repeated_windows(words, longest_repeat + 1):
        longest_repeat += 1
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeat_positions),
        sum(len(words[i]) for i in repeat_positions),
        longest_repeat,
        repeat_positions,
    )


@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_array_matches_sorted_suffixes(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert list(lcp) == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_metrics_match_brute_force(spark):
    rng, fragments = Random(1), ["a", "a", "é#", "b", " ", " ", " ", "\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    rows = [
        *edge_case_rows(),
        *enumerate(texts, 100),
        (7, "a b c d e"),
        (8, "a b c d e"),
    ]
    actual = []
    for row in evaluate_quality(documents(spark, rows)).collect():
        repeat_positions = [
            start + offset
            for start, length in row.repeat_spans
            for offset in range(length)
        ]
        actual.append((*row[:8], repeat_positions))
    assert_same_rows(
        actual, [(doc_id, *expected_metrics(text)) for doc_id, text in rows]
    )


def test_quality_flags_at_threshold_boundaries(spark):
    def repeat_with_gap(passage: str, gap_words: int) -> str:
        return f"{passage} {random_text(1, gap_words)} {passage}"

    expected_flags = {
        random_text(2, 9): (True, False),
        random_text(2, 10): (False, True),
        repeat_with_gap(random_text(2, 10), 80): (False, True),
        repeat_with_gap(random_text(2, 10), 79): (True, False),
        repeat_with_gap(" ".join(letter * 90 for letter in "abcde"), 80): (
            False,
            False,
        ),
        repeat_with_gap(random_text(2, 250), 4000): (False, True),
        repeat_with_gap(random_text(2, 251), 4000): (False, False),
    }
    docs_df = documents(spark, enumerate(expected_flags))
    flags_df = evaluate_quality(docs_df).select("doc_id", "base_failed", "kept")
    assert_same_rows(
        flags_df,
        [(doc_id, *flags) for doc_id, flags in enumerate(expected_flags.values())],
    )
    assert_same_rows(
        filter_by_quality(docs_df), docs_df.where("doc_id in (1, 2, 5)").collect()
    )


def test_filter_computes_metrics_once_without_shuffle(spark):
    plan = final_plan(filter_by_quality(documents(spark, edge_case_rows())))
    assert plan.count("in_portions(") == 1 and "Exchange" not in plan
    assert evaluate_quality(documents(spark, [])).isEmpty()
