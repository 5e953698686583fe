"""Tests for license scanning, covering exact phrase matches and edited notices."""

from __future__ import annotations

import re

import pytest

from tests.llm.samples import documents, lower_ascii, edge_case_rows, random_text
from tests.support import assert_same_rows, final_plan
from tracekiln.llm.license_templates import (
    BASE_PHRASES,
    EXTRA_PHRASES,
    NOTICES,
    build_standard_templates,
)
from tracekiln.llm.licenses import scan_licenses
from tracekiln.sources.tables import literal_table


def find_phrase_positions(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [phrase.split() for phrase in BASE_PHRASES | EXTRA_PHRASES]
    positions = [
        (start, " ".join(phrase))
        for phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), sorted(positions)


def collect_matches(spark, *texts: str) -> list[list]:
    scanned_df = scan_licenses(
        documents(spark, enumerate(texts)), build_standard_templates(spark)
    )
    return [row.matches for row in scanned_df.orderBy("doc_id").collect()]


def test_finds_all_phrase_occurrences(spark):
    texts = [
        "cc by nc",
        "CC-BY-NC,cc_by_nc\ncc  by\0nc by sa",
        "Released UNDER the MIT License. under the mit licence, under the the mit license",
        "Apache License, Version 2.0; apache license version 20; ÇC BY NC; cc\u00a0by nc",
        "under the mit",
        f"{random_text(1, 5000)} all rights reserved",
        "cc by nc " * 500,
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100), (100, texts[0]), (100, texts[2])]
    scanned_rows = scan_licenses(
        documents(spark, rows), build_standard_templates(spark)
    ).collect()
    assert_same_rows(
        [
            (
                doc_id,
                n_words,
                sorted((match.first_word, match.template) for match in matches),
            )
            for doc_id, n_words, matches in scanned_rows
        ],
        [(doc_id, *find_phrase_positions(text)) for doc_id, text in rows],
    )


def test_notice_with_insertions_and_deletions_matches_as_single_span(spark):
    edited = (
        NOTICES["mit"]
        .replace("any person", "any kind person or firm")
        .replace("merge, ", "")
    )
    verbatim_matches, edited_matches = collect_matches(
        spark,
        f"{random_text(1, 7)} {NOTICES['mit']}",
        f"{random_text(1, 7)} {edited} {random_text(2, 9)}",
    )
    assert [tuple(match) for match in verbatim_matches] == [
        (7, 55, "mit notice", "mit", 1.0)
    ]
    (match,) = edited_matches
    assert (match.first_word, match.last_word, match.label) == (7, 57, "mit")
    assert 0.9 < match.score < 1


def test_ignores_scattered_fragments_and_matches_repeated_notices_separately(spark):
    words = NOTICES["bsd"].split()
    scattered = f" {random_text(3, 30)} ".join(
        " ".join(words[start : start + 12]) for start in (0, 12, 24)
    )
    scattered_matches, repeated_matches = collect_matches(
        spark, scattered, f"{NOTICES['bsd']} {NOTICES['bsd']}"
    )
    assert scattered_matches == []
    assert [(match.label, match.score) for match in repeated_matches] == [
        ("bsd", 1.0)
    ] * 2


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(
        documents(spark, []), build_standard_templates(spark)
    ).isEmpty()
    short_templates_df = literal_table(
        spark, ["name", "label", "text", "exact"], [("a", "a", "cc by", True)]
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), short_templates_df)


def test_plan_has_single_scan_and_no_python_udfs_or_cross_joins(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = final_plan(scan_licenses(docs_df, build_standard_templates(spark)))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)
