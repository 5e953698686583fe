"""Tests that source allocations match iterative redistribution and are interleaved evenly."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.samples import documents, edge_case_rows, split_words
from tests.support import assert_same_rows, final_plan
from tracekiln.llm.mixing import plan_mix
from tracekiln.llm.queries import plan_standard_mix

SCHEMA = "doc_id long, text string, source string"


def corpus(end_id: int, sources: list) -> list[tuple]:
    rng = Random(1)
    return [
        (n, "w " * rng.randrange(60), rng.choice(sources)) for n in range(100, end_id)
    ]


def expected_allocations(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: weight * words_per_weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped_weights
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_meets_target_regardless_of_row_order(spark, thin_slices):
    rows = corpus(600, ["hot"] * 5 + ["Z", "a", "é", "😀", "", None])
    rows += [(*row, "odd") for row in edge_case_rows() if len(row[1] or "") < 10_000]
    rows += [(7, None, "silent"), (8, "one", "tiny"), (9, "w " * 9000, "a")]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_allocations(sizes)

    actual, actual_reversed = (
        plan_standard_mix(documents(spark, input_rows, SCHEMA))
        .taken()
        .drop("row_id")
        .collect()
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(actual, actual_reversed)
    assert_same_rows(
        [row[:5] for row in actual],
        [
            (doc_id, name, len(split_words(text)), sizes[name], targets[name])
            for doc_id, text, name in rows
        ],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= 0.5
        )


def test_schedule_interleaves_fixed_size_blocks_by_source_weight(spark, settings):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    docs_df = documents(spark, corpus(1500, [*weights, "unwanted"]), SCHEMA)
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    mix = plan_mix(docs_df, weights_df, total_share=0.8, max_epochs=3, block_words=50)
    pieces = (
        mix.pieces.join(mix.rows.drop("size"), "row_id")
        .orderBy("slot", "offset")
        .collect()
    )

    slot_word_counts = Counter()
    for piece in pieces:
        slot_word_counts[piece.slot, piece.source] += piece.n_words
        assert 0 <= piece.first_word < piece.first_word + piece.n_words <= piece.size
    assert len({slot for slot, _ in slot_word_counts}) == len(slot_word_counts)
    assert sum(n_words != 50 for n_words in slot_word_counts.values()) <= len(weights)
    running_counts = Counter()
    for _, source in slot_word_counts:
        running_counts[source] += 1
        assert running_counts[source] == pytest.approx(
            weights[source] * running_counts.total(), abs=4
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mixed_df = mix.documents(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?key#", final_plan(mixed_df)
            )
        )
        == 2
    )
    scheduled_ids = [piece.doc_id for piece in pieces if piece.first_word == 0]
    output_ids = [row.doc_id for row in mixed_df.collect()]
    remaining_ids = iter(scheduled_ids)
    assert all(doc_id in remaining_ids for doc_id in output_ids)
    assert len(scheduled_ids) - len(weights) <= len(output_ids) > len(set(output_ids))
