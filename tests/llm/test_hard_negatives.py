"""Test R-tree hard negative mining against brute-force scoring on synthetic vectors."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from tests.llm.samples import documents
from tests.support import assert_same_rows
from tracekiln.llm.box_tree import NONE, BoxTree, SearchBatch
from tracekiln.llm.hard_negatives import (
    MiningConfig,
    VectorIndex,
    build_vector_index,
    mine_hard_negatives,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(
    rows: list[tuple], anchors: list[tuple], config: MiningConfig
) -> list[tuple]:
    def quantize_valid_rows(records: list[tuple]) -> list[tuple]:
        return [
            (vec_id, [math.floor(config.scale * x) for x in vector], label)
            for vec_id, vector, label in records
            if None not in (label, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    triplets, rows = [], quantize_valid_rows(rows)
    for anchor_id, anchor, anchor_label in quantize_valid_rows(anchors):
        scored = [
            (n, sum(map(int.__mul__, anchor, vector)), label)
            for n, vector, label in rows
        ]
        scored = [row for row in scored if -(2**63) <= row[1] < 2**63]
        scored.sort(key=lambda row: (-row[1], row[0] is None, row[0] or 0))
        positives = [
            row for row in scored if row[2] == anchor_label and row[0] != anchor_id
        ]
        for positive_id, score, _ in positives[: config.positives]:
            low, high = config.low_percent * score, config.high_percent * score
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[1] <= high
            ]
            triplets += [
                (anchor_id, positive_id, rank, negative[0], score, negative[1])
                for rank, negative in enumerate(negatives[: config.negatives], 1)
            ]
    return triplets


def assert_matches_brute_force(
    spark, rows: list[tuple], anchors: list[tuple], config: MiningConfig
) -> None:
    expected = brute_force(rows, anchors, config)
    input_dfs = (documents(spark, records, SCHEMA) for records in (rows, anchors))
    assert expected
    assert_same_rows(mine_hard_negatives(*input_dfs, config), expected)


def random_embeddings(
    num_rows: int, dim: int, num_labels: int, seed: int
) -> list[tuple]:
    rng = Random(seed)
    vectors = ([rng.gauss(0, 0.3) for _ in range(dim)] for _ in range(num_rows))
    return [(n, vector, rng.randrange(num_labels)) for n, vector in enumerate(vectors)]


@pytest.mark.parametrize(
    ("width", "labels", "mining"),
    [
        (2, 3, MiningConfig()),
        (24, 10, MiningConfig()),
        (3, 900, MiningConfig(2, 140, 0, 100, scale=4)),
    ],
)
def test_triplets_match_brute_force(spark, width, labels, mining):
    rows = random_embeddings(6000, width, labels, seed=width)
    assert_matches_brute_force(spark, rows, rows[::150], mining)


def test_handles_skewed_vectors_and_labels_across_trees_and_passes(spark, monkeypatch):
    monkeypatch.setattr("tracekiln.llm.hard_negatives.TREE_ROWS", 300)
    monkeypatch.setattr("tracekiln.llm.query_blocks.BLOCK_BYTES", 1500)
    rows = [
        (-n, vector, label) if n % 3 else (-n, [0.5] * 3, 0)
        for n, vector, label in random_embeddings(3000, 3, 4, 1)
    ]
    assert_matches_brute_force(spark, rows, rows[:30], MiningConfig())


def test_persisted_index_supports_new_anchors_and_score_windows(spark, tmp_path):
    rows = random_embeddings(500, 4, 3, seed=1)
    index_dir = str(tmp_path / "index")
    anchors = [(1000 + n, *rest) for n, *rest in random_embeddings(9, 4, 3, 2)]
    config = MiningConfig(2, 4, 20, 80)
    corpus_df, anchors_df = (
        documents(spark, records, SCHEMA) for records in (rows, anchors)
    )
    build_vector_index(corpus_df, index_dir)
    index = VectorIndex(spark, index_dir)
    assert_same_rows(index.mine(anchors_df, config), brute_force(rows, anchors, config))
    with pytest.raises(ValueError, match="scale"):
        index.mine(anchors_df, MiningConfig(scale=4))
    with pytest.raises(FileExistsError):
        build_vector_index(corpus_df, index_dir)
    with pytest.raises(FileNotFoundError):
        VectorIndex(spark, str(tmp_path))


def test_edge_case_rows_match_brute_force(spark):
    vector = [0.5, 0.25]
    edge_cases = [
        (100, None, 0),
        (101, vector, None),
        *(
            (102, [0.5, invalid], 0)
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
        *(
            (vec_id, vector, label)
            for vec_id in (103, 103, None, None)
            for label in (0, 1)
        ),
        *((vec_id, [], label) for vec_id, label in ((104, 0), (105, 1))),
        (106, [0.4], 1),
        (107, [0.01] * 50_000, 0),
        (-(2**63), [0.0, 0.0], 0),
        (2**63 - 1, [1e30, -1e30], 0),
        # The scores of these vectors exceed floating-point precision.
        *((110 + n, [1e7 + 1 / 256 - 4e5 * n, 3 / 256], n % 2) for n in range(8)),
    ]
    assert_matches_brute_force(
        spark,
        random_embeddings(60, 2, 2, seed=1) + edge_cases,
        edge_cases,
        MiningConfig(),
    )


def test_empty_input_returns_no_triplets(spark):
    df, empty_df = (
        documents(spark, rows, SCHEMA)
        for rows in (random_embeddings(20, 2, 2, seed=1), [])
    )
    assert mine_hard_negatives(empty_df, df).collect() == []
    assert mine_hard_negatives(df, empty_df).collect() == []
    with pytest.raises(ValueError, match="window"):
        MiningConfig(low_percent=96)


def test_bounding_boxes_are_minimal_and_search_prunes_most_leaves():
    rng = np.random.default_rng(1)
    points = np.column_stack([np.zeros(20_000), rng.integers(-999, 999, (20_000, 2))])
    tree = BoxTree.pack(points, leaf_rows=16, fan_out=4)
    assert sorted(tree.leaves[tree.leaves != NONE]) == list(range(len(points)))
    assert sorted(tree.branches[tree.branches != NONE]) == list(
        range(len(tree.lows) - 1)
    )
    assert (tree.lows[: len(tree.leaves)] == points[tree.leaves].min(axis=1)).all()
    assert (tree.highs[-1] == points.max(axis=0)).all()

    vectors = rng.integers(1, 99, (50, 2)) * rng.choice([-1.0, 1.0], (50, 2))
    scores = (vectors @ points[:, 1:].T).astype(int)
    no_exclusions = np.full(50, NONE)
    upper_bounds = scores.max(axis=1) // 2
    hits = tree.search(
        SearchBatch(
            vectors, no_exclusions, no_exclusions, 0 * upper_bounds, upper_bounds, False
        ),
        points[:, 0],
        3,
    )
    expected = np.argsort(
        -np.where(scores <= upper_bounds[:, None], scores, -1), kind="stable"
    )[:, :3]
    assert hits.rows.tolist() == expected.ravel().tolist()
    assert hits.opened < 0.05 * len(vectors) * len(tree.leaves)
