"""Tests for edit-distance fingerprints and near-duplicate verification."""

from __future__ import annotations

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)
from tests.support import assert_same_rows
from tracekiln.llm import edit_bands, edit_join, tiles
from tracekiln.llm.edit_bands import (
    EditMatcher,
    describe,
    edit_distance_lower_bound,
    edit_distance_upper_bound,
)
from tracekiln.llm.edit_embedding import EditEmbedding, code_points, edit_distance
from tracekiln.llm.edit_join import within_edits
from tracekiln.llm.edit_pairs import within_edit_distance
from tracekiln.llm.fingerprints import (
    banded_copies,
    fingerprint,
    fingerprint_similarity,
    near_copies,
    count_shared_bands,
)
from tracekiln.llm.ragged import RaggedArray, splitmix64

EMBEDDING = EditEmbedding()


def samples(*texts: str | None) -> np.ndarray:
    fingerprints = EMBEDDING.fingerprints(
        pa.array([(text or "").encode() for text in texts])
    )
    return np.array([list(value) for value in fingerprints.to_pylist()], np.uint8)


def add_typos(text: str, num_edits: int, seed: int) -> str:
    rng = Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("#", 0), ("#", 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@given(st.text("abé", max_size=25), st.text("abé", max_size=25), st.integers(0, 25))
def test_edit_distance_matches_full_levenshtein_matrix(left, right, limit):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    actual = edit_distance(
        code_points(left.encode()), code_points(right.encode()), limit
    )
    assert actual == (row[-1] if row[-1] <= limit else None)


@given(
    st.lists(st.text("abé", max_size=25), min_size=2, max_size=6), st.integers(0, 25)
)
def test_within_edits_matches_pairwise_edit_distance(texts, limit):
    query, *candidates = (code_points(text.encode()) for text in texts)
    expected = [
        edit_distance(query, candidate, limit) is not None for candidate in candidates
    ]
    assert within_edits(query, candidates, limit).tolist() == expected


@given(
    st.text("abé", min_size=30, max_size=120), st.integers(0, 12), st.integers(0, 12)
)
def test_edit_distance_is_between_lower_and_upper_bounds(text, num_edits, slack):
    edited = add_typos(text, num_edits, slack)
    distance = edit_distance(
        code_points(text.encode()), code_points(edited.encode()), num_edits
    )
    limit = distance + slack
    assert (
        edit_distance_lower_bound(text, edited, limit)
        <= distance
        <= edit_distance_upper_bound(text, edited, limit)
    )


def reference_fingerprint(text: str) -> list[int]:
    """Compute the default fingerprint without vectorization, one random walk step at a time."""

    def hash64(value: int) -> int:
        return int(splitmix64(np.array([value % 2**64], np.uint64))[0])

    characters = [
        point if point < 128 else 128 + point % 127 for point in map(ord, text)
    ] + [0, 0]
    per_walk = EMBEDDING.samples // EMBEDDING.walks
    result = [0] * EMBEDDING.samples
    for walk in range(EMBEDDING.walks):
        next_update, pos, step = (
            dict.fromkeys(range(walk * per_walk, (walk + 1) * per_walk), 0),
            0,
            0,
        )
        while pos < len(text):
            for sample in [
                sample
                for sample, update_step in next_update.items()
                if update_step == step
            ]:
                result[sample] = (
                    hash64(step << 24 | int.from_bytes(characters[pos : pos + 3])) % 256
                )
                draw = hash64(hash64(2) + step * EMBEDDING.samples + sample) >> 40
                next_update[sample] = (step + 1) * 2**24 // (draw + 1)
            step_hash = hash64(hash64(1) + step * EMBEDDING.walks + walk)
            pos += (characters[pos] * step_hash + (step_hash >> 8)) % 256 >= 128
            step += 1
    return result


def test_single_and_batched_fingerprints_match_reference():
    texts = [
        "",
        "x",
        "Ünï 😀 日本語 \0",
        "a" * 90,
        *(random_text(seed, 7 * seed) for seed in range(1, 8)),
    ]
    expected = [reference_fingerprint(text) for text in texts]
    assert (
        samples(*texts).tolist()
        == [samples(text)[0].tolist() for text in texts]
        == expected
    )


def test_hamming_distance_grows_with_edit_distance_and_near_duplicates_share_bands():
    texts = [random_text(seed, 400) for seed in range(100)]
    originals, matches_by_edits = samples(*texts), {}
    for num_edits in (1, 5, 20, 100):
        edited = (add_typos(text, num_edits, seed) for seed, text in enumerate(texts))
        matches_by_edits[num_edits] = samples(*edited) == originals
    match_rates = [matches.mean() for matches in matches_by_edits.values()]
    assert match_rates == sorted(match_rates, reverse=True) and match_rates[0] > 0.95
    assert (originals[1:] == originals[:-1]).mean() < 0.02
    bands = matches_by_edits[20].reshape(
        len(texts), EMBEDDING.bands, EMBEDDING.band_samples
    )
    assert bands.all(axis=2).any(axis=1).mean() >= 0.95


def test_long_text_is_sampled_uniformly():
    text = random_text(1, 10_000)
    other = random_text(2, 10_000)
    for fraction in (0.25, 0.5, 0.9):
        prefix_len = int(fraction * len(text))
        original, edited = samples(
            text, text[:prefix_len] + other[: len(text) - prefix_len]
        )
        assert abs((original == edited).mean() - fraction) < 0.1


def test_fingerprint_depends_only_on_text(spark):
    rows = edge_case_rows()
    df = documents(spark, rows).withColumn("own", fingerprint("text"))
    result_df = df.select(
        "doc_id",
        "own",
        fingerprint_similarity("own", "own"),
        count_shared_bands("own", "own"),
    )
    expected = [
        (doc_id, samples(text).tobytes(), 1.0, EMBEDDING.bands) for doc_id, text in rows
    ]
    assert_same_rows(result_df, expected)
    assert not samples(None).any()
    assert df.limit(0).isEmpty()


@pytest.mark.parametrize("find_copies", [near_copies, banded_copies])
def test_near_duplicates_are_verified_by_edit_distance(spark, find_copies):
    text = random_text(1, 300)
    # The common prefix causes band collisions even though about 10% of the text differs.
    same_prefix = text[:-250] + random_text(2, 40)[:250]
    rows = [
        (1, text),
        (2, add_typos(text, 4, 1)),
        (3, replace_random_words(text, 2)),
        (3, text),
        (None, text),
    ]
    dissimilar = [(4, same_prefix), (5, random_text(3, 300)), (6, None), (6, "")]
    assert_same_rows(
        find_copies(documents(spark, rows + dissimilar)),
        [(doc_id, 1) for doc_id, _ in rows]
        + [(doc_id, doc_id) for doc_id, _ in dissimilar],
    )


def test_finds_long_shifted_and_uniformly_edited_near_duplicates(spark):
    # The texts and edits are synthetic.
    long = random_text(1, 3000)
    short = random_text(2, 600)[:3000]
    base = random_text(3, 400)[:2000]
    words_dropped = " ".join(word for i, word in enumerate(long.split(" ")) if i % 50)
    at_limit = "".join("#" if i % 20 == 10 else char for i, char in enumerate(base))
    over_limit = "".join(
        "%" if i % 20 == 5 or not i else char for i, char in enumerate(base)
    )
    texts = [
        long,
        words_dropped,
        short,
        random_text(4, 40)[:100] + short,
        base,
        at_limit,
        over_limit,
    ]
    result_df = near_copies(documents(spark, list(enumerate(texts))))
    assert_same_rows(result_df, list(enumerate([0, 0, 2, 2, 4, 4, 6])))


@pytest.mark.parametrize(
    ("percent", "chunk_bytes"), [(5, 700), (30, 1 << 20), (100, 1 << 20)]
)
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, percent, chunk_bytes):
    monkeypatch.setattr("tracekiln.llm.edit_join.CHUNK_BYTES", chunk_bytes)
    # Synthetic texts, each with variants whose edit counts range to just over the limit.
    rng, texts = Random(percent), ["", "a", "b" * 19, "b" * 20]
    for size in (19, 20, 31, 40, 63, 64, 127, 250):
        for alphabet in ("ab", "abcdefgh šé😀"):
            text = "".join(rng.choices(alphabet, k=size))
            num_edits = size * min(percent, 30) // 100
            texts += [
                text,
                *(
                    add_typos(text, num_edits + extra, size + extra)
                    for extra in range(3)
                ),
            ]
    points = [code_points(text.encode()) for text in texts]
    cluster_ids = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        limit = max(len(texts[i]), len(texts[j])) * percent // 100
        min_id, max_id = sorted(cluster_ids[[i, j]])
        if min_id < max_id and edit_distance(points[i], points[j], limit) is not None:
            cluster_ids[cluster_ids == max_id] = min_id
    result_df = near_copies(documents(spark, list(enumerate(texts))), percent)
    assert_same_rows(result_df, list(enumerate(cluster_ids.tolist())))


def test_lsh_recall_is_at_least_90_percent_for_each_edit_type_within_limit(spark):
    # The texts and edits are synthetic.
    def drop_words(text: str, seed: int) -> str:
        return " ".join(word for i, word in enumerate(text.split(" ")) if i % 40 != 20)

    mutations = {
        "typos": lambda text, seed: add_typos(text, len(text) // 22, seed),
        "preface": lambda text, seed: random_text(seed + 10**6, 200)[: len(text) // 20]
        + text,
        "words dropped": drop_words,
        "words replaced": lambda text, seed: replace_random_words(
            text, text.count(" ") // 40, seed
        ),
        "too far": lambda text, seed: text
        + random_text(seed + 10**6, 400)[: len(text) // 15],
    }
    rows = []
    for seed, (edit_type, num_words, _) in enumerate(
        product(mutations, (40, 400, 2000), range(10))
    ):
        text = random_text(seed, num_words)
        edited = mutations[edit_type](text, seed)
        limit = max(len(text), len(edited)) // 20
        distance = edit_distance(
            code_points(text.encode()), code_points(edited.encode()), limit
        )
        assert (distance is None) == (edit_type == "too far")
        rows += [(2 * seed, text), (2 * seed + 1, edited)]

    cluster_ids = dict(banded_copies(documents(spark, rows)).collect())
    assert all(
        cluster_id // 2 == doc_id // 2 for doc_id, cluster_id in cluster_ids.items()
    )
    matched = np.array([cluster_ids[n] != n for n in range(1, len(rows), 2)]).reshape(
        len(mutations), -1
    )
    assert matched[:-1].mean(axis=1).min() >= 0.9 and not matched[-1].any()


def test_lsh_matches_exact_join_on_edge_cases_and_borderline_duplicates(spark):
    variants = [
        (100 + seed, replace_random_words(random_text(1, 300), 6 + seed % 12, seed))
        for seed in range(60)
    ]
    df = documents(spark, edge_case_rows() + variants)
    expected = near_copies(df).collect()
    assert (
        5
        < len(
            {cluster_id for doc_id, cluster_id in expected if doc_id in range(100, 160)}
        )
        < 55
    )
    assert_same_rows(banded_copies(df), expected)


@pytest.mark.parametrize("find_copies", [near_copies, banded_copies])
def test_empty_input_returns_no_clusters(spark, find_copies):
    assert find_copies(documents(spark, [(1, "text")]).limit(0)).isEmpty()


@pytest.mark.parametrize("size", [10, 64, 129, 300])
def test_batched_pair_verification_is_exact_at_distance_limit(size):
    # Synthetic texts and edits, including shifts longer than one machine word of the DP table.
    base = "".join(Random(size).choices("ab\0é😀", k=size))
    texts = [
        "",
        base,
        base[70:],
        "b" * 70 + base,
        *(add_typos(base, n, n) for n in range(1, 9)),
    ]
    encoded = [text.encode() for text in texts]
    pairs = list(product(range(len(texts)), repeat=2))
    points = list(map(code_points, encoded))
    distances = np.array(
        [edit_distance(points[a], points[b], size + 70) for a, b in pairs]
    )
    rows = RaggedArray.from_binary(pa.array(encoded))
    for stride in (1, 2, 20):
        limits = np.maximum(distances - (np.arange(len(pairs)) % stride > 0), 0)
        assert (
            within_edit_distance(rows, np.array(pairs).T, limits)
            == (distances <= limits)
        ).all()


@pytest.fixture(scope="module")
def near_misses() -> tuple[pa.RecordBatch, set[tuple[int, int]]]:
    """Return a tile of synthetic variants, most just over the limit, and its expected edges."""
    texts = [
        add_typos(random_text(1, 200)[:700], 10 + seed % 30, seed) for seed in range(60)
    ]
    ids = np.arange(len(texts))
    sizes = np.array([len(text) for text in texts])
    points = [code_points(text.encode()) for text in texts]
    labels = ids.copy()
    for i, query in enumerate(points):
        matched_labels = labels[within_edits(query, points, len(query) // 20)]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    assert 20 < len(set(labels)) < 55
    payload = pa.array([text.encode() for text in texts])
    all_true = ids >= 0
    columns = {
        "id": ids,
        "label": ids,
        "size": sizes,
        "limit": sizes // 20,
        "text": texts,
    }
    columns |= {"payload": payload, "signature": describe(EMBEDDING, payload)}
    columns |= {"is_host": all_true, "is_guest": all_true, "is_lower": ~all_true}
    return pa.record_batch(columns), {(labels[row], row) for row in ids[labels != ids]}


def spy_on_within_edits(monkeypatch, module) -> list[int]:
    """Patch `within_edits` in the given module to record the number of pairs per call."""
    counts = []
    monkeypatch.setattr(
        module,
        "within_edits",
        lambda *args: counts.append(len(args[1])) or within_edits(*args),
    )
    return counts


def test_lsh_verifies_near_misses_in_bulk(near_misses, monkeypatch):
    (tile, expected_edges), counts = near_misses, spy_on_within_edits(
        monkeypatch, edit_bands
    )
    assert tiles._find_spanning_edges_bulk(tile, EditMatcher(5, tile)) == expected_edges
    assert sum(counts) <= len(tile)


def test_exact_join_verifies_near_misses_in_bulk(near_misses, monkeypatch):
    (tile, expected_edges), counts = near_misses, spy_on_within_edits(
        monkeypatch, edit_join
    )
    edges = edit_join._find_spanning_edges(tile).to_pylist()
    assert {(row["one"], row["other"]) for row in edges} == expected_edges
    assert sum(counts) <= len(tile)
