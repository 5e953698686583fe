"""Test the generic operators against plain Python loops, on unsplit groups and small slices."""

from __future__ import annotations

import math
import statistics
from collections.abc import Iterator
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import filter_state_changes
from tests.support import assert_same_rows, at
from tracekiln.operators import ordered, quantiles
from tracekiln.operators.asof import asof_join
from tracekiln.operators.components import connected_components
from tracekiln.operators.dedupe import first_non_null, keep_first, keep_last
from tracekiln.operators.intervals import count_concurrent_intervals, with_session_start
from tracekiln.operators.joins import salted_join
from tracekiln.operators.lifecycle import filter_valid_events, get_rejected_events
from tracekiln.operators.ordered import OrderedGroups
from tracekiln.operators.ordinal import with_ordinals
from tracekiln.operators.runs import collapse_runs
from tracekiln.operators.slices import MIN_ROWS_SETTING

READINGS_SCHEMA = "key string, time timestamp_ntz, id long, value long"
CANDIDATES_SCHEMA = (
    "host long, event_time timestamp_ntz, event string, properties struct<size: string>"
)


def make_readings(seed: int, count: int = 200) -> list[tuple]:
    """Generate rows with a hot key, a null key, tied timestamps and null values."""
    rng = Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [1, 1, 2, 5, None]
    return [
        (rng.choice(keys), at(rng.randrange(-8, 60) / 4), row_id, rng.choice(values))
        for row_id in range(count)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [
        sorted(row for row in rows if row[0] == key) for key in {row[0] for row in rows}
    ]


def test_running_aggregates_lag_and_lead(spark, any_slices):
    rows, expected = make_readings(1), []
    for group in group_by_key(rows):
        ids, values = [None, *(row[2] for row in group), None], [
            row[3] for row in group
        ]
        non_null = [value for value in values if value is not None]
        for index, row in enumerate(group):
            prior = [value for value in values[:index] if value is not None]
            aggs = sum(prior), max(prior, default=None), (prior or [None])[-1], index
            expected.append(
                (*row, *aggs, non_null[0], sum(non_null), ids[index], ids[index + 2])
            )

    groups = OrderedGroups.of(
        spark.createDataFrame(rows, READINGS_SCHEMA), ["key"], "time", "id"
    )
    result = groups.running(
        total=ordered.sum_before("value"),
        most=ordered.max_before("value"),
        last=ordered.last_before("value"),
        place=ordered.count_before(),
        first=ordered.first_in_group("value"),
        whole=ordered.group_aggregate(F.sum, "value"),
    )
    assert_same_rows(
        result.previous(before="id").following(after="id").rows(), expected
    )


@pytest.mark.parametrize("or_first", [False, True])
def test_asof_join(spark, any_slices, or_first):
    left = [*make_readings(2), ("hot", None, -1, 0), ("lonely", at(1), -2, 0)] * 2
    right = [*make_readings(3, 40), ("hot", None, -1, 9)]

    def find_match(key, time):
        candidates = sorted(
            row for row in right if key and time and row[0] == key and row[1]
        )
        matches = [row for row in candidates if row[1] <= time] or (
            candidates[:1] if or_first else []
        )
        return matches[-1][2:] if matches else (None, None)

    dfs = (spark.createDataFrame(rows, READINGS_SCHEMA) for rows in (left, right))
    values = {"seen": F.struct("id", "value")}
    joined_df = asof_join(*dfs, ["key"], "time", "time", "id", values, or_first)
    assert_same_rows(
        joined_df.select("*", "seen.*").drop("seen"),
        [(*r, *find_match(*r[:2])) for r in left],
    )


def test_collapse_runs(spark, any_slices):
    rows, expected = make_readings(4), []
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            expected.append(
                (*run[0], len(run), run[-1][1], next_run and next_run[0][1])
            )
    groups = OrderedGroups.of(
        spark.createDataFrame(rows, READINGS_SCHEMA), ["key"], "time", "id"
    )
    columns = ("key", "time", "id", "value", "run_rows", "run_last", "run_next.time")
    assert_same_rows(collapse_runs(groups, "time", "value").select(*columns), expected)


def test_sessionization(spark, any_slices):
    rows, expected = make_readings(5, 80), []
    for group in group_by_key(rows):
        start = prev_time = None
        for row in group:
            start = (
                row[1]
                if not prev_time or (row[1] - prev_time).total_seconds() > 1800
                else start
            )
            prev_time = row[1]
            expected.append((*row, start))
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    assert_same_rows(with_session_start(df, ["key"], "time", "time", 1800), expected)


def test_adjacent_intervals_are_not_concurrent(spark):
    intervals = [
        (at(0), at(2), 4),
        (at(2), at(3), 4),
        (at(2.5), None, 1),
        (at(5), at(5), 9),
    ]
    df = spark.createDataFrame(
        intervals, "start timestamp_ntz, end timestamp_ntz, size long"
    )
    assert_same_rows(
        count_concurrent_intervals(df, [], "start", "end", size="size").rows(),
        [
            (at(0), 1, 1, 4),
            (at(2), 1, 1, 4),
            (at(2.5), 1, 2, 5),
            (at(3), 0, 1, 1),
            (at(5), 1, 1, 1),
        ],
    )


def test_quantiles(spark, any_slices):
    rng = Random(6)
    population = [0.0, -2.5, 1e-6, 1e6, *(rng.lognormvariate(0, 3) for _ in range(40))]
    samples = {
        size: rng.choices(population, k=size) for size in (1, 2, 3, 10, 100, 101)
    }
    rows = [
        (size, value) for size, values in samples.items() for value in [*values, None]
    ]
    ranks_df = quantiles.compute_value_ranks(
        spark.createDataFrame(rows, "size long, x double"), ["size"], "x"
    )
    aggs = (
        quantiles.nearest_rank_percentile(90),
        quantiles.median(),
        quantiles.standard_deviation(),
    )
    assert_same_rows(
        ranks_df.groupBy("size").agg(*aggs),
        [
            (
                n,
                sorted(xs)[math.ceil(90 * n / 100) - 1],
                statistics.median(xs),
                statistics.pstdev(xs),
            )
            for n, xs in samples.items()
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.createDataFrame(make_readings(7), READINGS_SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, x long"
    )
    salted_df = salted_join(
        facts_df,
        lookup_df,
        ["key"],
        "id",
        keep_unmatched=how == "left",
        rows_per_salt=7,
    )
    assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how).collect())


def test_deduplication_and_first_non_null(spark):
    rows = [("k", at(1), 2, 7), ("k", at(0), 1, None), ("k", at(1), 3, None)]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    assert_same_rows(keep_first(df, ["key"], "id"), [rows[1]])
    assert_same_rows(keep_last(df, ["key"], "time", "id"), [rows[2]])
    assert_same_rows(df.agg(first_non_null("value", "id")), [(7,)])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_ordinals_use_code_point_order_within_each_group(
    spark, any_slices, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "tracekiln.operators.ordinal.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    names = ["", "UNKNOWN", "c02", "c02x", "c10", "é", "\uffee", "😀"]
    expected = [("a", name, ordinal) for ordinal, name in enumerate(names)] * 2
    expected += [("a", None, None), ("b", "c10", 0)]
    racks_df = spark.createDataFrame(
        [row[:2] for row in expected], "site string, rack string"
    )
    assert_same_rows(
        with_ordinals(racks_df, ["site"], "rack", "number", "rack"), expected
    )


def test_lifecycle_rejection_reasons(spark, any_slices):
    history = [
        (1, "ENABLE", "a", "before_create"),
        (2, "CREATE", "a", None),
        (2, "UPDATE", "a", "no_change"),
        (3, "DISABLE", "a", "not_enabled"),
        (4, "ENABLE", "a", None),
        (5, "ENABLE", "b", "already_enabled"),
        (6, "UPDATE", "b", None),
        (7, "UPDATE", "b", "no_change"),
        (8, "CREATE", "c", "already_created"),
        (9, "DELETE", None, None),
        (9, "UPDATE", "b", None),
        (10, "DELETE", None, "not_created"),
        (11, "CREATE", "b", None),
        (12, "ENABLE", "b", "already_enabled"),
        (13, "DISABLE", "b", None),
    ]
    rows = [(1, at(hour), event, (size,)) for hour, event, size, _ in history]
    rejected_df = get_rejected_events(
        spark.createDataFrame(rows, CANDIDATES_SCHEMA), ["host"]
    )
    assert_same_rows(
        rejected_df.select("event_time", "event", "reason"),
        [(at(hour), event, reason) for hour, event, _, reason in history if reason],
    )


def test_lifecycle_matches_reference_on_all_short_histories(spark, any_slices):
    transitions = [("CREATE", "a"), ("DELETE", None), ("ENABLE", "b"), ("DISABLE", "a")]
    transitions += [("UPDATE", "a"), ("UPDATE", "b")]
    rows, expected = [], []
    for host, history in enumerate(product(transitions, repeat=5)):
        timed_events = zip((0, 0, 0.5, 1, 3), history, strict=True)
        events = {(at(hour), event): (size,) for hour, (event, size) in timed_events}
        events = [(*key, properties) for key, properties in events.items()]
        rows += [(host, *event) for event in events]
        expected += [(host, *event[:2]) for event in filter_state_changes(events)]

    valid_df = filter_valid_events(
        spark.createDataFrame(rows, CANDIDATES_SCHEMA), ["host"]
    )
    assert_same_rows(valid_df.drop("properties"), expected)
    assert_same_rows(
        filter_valid_events(valid_df, ["host"]).drop("properties"), expected
    )


def expected_drop_reasons(events: list[tuple]) -> Iterator[tuple]:
    """Yield each event of one machine with its rejection reason, or None if it is valid.

    Rejected events also include the time and type of the previous valid event.
    """
    flags = {"CREATE": False, "ENABLE": False}
    last_valid = None
    transition_rules = {
        "CREATE": ("CREATE", True, "already_created"),
        "DELETE": ("CREATE", False, "not_created"),
        "ENABLE": ("ENABLE", True, "already_enabled"),
        "DISABLE": ("ENABLE", False, "not_enabled"),
    }
    for time, event, properties in sorted(events):
        flag, value, reason = transition_rules.get(event, (None, None, "no_change"))
        if last_valid is None and event != "CREATE":
            yield time, event, "before_create", None, None
        elif flags[flag] == value if flag else properties == last_valid[2]:
            yield time, event, reason, *last_valid[:2]
        else:
            yield time, event, None
            flags[flag], last_valid = value, (time, event, properties)


@pytest.mark.parametrize("slice_rows", [2, 5, 30])
def test_lifecycle_matches_reference_across_slice_boundaries(
    spark, settings, slice_rows
):
    settings(
        {MIN_ROWS_SETTING: str(slice_rows), "spark.sql.shuffle.partitions": "1024"}
    )
    rng, rows, expected = Random(slice_rows), [], []
    for host in range(300):
        # Weight the event types differently per machine to get long runs and late first CREATEs.
        weights = [rng.random() ** 3 for _ in range(5)]
        names = rng.choices(
            ["CREATE", "DELETE", "ENABLE", "DISABLE", "UPDATE"], weights, k=120
        )
        events = {
            (at(rng.randrange(200)), name): (rng.choice("aab"),) for name in names
        }
        events = [(*key, properties) for key, properties in events.items()]
        rows += [(host, *event) for event in events]
        expected += [(host, *result) for result in expected_drop_reasons(events)]

    candidates_df = spark.createDataFrame(rows, CANDIDATES_SCHEMA)
    assert_same_rows(
        get_rejected_events(candidates_df, ["host"]),
        [row for row in expected if row[3]],
    )
    valid_df = filter_valid_events(candidates_df, ["host"]).drop("properties")
    assert_same_rows(valid_df, [row[:3] for row in expected if not row[3]])


def test_composite_keys_with_different_null_positions_are_distinct(spark, thin_slices):
    rows = [
        (*key, n) for key in (("a", None), (None, "a"), (None, None)) for n in range(50)
    ]
    df = spark.createDataFrame(rows, "one string, other string, n long")
    numbered = OrderedGroups.of(df, ["one", "other"], "n").running(
        place=ordered.count_before()
    )
    assert numbered.cuts.count > 30
    assert_same_rows(numbered.rows(), [(*row, row[2]) for row in rows])


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1050)]
    edges = [*chain, *star, *star, (-1, -1)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        stats_df.drop("component"), [(0, 300, 301), (1000, 1049, 50), (-1, -1, 1)]
    )
