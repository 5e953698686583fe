"""Test approximate aggregations against exact results, and models against holdout data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.sample_cloud import PROFILE
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_table_rows,
    write_tables,
)
from tracekiln.analytics import queries as reports
from tracekiln.models import launch_failure, lifetime, queries
from tracekiln.models.workloads import FEATURES
from tracekiln.sources.tables import read_table

TRAINING_END = PROFILE.date("training_end")
HISTORY_START = PROFILE.date("history_start")
FORECAST_START = PROFILE.date("forecast_start")


@pytest.fixture(params=["larger_data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def to_sorted_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(sorted(df.collect()), columns=df.columns)


def test_approx_active_counts_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT instance_uuid)
        FROM cell_actions,
            unnest([created_at::DATE::TEXT, strftime(created_at, '%Y-%m'), 'all']) AS p(period)
        WHERE created_at IS NOT NULL GROUP BY period ORDER BY period
        """)
    actual = (
        reports.approx_active_counts(spark, folder).orderBy("period_name").collect()
    )
    for row, (period, actions, *distinct_counts) in zip(
        actual, exact.fetchall(), strict=True
    ):
        assert (row.period_name, row.actions) == (period, actions)
        assert [row.users, row.instances] == pytest.approx(distinct_counts, rel=0.03)


def test_approx_duration_quantiles_within_rank_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT event, date_trunc('week', finish_time)::DATE,
            list_sort(list(date_diff('microsecond', start_time, finish_time) / 1e6))
        FROM cell_action_events WHERE event IS NOT NULL AND finish_time >= start_time
        GROUP BY ALL ORDER BY 1, 2
        """)
    actual = sorted(reports.approx_duration_quantiles(spark, folder).collect())
    for row, (*key, durations) in zip(actual, exact.fetchall(), strict=True):
        count = len(durations)
        assert [*row[:3], row.max_sec] == [*key, count, durations[-1]]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6], strict=True):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_approx_heavy_requesters_match_exact_counts(spark, folder):
    actions = read_table_rows(folder, "cell_actions")
    expected = []
    for field in ("instance_uuid", "user_id", "project_id"):
        counts = Counter(row[field] for row in actions if row[field] is not None)
        total = counts.total()
        expected += [
            (field, value, n, total) for value, n in counts.items() if n * 100 >= total
        ]
    assert_same_rows(reports.approx_heavy_requesters(spark, folder), expected)


def test_failure_model_meets_holdout_auc_and_reloads(
    spark, larger_data_dir, odd_dir, tmp_path
):
    scored_df = queries.launch_failure_model(spark, larger_data_dir, str(tmp_path))
    pdf = to_sorted_pandas(scored_df)
    positives, negatives = (
        pdf.probability[pdf.failed == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert auc >= 0.75
    assert abs(pdf.probability.mean() - pdf.failed.mean()) <= 0.04
    assert launch_failure.quality(scored_df)["auc"] == pytest.approx(auc)
    assert pdf.equals(
        to_sorted_pandas(queries.launch_failure_model(spark, larger_data_dir))
    )

    unseen_df = read_table(spark, odd_dir, "cell_instances").select(
        "image_ref", "vcpus", "memory_mb", "root_gb"
    )
    model = launch_failure.LaunchFailureModel.load(str(tmp_path))
    assert all(0 <= row.probability <= 1 for row in model.score(unseen_df).collect())


def test_lifetime_model_beats_median_baseline_and_reloads(
    spark, larger_data_dir, odd_dir, tmp_path
):
    pdf = to_sorted_pandas(
        queries.instance_lifetime_model(spark, larger_data_dir, str(tmp_path))
    )
    training_median_sql = """
        SELECT median(epoch(deleted_at - launched_at))
        FROM cell_instances WHERE deleted_at > launched_at AND deleted_at < '2024-05-01'
    """
    (median,) = connect_duckdb(larger_data_dir).execute(training_median_sql).fetchone()
    model_error, baseline_error = (
        np.abs(np.log(pred / pdf.lifetime_sec)).mean()
        for pred in (pdf.predicted_sec, median)
    )
    assert model_error <= 0.6 * baseline_error
    assert pdf.equals(
        to_sorted_pandas(queries.instance_lifetime_model(spark, larger_data_dir))
    )

    model = lifetime.LifetimeModel.load(spark, str(tmp_path))
    predictions = model.score(read_table(spark, odd_dir, "cell_instances")).collect()
    assert len(predictions) == 160 and all(
        0 < row.predicted_sec < math.inf for row in predictions
    )


@pytest.mark.parametrize("source", ["data_dir", "larger_data_dir"])
def test_workload_clusters_are_compact_and_deterministic(spark, request, source):
    folder = request.getfixturevalue(source)
    pdf = to_sorted_pandas(queries.project_workload_clusters(spark, folder))
    features = pdf[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()[None]) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert (
        sq_distances[pdf.index, pdf.cluster].sum() <= (scaled.to_numpy() ** 2).sum() / 2
    )
    assert pdf.equals(
        to_sorted_pandas(queries.project_workload_clusters(spark, folder))
    )


def test_workload_clusters_handle_single_project(spark, tmp_path):
    start = TRAINING_END
    base_row = {
        "project_id": "",
        "launched_at": start,
        "deleted_at": start + timedelta(seconds=1),
    }
    instances = [base_row | {"vcpus": vcpus} for vcpus in (1, 4, 0, None)]
    clustered_df = queries.project_workload_clusters(
        spark, write_tables(tmp_path, cell_instances=instances)
    )
    assert_same_rows(clustered_df, [("", math.log(2), math.log(2), 0.0, 0)])


def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, larger_data_dir, tmp_path
):
    pdf = to_sorted_pandas(queries.launch_demand_forecast(spark, larger_data_dir))
    launches = [
        row
        for row in read_table_rows(larger_data_dir, "cell_instances")
        if row["created_at"]
    ]
    history = [row for row in launches if row["created_at"] < FORECAST_START]
    hourly_counts = Counter(
        pd.Timestamp(row["created_at"]).floor("h") for row in launches
    )
    assert list(pdf.hour_start) == list(
        pd.date_range(FORECAST_START, periods=672, freq="h")
    )
    assert list(pdf.launches) == [hourly_counts[hour] for hour in pdf.hour_start]

    mean = len(history) / ((FORECAST_START - HISTORY_START) / timedelta(hours=1))
    assert ((pdf.forecast - pdf.launches) ** 2).mean() < (
        (mean - pdf.launches) ** 2
    ).mean()
    history_only_df = queries.launch_demand_forecast(
        spark, write_tables(tmp_path, cell_instances=history)
    )
    assert to_sorted_pandas(history_only_df).forecast.equals(pdf.forecast)


def test_forecast_error_is_well_below_mean_baseline_on_large_sample(
    spark, larger_data_dir, tmp_path
):
    # Resample launches for every week from the supplied data's hour-of-week distribution.
    times = pd.Series(
        [
            row["created_at"]
            for row in read_table_rows(larger_data_dir, "cell_instances")
        ]
    )
    times = times.dropna().dt
    rng = np.random.default_rng(1)
    sample_size = 36_000
    hours = rng.choice(times.hour + 24 * times.weekday, sample_size)
    hours = hours + 168 * rng.integers(26, size=sample_size)
    launches = [
        {"created_at": HISTORY_START + timedelta(hours=int(hour))} for hour in hours
    ]
    history_count = sum(row["created_at"] < FORECAST_START for row in launches)
    assert history_count >= 30_000

    folder = write_tables(tmp_path, cell_instances=launches)
    pdf = to_sorted_pandas(queries.launch_demand_forecast(spark, folder))
    mean = history_count / ((FORECAST_START - HISTORY_START) / timedelta(hours=1))
    assert ((pdf.forecast - pdf.launches) ** 2).sum() <= 0.6 * (
        (mean - pdf.launches) ** 2
    ).sum()
