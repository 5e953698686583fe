"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_cloud import generate_edge_case_tables
from tests.sample_cloud import PROFILE
from tests.support import write_tables
from tracekiln import use_profile
from tracekiln.operators.slices import MIN_ROWS_SETTING
from tracekiln.session import build_session
from tracekiln.storage import workspace


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    use_profile(PROFILE)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the default sample data directory."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return a sample data directory with enough rows to evaluate models and estimates."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write a small cloud dataset of mostly ties, gaps, duplicates and corrupt records."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def thin_slices(settings):
    """Lower the minimum slice size so that even small groups are split into many slices."""
    settings({MIN_ROWS_SETTING: "2"})


@pytest.fixture(params=["default slices", "thin slices"])
def any_slices(request):
    """Run a test twice: with unsplit groups and with groups split into slices."""
    if request.param == "thin slices":
        request.getfixturevalue("thin_slices")


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each intermediate result materialized during a test."""
    plans, original_store = [], workspace._store

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args)

    monkeypatch.setattr(workspace, "_store", capture_plan)
    return plans
