"""Named queries that stream all available files in a data directory and return the result table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracekiln.cloud import Cloud
from tracekiln.options import VM
from tracekiln.storage.store import Store, Table
from tracekiln.storage.workspace import create_scratch_dir
from tracekiln.streaming import alerts, launches, rates, sessions, traces
from tracekiln.streaming.runner import LandingZone


def stream_instance_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming virtual machine trace, with redelivered rows deduplicated."""
    return _run_trace_to_completion(
        Cloud(spark, data_dir), traces.INSTANCE_TRACE, traces.start_instance_trace
    )


def stream_machine_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hypervisor's lifecycle, built incrementally from node and service changes."""
    return _run_trace_to_completion(
        Cloud(spark, data_dir), traces.MACHINE_TRACE, traces.start_machine_trace
    )


def stream_hourly_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event and failure counts per site."""
    return _run_to_completion(
        spark, data_dir, rates.HOURLY_RATES, rates.start_hourly_rates
    )


def stream_unfinished_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each step that was logged as running but did not finish within an hour."""
    return _run_to_completion(
        spark, data_dir, alerts.ALERTS, alerts.start_unfinished_alerts
    )


def stream_launch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join launch requests to their builds to measure launch latency."""
    return _run_to_completion(
        spark, data_dir, launches.LAUNCHES, launches.start_launch_latency
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's requests into sessions."""
    return _run_to_completion(
        spark, data_dir, sessions.SESSIONS, sessions.start_user_sessions
    )


def _run_trace_to_completion(
    cloud: Cloud, output_table: Table, start_query: Callable[..., StreamingQuery]
) -> DataFrame:
    query_args = (cloud.sites_of(VM), cloud.options)
    return _run_to_completion(
        cloud.spark, cloud.folder, output_table, start_query, *query_args
    ).drop("site")


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    output_table: Table,
    start_query: Callable[..., StreamingQuery],
    *query_args: object,
) -> DataFrame:
    store = Store(spark, create_scratch_dir(spark, output_table.name))
    start_query(LandingZone(spark, data_dir), store, *query_args).awaitTermination()
    return store.read(output_table)
