"""Reporting jobs over a cloud's traces. Each writes its full result under an output directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracekiln.analytics import replay
from tracekiln.analytics.monthly import monthly_report
from tracekiln.cloud import Cloud
from tracekiln.jobs.release import read_release
from tracekiln.quality.linkage import linkage_risk
from tracekiln.sinks.tables import write_table
from tracekiln.sources.published import read_instance_traces
from tracekiln.storage.files import Location
from tracekiln.storage.workspace import materialize, temporary_workspace

MONTHLY_REPORT = "monthly_report"
REPLAY_SCHEDULE = "replay_schedule"
LINKAGE_RISK = "linkage_risk"


def write_release_report(
    spark: SparkSession, base_path: str, run_date: date, output_dir: str
) -> DataFrame:
    """Write the monthly report for all sites in the `run_date` release, regardless of salt."""
    with temporary_workspace(spark):
        report_df = monthly_report(*read_release(spark, base_path, run_date))
        return write_table(report_df, output_dir, MONTHLY_REPORT)


def write_audit_log_report(cloud: Cloud, output_dir: str) -> DataFrame:
    """Write the monthly report directly from a cloud's audit logs, using its sites and salt."""
    with temporary_workspace(cloud.spark):
        report_df = monthly_report(cloud.instance_trace(), cloud.machine_events())
        return write_table(report_df, output_dir, MONTHLY_REPORT)


def write_replay_schedule(trace_df: DataFrame, output_dir: str) -> DataFrame:
    """Write an instance trace's replay schedule, partitioned by site and sorted by time."""
    with temporary_workspace(trace_df.sparkSession):
        schedule_df = materialize(replay.build_schedule(materialize(trace_df)))
        sorted_df = schedule_df.orderBy("site", "valid_from", "instance_uuid")
        return write_table(sorted_df, output_dir, REPLAY_SCHEDULE, "site")


def write_linkage_risk(
    old_df: DataFrame, new_df: DataFrame, output_dir: str
) -> DataFrame:
    """Report which masked IDs can be linked across two instance traces through their events.

    Keep `output_dir` private.
    """
    with temporary_workspace(new_df.sparkSession):
        return write_table(linkage_risk(old_df, new_df), output_dir, LINKAGE_RISK)


def check_linkage(
    spark: SparkSession, old_path: str, new_path: str, output_dir: str
) -> DataFrame:
    """Write the linkage risk report for two published traces. `output_dir` must be outside both."""
    for published_path in (old_path, new_path):
        if Location(spark, published_path).contains(Location(spark, output_dir)):
            raise ValueError(
                f"the result ties masks together, so it must lie outside {published_path}"
            )
    with temporary_workspace(spark):
        return write_linkage_risk(
            *(read_instance_traces(spark, path) for path in (old_path, new_path)),
            output_dir,
        )
