"""Jobs that publish an instance trace, sorted by start time, to `<output>/instance_events`."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tracekiln.formats import INSTANCE
from tracekiln.jobs.output import EXTRACTION_COUNTS, Output, site_folders
from tracekiln.options import (
    BAREMETAL,
    INSTANCE_TYPES,
    VM,
    Sites,
    TraceOptions,
    require_choice,
)
from tracekiln.plans import instances
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sinks.records import Records, format_instance_records
from tracekiln.sources.api import read_api_responses
from tracekiln.sources.audit import AuditFolder
from tracekiln.sources.cells import CellTables
from tracekiln.storage.workspace import materialize_and_clean_up

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class InstanceTrace:
    """A computed instance trace, with per-site event outcome `counts` if built from audit logs."""

    trace_type: ClassVar[str] = INSTANCE
    rows: DataFrame
    is_baremetal: Column
    counts: Mapping[str, Row] = field(default_factory=dict)

    def records(self, file_format: str) -> Records:
        return format_instance_records(self.rows, file_format, self.is_baremetal)

    def extraction_counts(self, site: str) -> dict[str, int | None]:
        site_counts = self.counts.get(site)
        return {
            name: site_counts[name] if site_counts else 0 for name in EXTRACTION_COUNTS
        }


def publish_from_audit(
    spark: SparkSession,
    source: str,
    sites: Sites,
    output: Output,
    options: TraceOptions,
) -> InstanceTrace:
    """Publish one trace per site from the audit logs in `source` and log the event counts."""
    partitions = site_folders(spark, sites)
    quarantine = output.quarantine(spark)
    trace = extract(open_logs(spark, source, sites), sites, quarantine, options)
    output.write(trace, partitions)
    return trace


def publish_from_cells(
    tables: CellTables, output: Output, options: TraceOptions, instance_type: str = VM
) -> InstanceTrace:
    """Publish one trace for all cells, from `CellDatabase.read` or `read_cell_extract`."""
    build = partial(instances.cell_trace, tables, options)
    return _publish(tables.instances.sparkSession, build, output, instance_type)


def publish_from_api(
    spark: SparkSession,
    source: str,
    output: Output,
    options: TraceOptions,
    instance_type: str = VM,
) -> InstanceTrace:
    """Publish a trace from the API responses saved in `source`."""
    if options.start or options.end:
        raise ValueError("saved API responses do not show when an action was requested")

    def build() -> DataFrame:
        responses = read_api_responses(
            spark, source, quarantine=output.quarantine(spark)
        )
        return instances.build_api_trace(*responses, options)

    return _publish(spark, build, output, instance_type)


def open_logs(spark: SparkSession, source: str, sites: Sites) -> list[DataFrame]:
    """Return the decoded logs required by `extract`. Raise if any log is missing."""
    return [
        AuditFolder(spark, source, sites).decoded(log) for log in instances.TRACE_LOGS
    ]


def extract(
    logs: list[DataFrame], sites: Sites, quarantine: Quarantine, options: TraceOptions
) -> InstanceTrace:
    """Quarantine unreadable payloads, compute the trace and log event counts by outcome."""
    outcome_conditions = instances.event_outcome_conditions()
    observation = Observation()
    metrics = [
        F.count_if(condition & (F.col("site") == site)).alias(f"{outcome}_{site_index}")
        for site_index, site in enumerate(sites)
        for outcome, condition in outcome_conditions.items()
    ]

    def build(*valid_logs: DataFrame) -> DataFrame:
        joined_df = instances.join_events_to_instances(*valid_logs, sites, options)
        events = instances.select_trace_columns(joined_df, options, "site")
        return events.observe(observation, *metrics).where(instances.is_emitted())

    trace_df = quarantine.screen(logs, "instance_payloads", build)
    counts, observed_metrics = {}, observation.get
    for site_index, site in enumerate(sites):
        if observed_metrics.get(f"inserted_{site_index}"):
            site_counts = {
                outcome: observed_metrics[f"{outcome}_{site_index}"]
                for outcome in outcome_conditions
            }
            counts[site] = Row(site=site, **site_counts)
            LOG.info("extracted events: %s", counts[site].asDict())
    return InstanceTrace(trace_df, instances.is_baremetal(sites), counts)


def _publish(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    output: Output,
    instance_type: str,
) -> InstanceTrace:
    is_baremetal = (
        require_choice(instance_type, INSTANCE_TYPES, "instance type") == BAREMETAL
    )
    trace = InstanceTrace(materialize_and_clean_up(spark, build), F.lit(is_baremetal))
    output.write(trace)
    return trace
