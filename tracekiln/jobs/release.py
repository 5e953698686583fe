"""Publish a release: both traces of every site, masked with one salt and partitioned by date.

    <base>/site=<site>/run_date=<date>/trace_type=<instance or machine>/part-*.csv
    <base>/site=<site>/run_date=<date>/trace_type=<instance or machine>/_run_log.json

All traces of a run are staged and committed atomically (`storage.staging`), and each site's two
traces are then moved into place together. An interrupted run therefore never leaves a site with one
trace using the new salt and the other using the old, and rerunning it completes the release. Each
trace's run log records its row count and, for instances, the matched and skipped event counts.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.formats import CSV, INSTANCE, MACHINE, TRACE_TYPES
from tracekiln.functions.columns import first_non_empty
from tracekiln.jobs import instance_trace, machine_trace
from tracekiln.jobs.output import Output, Trace, site_folders
from tracekiln.operators.joins import union_all
from tracekiln.options import Sites, TraceOptions, require_choice, require_sites
from tracekiln.sinks.files import write_records
from tracekiln.sinks.part_writer import partition_path
from tracekiln.sources.published import read_instance_traces, read_machine_traces
from tracekiln.storage.files import Location, join
from tracekiln.storage.staging import resolve_base_folder, get_pending_moves, staged
from tracekiln.storage.workspace import run_concurrently, temporary_workspace

RUN_LOG = "_run_log.json"
# Both job modules provide `open_logs` and `extract`.
_JOBS = {INSTANCE: instance_trace, MACHINE: machine_trace}
_READERS = {INSTANCE: read_instance_traces, MACHINE: read_machine_traces}


def publish_release(
    spark: SparkSession,
    source: str,
    sites: Sites,
    output: Output,
    run_date: date,
    options: TraceOptions,
    trace_types: Collection[str] = TRACE_TYPES,
) -> None:
    """Publish the traces of `sites` as CSV, leaving other sites, dates and traces unchanged."""
    with temporary_workspace(spark):
        traces = build_traces(
            spark, source, sites, output, run_date, options, trace_types
        )
        partition_values = {"run_date": run_date.isoformat()}
        if len(traces) == 1:
            partition_values["trace_type"] = traces[0].trace_type
        partition_paths = [
            partition_path({"site": site} | partition_values) for site in sites
        ]
        with staged(spark, output.folder, partition_paths) as staging_folder:
            write_trace = partial(
                _write, sites, replace(output, folder=staging_folder), run_date
            )
            run_concurrently(*(partial(write_trace, trace) for trace in traces))


def build_traces(
    spark: SparkSession,
    source: str,
    sites: Sites,
    output: Output,
    run_date: date,
    options: TraceOptions,
    trace_types: Collection[str] = TRACE_TYPES,
) -> list[Trace]:
    """Validate the arguments, open all input logs and build the traces without publishing them."""
    require_choice(output.file_format, [CSV], "release format")
    jobs = {
        trace_type: _JOBS[require_choice(trace_type, TRACE_TYPES, "trace type")]
        for trace_type in trace_types
    }
    require_sites(sites)
    quarantine, run_name = output.quarantine(spark), "_".join(
        [str(run_date), *sorted(sites)]
    )
    quarantine = replace(quarantine, folder=join(quarantine.folder, run_name))
    logs = {
        trace_type: job.open_logs(spark, source, sites)
        for trace_type, job in jobs.items()
    }
    return run_concurrently(
        *(
            partial(
                jobs[trace_type].extract, logs[trace_type], sites, quarantine, options
            )
            for trace_type in jobs
        )
    )


def read_release(
    spark: SparkSession, base: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Read a release's instance and machine records, with `site`, `run_date` and `trace_type`."""
    site_partitions = defaultdict(list)
    for folder, site_partition, trace_type in _iter_committed_traces(
        spark, base, run_date
    ):
        site_partitions[folder, trace_type].append(site_partition)

    def read_trace(trace_type: str) -> DataFrame:
        partition_suffix = _partition_path(run_date, trace_type)
        trace_dfs = [
            _READERS[stored_type](
                spark, folder, f"{{{','.join(folder_names)}}}/{partition_suffix}"
            )
            for (folder, stored_type), folder_names in site_partitions.items()
            if stored_type == trace_type
        ]
        if not trace_dfs:
            raise FileNotFoundError(f"{base} holds no {trace_type} trace of {run_date}")
        return union_all(trace_dfs)

    return tuple(
        run_concurrently(
            *(partial(read_trace, trace_type) for trace_type in TRACE_TYPES)
        )
    )


def read_run_log(spark: SparkSession, base: str, run_date: date) -> list[dict]:
    """Read the run log of each trace published for `run_date`."""
    log_paths = (
        join(folder, site_partition, _partition_path(run_date, trace_type), RUN_LOG)
        for folder, site_partition, trace_type in _iter_committed_traces(
            spark, base, run_date
        )
    )
    return [json.loads(Location(spark, path).read()) for path in log_paths]


def describe_release(spark: SparkSession, base: str, run_date: date) -> DataFrame:
    """Summarise both traces published for `run_date` by site, trace type and event."""
    common_columns = ("site", "trace_type", "event", "run_date", "host")
    instances, machines = read_release(spark, base, run_date)
    events = instances.select(
        *common_columns, F.col("finish_time").alias("event_time")
    ).unionByName(machines.select(*common_columns, "event_time"))
    event = F.coalesce("event", F.lit("None")).alias("event")
    return events.groupBy(
        "site", "trace_type", event, F.col("run_date").cast("date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(first_non_empty("host")).alias("hosts"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def _partition_path(run_date: date, trace_type: str) -> str:
    return partition_path({"run_date": run_date.isoformat(), "trace_type": trace_type})


def _iter_committed_traces(
    spark: SparkSession, base: str, run_date: date
) -> Iterator[tuple[str, str, str]]:
    """Yield the base folder, site partition and trace type of each committed trace."""
    pending_moves = get_pending_moves(spark, base)
    folder_names = {
        *Location(spark, base).names(),
        *(path.partition("/")[0] for path in pending_moves),
    }
    for site_partition in sorted(
        name for name in folder_names if name.startswith("site=")
    ):
        for trace_type in TRACE_TYPES:
            trace_path = join(site_partition, _partition_path(run_date, trace_type))
            if Location(
                spark,
                join(
                    folder := resolve_base_folder(trace_path, base, pending_moves),
                    trace_path,
                ),
            ).exists():
                yield folder, site_partition, trace_type


def _write(sites: Sites, output: Output, run_date: date, trace: Trace) -> None:
    partition_values = {
        "run_date": run_date.isoformat(),
        "trace_type": trace.trace_type,
    }
    partition_columns = {name: F.lit(value) for name, value in partition_values.items()}
    records = trace.records(CSV)
    spark = records.rows.sparkSession
    output_records = replace(records, rows=records.rows.withColumns(partition_columns))
    write_records(
        output_records,
        output.folder,
        site_folders(spark, sites).withColumns(partition_columns),
        output.gzip,
    )

    row_counts = dict(records.rows.groupBy("site").count().collect())
    for site in sites:
        partition_spec = {"site": site} | partition_values
        counts = {"row_count": row_counts.get(site, 0)} | trace.extraction_counts(site)
        log_entry = (
            partition_spec | counts | {"published_at": datetime.now(UTC).isoformat()}
        )
        log_file = Location(
            spark, join(output.folder, partition_path(partition_spec), RUN_LOG)
        )
        log_file.create(json.dumps(log_entry).encode())
