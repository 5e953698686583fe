"""Jobs that publish a machine trace to `<output>/machine_events` in host, time and event order."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.formats import MACHINE, machine_layout
from tracekiln.functions.columns import all_not_null
from tracekiln.jobs.output import EXTRACTION_COUNTS, Output, site_folders
from tracekiln.options import VM, Sites, TraceOptions, sites_of_type
from tracekiln.plans import snapshots
from tracekiln.plans.fleet import (
    MACHINE_LOGS,
    audit_candidates,
    build_audit_machine_trace,
)
from tracekiln.plans.stitching import stitched_trace
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sinks.records import Records, format_machine_records
from tracekiln.sources.audit import COMPUTE_NODES, AuditFolder
from tracekiln.sources.backups import (
    Backups,
    filter_by_name_list,
    filter_by_name_pattern,
    unpack,
)
from tracekiln.storage.workspace import materialize_and_clean_up, run_concurrently


@dataclass(frozen=True)
class MachineTrace:
    """A computed machine trace. `rows` is keyed by instance type because their schemas differ."""

    trace_type: ClassVar[str] = MACHINE
    rows: Mapping[str, DataFrame]
    options: TraceOptions

    def records(self, file_format: str) -> Records:
        rows_by_layout = {
            machine_layout(instance_type, self.options): df
            for instance_type, df in self.rows.items()
        }
        return format_machine_records(rows_by_layout, file_format)

    def extraction_counts(self, site: str) -> dict[str, int | None]:
        return dict.fromkeys(EXTRACTION_COUNTS)


def publish_from_audit(
    spark: SparkSession,
    source: str,
    sites: Sites,
    output: Output,
    options: TraceOptions,
) -> MachineTrace:
    """Publish one trace per site from the audit logs in `source`."""
    partitions = site_folders(spark, sites)
    quarantine = output.quarantine(spark)
    trace = extract(open_logs(spark, source, sites), sites, quarantine, options)
    output.write(trace, partitions)
    return trace


def publish_from_backups(
    files: DataFrame,
    instance_type: str,
    output: Output,
    options: TraceOptions,
    include_backup_dir: bool = True,
) -> MachineTrace:
    """Publish each backup folder's trace, from `list_files_in_folders` or `read_files_from_table`.

    A large cloud has too many folders to write separate files for each, so the traces are
    concatenated and each record starts with its BACKUP_DIR. For a single folder, set
    `include_backup_dir` to False to get the standard columns. Dumps that are corrupt or lack the
    required tables are skipped and listed in the quarantine.
    """
    quarantine = output.quarantine(files.sparkSession)

    def build() -> DataFrame:
        build_trace = partial(
            snapshots.backup_trace, instance_type=instance_type, options=options
        )
        return _build_from_backups(
            files, instance_type, quarantine, options, build_trace
        )

    trace_df = materialize_and_clean_up(files.sparkSession, build)
    if not include_backup_dir:
        trace_df = trace_df.drop("backup_dir")
    trace = MachineTrace({instance_type: trace_df}, options)
    output.write(trace)
    return trace


def publish_stitched(
    site: str,
    files: DataFrame,
    folder_sites: DataFrame,
    audit_source: str,
    output: Output,
    options: TraceOptions,
) -> MachineTrace:
    """Publish a site's hypervisor trace, cutting over from dumps when its audit log starts.

    `folder_sites` maps each `backup_dir` in `files` to its `site`. Unmapped folders and unusable
    dumps are skipped and listed in the quarantine, along with unreadable payloads.
    """
    spark = files.sparkSession
    quarantine = output.quarantine(files.sparkSession)
    logs = open_logs(spark, audit_source, {site: VM})[VM]
    mapped_folders = folder_sites.where(all_not_null("site"))
    unmapped_folders = (
        files.select("backup_dir")
        .distinct()
        .join(mapped_folders, "backup_dir", "left_anti")
    )
    quarantine.set_aside(unmapped_folders, "folders_without_site")
    site_files = filter_by_name_list(
        files, mapped_folders.where(F.col("site") == site).select("backup_dir")
    )
    node_log = AuditFolder(spark, audit_source, [site]).raw(COMPUTE_NODES)
    cutover = node_log.agg(F.min("audit_changed_at"))

    def build(*valid_logs: DataFrame) -> DataFrame:
        build_candidates = partial(
            snapshots.dated_hypervisor_candidates, options=options
        )
        dump_candidates, log_candidates = run_concurrently(
            partial(
                _build_from_backups,
                site_files,
                VM,
                quarantine,
                options,
                build_candidates,
            ),
            partial(audit_candidates, valid_logs, VM, options),
        )
        return stitched_trace(dump_candidates, log_candidates, cutover, site, options)

    trace = MachineTrace(
        {VM: quarantine.screen(logs, "vm_machine_payloads", build)}, options
    )
    output.write(trace)
    return trace


def open_logs(
    spark: SparkSession, source: str, sites: Sites
) -> dict[str, list[DataFrame]]:
    """Return the decoded logs required by `extract`, by instance type. Raise if any is missing."""
    logs = {}
    for instance_type in sorted(set(sites.values())):
        audit_folder = AuditFolder(spark, source, sites_of_type(sites, instance_type))
        logs[instance_type] = [
            audit_folder.decoded(log) for log in MACHINE_LOGS[instance_type]
        ]
    return logs


def extract(
    logs: Mapping[str, list[DataFrame]],
    sites: Sites,
    quarantine: Quarantine,
    options: TraceOptions,
) -> MachineTrace:
    """Quarantine unreadable payloads and compute the trace of each site."""

    def build(instance_type: str, *valid_logs: DataFrame) -> DataFrame:
        return build_audit_machine_trace(valid_logs, instance_type, options)

    instance_types = sorted(set(sites.values()))
    tasks = (
        partial(
            quarantine.screen,
            logs[instance_type],
            f"{instance_type}_machine_payloads",
            partial(build, instance_type),
        )
        for instance_type in instance_types
    )
    return MachineTrace(
        dict(zip(instance_types, run_concurrently(*tasks), strict=True)), options
    )


def _build_from_backups(
    files: DataFrame,
    instance_type: str,
    quarantine: Quarantine,
    options: TraceOptions,
    build: Callable[[Backups], DataFrame],
) -> DataFrame:
    """Apply `build` to the unpacked dumps, concurrently listing skipped dumps in the quarantine."""
    required_tables = snapshots.get_required_tables(instance_type, options)
    backups = unpack(
        filter_by_name_pattern(files, options.backup_pattern), required_tables
    )
    skipped_df = snapshots.skipped_dumps(backups, instance_type, options)
    quarantine_skipped = partial(quarantine.set_aside, skipped_df, "skipped_dumps")
    return run_concurrently(partial(build, backups), quarantine_skipped)[0]
