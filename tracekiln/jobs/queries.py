"""Named queries that run a job end to end, write to scratch space and return the result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tracekiln.cloud import Cloud
from tracekiln.formats import CSV, JSONL
from tracekiln.functions.masking import Masker
from tracekiln.jobs import handout, instance_trace, machine_trace, release
from tracekiln.jobs.output import Output
from tracekiln.operators.joins import union_all
from tracekiln.options import BAREMETAL, VM, TraceOptions
from tracekiln.plans import hypervisors, instances
from tracekiln.profile import current_profile
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sinks.tables import write_table
from tracekiln.sources import audit
from tracekiln.sources.api import read_api_responses
from tracekiln.sources.backups import read_files_from_table, read_files_with_archive
from tracekiln.storage.workspace import create_scratch_dir


def instance_trace_vm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anonymised trace of finished VM events from the audit logs."""
    return _publish_instance_trace(Cloud(spark, data_dir), VM).rows.drop("site")


def instance_trace_baremetal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance trace of each bare-metal site, using the node as the physical host."""
    return _publish_instance_trace(Cloud(spark, data_dir), BAREMETAL).rows


def instance_trace_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the VM trace for actions requested within the profile's period."""
    return _publish_instance_trace(
        Cloud(spark, data_dir, options=_period_options()), VM
    ).rows.drop("site")


def instance_trace_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance traces of all sites as published CSV records."""
    return (
        _publish_instance_trace(Cloud(spark, data_dir), None, CSV)
        .records(CSV)
        .lines("site")
    )


def instance_trace_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance traces of all sites as published JSON lines."""
    return (
        _publish_instance_trace(Cloud(spark, data_dir), None, JSONL)
        .records(JSONL)
        .lines("site")
    )


def instance_trace_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single instance trace from the live tables of all cells."""
    return _publish_cell_trace(Cloud(spark, data_dir))


def instance_trace_cells_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live-table trace for the profile's period, with legacy unsalted masking."""
    options = replace(_period_options(), masker=Masker("sha1-raw"))
    return _publish_cell_trace(Cloud(spark, data_dir, options=options))


def instance_trace_random_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live-table trace with a new secret salt, preventing linkage to other releases."""
    options = replace(current_profile().options, masker=Masker())
    return _publish_cell_trace(Cloud(spark, data_dir, options=options))


def instance_trace_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance trace from saved API responses."""
    output = Output.in_scratch(spark)
    options = current_profile().options
    return instance_trace.publish_from_api(spark, data_dir, output, options).rows


def instance_trace_merged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate the audit, live-table and API traces, keeping each event's sources."""
    cloud = Cloud(spark, data_dir)
    merged_df = instances.merge_sources(
        audit=cloud.instance_trace(VM).drop("site"),
        cell=instances.cell_trace(cloud.cell_tables(), cloud.options),
        api=instances.build_api_trace(
            *read_api_responses(spark, data_dir), cloud.options
        ),
    )
    return write_table(
        merged_df, create_scratch_dir(spark, "tables"), "merged_instance_trace"
    )


def machine_trace_vm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anonymised lifecycle events of every hypervisor from the audit logs."""
    return _publish_machine_trace(Cloud(spark, data_dir), VM).rows[VM].drop("site")


def machine_trace_baremetal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anonymised lifecycle events of every bare-metal node from the audit logs."""
    return _publish_machine_trace(Cloud(spark, data_dir), BAREMETAL).rows[BAREMETAL]


def machine_trace_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine traces of all sites as published CSV records."""
    return (
        _publish_machine_trace(Cloud(spark, data_dir), None, CSV)
        .records(CSV)
        .lines("site")
    )


def machine_trace_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machine traces of all sites as published JSON lines."""
    return (
        _publish_machine_trace(Cloud(spark, data_dir), None, JSONL)
        .records(JSONL)
        .lines("site")
    )


def machine_trace_vm_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backup folder's hypervisor trace, treating hosts that disappear as deleted."""
    return _publish_backup_trace(spark, data_dir, VM)


def machine_trace_baremetal_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backup folder's bare-metal machine trace, handling both capability schemas."""
    return _publish_backup_trace(spark, data_dir, BAREMETAL)


def machine_trace_stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full hypervisor history, cutting over from SQL dumps when the audit log starts."""
    cloud = Cloud(spark, data_dir)
    files = read_files_with_archive(spark, data_dir)
    sources = (files, cloud.table("backup_folders"), data_dir)
    traces = (
        machine_trace.publish_stitched(
            site, *sources, Output.in_scratch(spark), cloud.options
        )
        for site in cloud.sites_of(VM)
    )
    return union_all(trace.rows[VM] for trace in traces).drop("site")


def release_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and verify both traces of all sites as named CSV files, and return the manifest."""
    cloud = Cloud(spark, data_dir)
    output = Output.in_scratch(spark)
    run_date = current_profile().date("release").date()
    entries = handout.publish_handout(
        spark, data_dir, cloud.sites, output, run_date, cloud.options
    )
    handout.verify_handout(spark, output.folder, run_date)
    return entries


def publish_site_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both traces of all sites and return summary statistics for the published files."""
    cloud = Cloud(spark, data_dir)
    output = Output.in_scratch(spark)
    run_date = current_profile().date("release").date()
    release.publish_release(
        spark, data_dir, cloud.sites, output, run_date, cloud.options
    )
    return release.describe_release(spark, output.folder, run_date)


def host_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a table of the intervals during which each hypervisor's capacity was unchanged."""
    history = hypervisors.build_capacity_history(
        Cloud(spark, data_dir).node_states()
    ).drop("site")
    return write_table(
        history, create_scratch_dir(spark, "tables"), "host_capacity_history"
    )


def _period_options() -> TraceOptions:
    profile = current_profile()
    start = profile.date("period_start")
    end = profile.date("period_end")
    return replace(profile.options, start=start, end=end)


def _publish_instance_trace(
    cloud: Cloud, instance_type: str | None, file_format: str = CSV
) -> instance_trace.InstanceTrace:
    spark = cloud.spark
    sites = cloud.sites_of(instance_type)
    output = Output.in_scratch(spark, file_format)
    return instance_trace.publish_from_audit(
        spark, cloud.folder, sites, output, cloud.options
    )


def _publish_cell_trace(cloud: Cloud) -> DataFrame:
    output = Output.in_scratch(cloud.spark)
    return instance_trace.publish_from_cells(
        cloud.cell_tables(), output, cloud.options
    ).rows


def _publish_machine_trace(
    cloud: Cloud, instance_type: str | None, file_format: str = CSV
) -> machine_trace.MachineTrace:
    spark = cloud.spark
    sites = cloud.sites_of(instance_type)
    output = Output.in_scratch(spark, file_format)
    return machine_trace.publish_from_audit(
        spark, cloud.folder, sites, output, cloud.options
    )


def _publish_backup_trace(
    spark: SparkSession, data_dir: str, instance_type: str
) -> DataFrame:
    files = read_files_from_table(spark, data_dir)
    output = Output.in_scratch(spark)
    options = current_profile().options
    trace = machine_trace.publish_from_backups(files, instance_type, output, options)
    return trace.rows[instance_type]
