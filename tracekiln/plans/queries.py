"""Named queries for intermediate trace stages and trace variants."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tracekiln.cloud import Cloud
from tracekiln.formats import MachineLayout, machine_layout
from tracekiln.operators.lifecycle import get_rejected_events
from tracekiln.options import BAREMETAL, VM, TraceOptions
from tracekiln.plans import baremetal, hypervisors, instances, inventory, snapshots
from tracekiln.plans.machines import EVENT_KEY
from tracekiln.profile import current_profile
from tracekiln.sources import audit
from tracekiln.sources.tables import read_table
from tracekiln.storage.workspace import materialize


def instance_trace_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an instance trace with late-arriving finish times and point-in-time instance state."""
    cloud = Cloud(spark, data_dir)
    logs = cloud.logs(instances.POINT_IN_TIME_LOGS, VM)
    return instances.build_point_in_time_trace(*logs, cloud.sites, cloud.options).drop(
        "site"
    )


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events an extraction reads, matches, emits and skips for each site."""
    cloud = Cloud(spark, data_dir)
    joined_events = instances.join_events_to_instances(
        *cloud.logs(instances.TRACE_LOGS), cloud.sites, cloud.options
    )
    return instances.count_events(
        instances.select_trace_columns(joined_events, cloud.options, "site")
    )


def cell_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instances per cell and in total, as a sanity check before extraction."""
    return inventory.count_by_cell(read_table(spark, data_dir, "cell_instances"))


def instance_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each field per instance."""
    return inventory.get_first_non_null_values(
        audit.AuditFolder(spark, data_dir).read(audit.INSTANCES)
    )


def node_service_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each hypervisor change to the state of its compute service."""
    nodes, services = Cloud(spark, data_dir).hypervisor_states()
    return hypervisors.with_service_state(nodes.distinct(), services).drop("site")


def vm_machine_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate events for the hypervisor trace."""
    candidates = Cloud(spark, data_dir).machine_candidates(VM)
    return candidates.select(*EVENT_KEY, "properties.*")


def machine_lifecycle_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate events rejected from the hypervisor trace, with the rejection reason."""
    candidates = Cloud(spark, data_dir).machine_candidates(VM)
    return get_rejected_events(candidates, hypervisors.HOST_KEY).drop("site")


def machine_trace_vm_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hypervisor trace with every service state change and initial capacities."""
    return (
        Cloud(spark, data_dir, options=_all_changes_options())
        .machine_trace(VM)
        .drop("site")
    )


def baremetal_node_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of capabilities per bare-metal node."""
    logs = Cloud(spark, data_dir).logs(baremetal.LOGS, BAREMETAL)
    return baremetal.get_node_properties(*logs, _node_layout())


def baremetal_machine_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate events for the bare-metal machine trace."""
    candidates = Cloud(spark, data_dir).machine_candidates(BAREMETAL)
    return candidates.select("site", *EVENT_KEY, "properties.*")


def machine_trace_baremetal_full_switches(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build a bare-metal machine trace with all properties on ENABLE and DISABLE events."""
    return Cloud(spark, data_dir, options=_all_changes_options()).machine_trace(
        BAREMETAL
    )


def baremetal_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value history of each bare-metal property, with validity intervals."""
    logs = audit.AuditFolder(spark, data_dir)
    return baremetal.build_property_history(
        logs.read(audit.CAPABILITIES), logs.read(audit.PROPERTY_NAMES)
    )


def dump_hypervisor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of hypervisors and their service state for each SQL dump."""
    return snapshots.build_hypervisor_snapshots(
        Cloud(spark, data_dir).backups(VM), _options()
    )


def dump_baremetal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of bare-metal nodes and their properties for each SQL dump."""
    return snapshots.build_baremetal_snapshots(
        Cloud(spark, data_dir).backups(BAREMETAL), _node_layout()
    )


def dump_vanished_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hypervisors that are present in one SQL dump but missing from the next."""
    backups = Cloud(spark, data_dir).backups(VM)
    hosts = snapshots.build_hypervisor_snapshots(backups, _options())
    hosts = materialize(hosts.select("backup_dir", "snapshot_seq", "host"))
    return snapshots.vanished_hosts(backups, hosts, _options())


def dump_hypervisor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate hypervisor events from SQL dumps, including inferred deletions."""
    candidates = snapshots.build_hypervisor_candidates(
        Cloud(spark, data_dir).backups(VM), _options()
    )
    return candidates.select("backup_dir", *EVENT_KEY, "properties.*")


def dump_baremetal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate bare-metal node events from SQL dumps."""
    backups = Cloud(spark, data_dir).backups(BAREMETAL)
    candidates = snapshots.build_baremetal_candidates(backups, _node_layout())
    return candidates.select("backup_dir", *EVENT_KEY, "properties.*")


def _options() -> TraceOptions:
    return current_profile().options


def _all_changes_options() -> TraceOptions:
    return replace(_options(), all_changes=True)


def _node_layout() -> MachineLayout:
    return machine_layout(BAREMETAL, _options())
