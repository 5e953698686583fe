"""Named queries that run data quality checks on input data and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.cloud import Cloud
from tracekiln.functions.masking import Masker
from tracekiln.functions.times import timestamp_literal
from tracekiln.operators.joins import union_all
from tracekiln.options import VM
from tracekiln.plans import hypervisors, inventory, snapshots
from tracekiln.plans.fleet import build_audit_machine_trace
from tracekiln.plans.machines import build_lifecycles
from tracekiln.profile import current_profile
from tracekiln.quality import backups, drift, live, logs, releases
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sources.audit import AuditFolder
from tracekiln.sources.cells import read_cell_extract
from tracekiln.sources.tables import read_table
from tracekiln.storage.workspace import materialize_all

# The cell that the audit logs cover.
AUDITED_CELL = "nova"


def audit_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, malformed, resent and late-arriving rows per audit log and site."""
    return logs.validate(
        logs.read_validated_logs(spark, data_dir), Quarantine.in_scratch(spark)
    )


def audit_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in audit payloads to detect schema drift."""
    return drift.profile_payloads(logs.read_validated_logs(spark, data_dir))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions and events dropped from the trace because their parent has no logged INSERT."""
    return logs.find_orphans(*map(AuditFolder(spark, data_dir).read, logs.ORPHAN_LOGS))


def audit_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instances that differ between the fully replayed audit log and the live table."""
    (log,) = Cloud(spark, data_dir).logs([inventory.STATE_LOG], VM)
    replayed = inventory.exclude_purged(
        inventory.latest_changes(inventory.to_state_changes(log))
    )
    live_table = read_table(spark, data_dir, "cell_instances").where(
        F.col("cell") == AUDITED_CELL
    )
    return live.reconcile(replayed, live_table)


def dump_audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hypervisors in each SQL dump that match the audit log as of the dump time."""
    cloud = Cloud(spark, data_dir)
    hypervisor_snapshots = snapshots.build_hypervisor_snapshots(
        cloud.backups(VM), cloud.options
    )
    return backups.reconcile_with_audit_log(hypervisor_snapshots, cloud.node_states())


def instance_event_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events in the live tables with missing or inconsistent timestamps."""
    return live.find_event_anomalies(read_cell_extract(spark, data_dir))


def machine_trace_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hypervisor trace rows added, removed or changed since the previous release."""
    cloud = Cloud(spark, data_dir)
    previous_release = current_profile().date("previous_release")
    current_logs = materialize_all(cloud.logs(hypervisors.LOGS, VM))
    is_before_release = F.col("audit_changed_at") < timestamp_literal(previous_release)
    return releases.diff_releases(
        build_audit_machine_trace(
            [log.where(is_before_release) for log in current_logs], VM, cloud.options
        ),
        build_audit_machine_trace(current_logs, VM, cloud.options),
    )


def trace_host_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the instance and machine traces can be joined on masked host names."""
    cloud = Cloud(spark, data_dir)
    return releases.compute_host_coverage(
        cloud.instance_trace(), cloud.machine_events()
    )


def release_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the launches whose date and size would uniquely identify each masked user."""
    return releases.compute_reidentification_risk(
        Cloud(spark, data_dir).instance_trace(VM)
    )


def legacy_mask_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a private crosswalk of identifiers across releases using the three masking methods."""
    maskers = {
        "sha1_mask": Masker("sha1-raw"),
        "sha2_mask": current_profile().options.masker,
    }
    return releases.build_mask_crosswalk(
        read_table(spark, data_dir, "cell_instances"), maskers
    )


def rack_number_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a private crosswalk of rack names to rack numbers, which change between releases."""
    cloud = Cloud(spark, data_dir)
    return union_all(
        releases.build_rack_crosswalk(
            build_lifecycles(cloud.machine_candidates(instance_type), "site", "rack")
        )
        for instance_type in sorted(set(cloud.sites_of().values()))
    )
