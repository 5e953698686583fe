"""Data access layer that the named queries use to read a data folder."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.masking import mask_fields
from tracekiln.operators.joins import union_all
from tracekiln.operators.lifecycle import filter_valid_events
from tracekiln.options import VM, Sites, TraceOptions, require_sites, sites_of_type
from tracekiln.plans import hypervisors, instances, snapshots
from tracekiln.plans.fleet import (
    MACHINE_LOGS,
    audit_candidates,
    build_audit_machine_trace,
)
from tracekiln.profile import current_profile
from tracekiln.sources.audit import COMPUTE_NODES, SERVICES, AuditFolder, Log
from tracekiln.sources.backups import (
    Backups,
    read_files_from_table,
    filter_by_name_pattern,
    unpack,
)
from tracekiln.sources.cells import CellTables, read_cell_extract
from tracekiln.sources.tables import read_table


@dataclass(frozen=True)
class Cloud:
    """Reads the source data in `folder` and derives traces without publishing them."""

    spark: SparkSession
    folder: str
    sites: Sites = field(default_factory=lambda: current_profile().sites)
    options: TraceOptions = field(default_factory=lambda: current_profile().options)

    def sites_of(self, instance_type: str | None = None) -> Sites:
        """Return the sites, optionally filtered by instance type. Raise if there are none."""
        if instance_type is None:
            return require_sites(self.sites)
        if not (site_names := sites_of_type(self.sites, instance_type)):
            raise ValueError(f"name at least one site of the type {instance_type}")
        return {name: self.sites[name] for name in site_names}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def cell_tables(self) -> CellTables:
        return read_cell_extract(self.spark, self.folder, self.options.cells)

    def dump_files(self) -> DataFrame:
        """Return the files whose names match the backup pattern."""
        return filter_by_name_pattern(
            read_files_from_table(self.spark, self.folder), self.options.backup_pattern
        )

    def logs(
        self, logs: Iterable[Log], instance_type: str | None = None
    ) -> list[DataFrame]:
        """Read each log's parseable rows for `sites`, optionally filtered by instance type."""
        audit_folder = AuditFolder(
            self.spark, self.folder, self.sites_of(instance_type)
        )
        return [audit_folder.read(log) for log in logs]

    def instance_trace(self, instance_type: str | None = None) -> DataFrame:
        """Build the instance traces from the audit logs, including a `site` column."""
        log_dfs = self.logs(instances.TRACE_LOGS, instance_type)
        return instances.build_audit_trace(*log_dfs, self.sites, self.options)

    def machine_trace(self, instance_type: str) -> DataFrame:
        """Build the machine traces from the audit logs, including a `site` column."""
        log_dfs = self.logs(MACHINE_LOGS[instance_type], instance_type)
        return build_audit_machine_trace(log_dfs, instance_type, self.options)

    def machine_candidates(self, instance_type: str) -> DataFrame:
        """Return the candidate events used to build the machine traces."""
        log_dfs = self.logs(MACHINE_LOGS[instance_type], instance_type)
        return audit_candidates(log_dfs, instance_type, self.options)

    def machine_events(self) -> DataFrame:
        """Build the machine traces for all sites, keeping only the `vcpu_capability` property."""
        candidates_df = union_all(
            self.machine_candidates(instance_type).withColumn(
                "properties", F.to_json("properties")
            )
            for instance_type in sorted(set(self.sites_of().values()))
        )
        vcpus = F.get_json_object("properties", "$.vcpu_capability").try_cast("long")
        events_df = filter_valid_events(candidates_df, ["host", "site"]).withColumn(
            "vcpu_capability", vcpus
        )
        return mask_fields(events_df.drop("properties"), ["host"], self.options.masker)

    def node_states(self) -> DataFrame:
        """Return the states of the hypervisors' compute nodes."""
        return hypervisors.node_states(*self.logs([COMPUTE_NODES], VM), self.options)

    def hypervisor_states(self) -> tuple[DataFrame, DataFrame]:
        """Return the compute node states and service states."""
        return self.node_states(), hypervisors.service_states(
            *self.logs([SERVICES], VM)
        )

    def backups(self, instance_type: str) -> Backups:
        """Unpack only the dump tables required for the instance type's machine trace."""
        return unpack(
            self.dump_files(),
            snapshots.get_required_tables(instance_type, self.options),
        )
