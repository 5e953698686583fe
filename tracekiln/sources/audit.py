"""Read audit logs: one row per database row change, with the row image as JSON.

Two layouts are supported. In the combined layout, `<folder>/audit_<name>.parquet` holds a log for
all sites, with a `site` column and an `audit_id` sequence number. In the per-site layout exported
by the databases, `<folder>/<site>/openstack_audit.audit_<table>.parquet` has neither column: the
site comes from the directory name and the sequence number from the row order in the files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import built_once
from tracekiln.functions.payload import (
    FLAG,
    LONG,
    TEXT,
    TIME,
    FieldType,
    string_fields,
    is_valid_payload,
    parse_payload,
    get_payload,
    typed_field,
)
from tracekiln.operators.joins import union_all
from tracekiln.sources.exports import read_site_export
from tracekiln.sources.tables import read_table, table_path
from tracekiln.storage.files import Location, join

ENVELOPE = ("audit_id", "site", "audit_event_type", "audit_changed_at")


@dataclass(frozen=True)
class Log:
    """Definition of an audit log, or of the subset that a job needs.

    Attributes:
        table: the table name in the combined layout.
        database_table: the audited table.
        fields: the payload fields to decode. Other keys are ignored; missing fields are null.
        source_table: the `source_table` value to filter on, if `table` holds several logs.
        changes: the change types to read; None for all.
    """

    table: str
    database_table: str
    fields: Mapping[str, FieldType]
    source_table: str | None = None
    changes: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.source_table}" if self.source_table else self.table

    @property
    def export_name(self) -> str:
        """The log's file name in the per-site layout."""
        return f"openstack_audit.audit_{self.database_table}.parquet"

    def only(self, *fields: str) -> Log:
        """Return a copy limited to `fields`, to avoid decoding large unused text fields."""
        return replace(self, fields={name: self.fields[name] for name in fields})

    def of_changes(self, *change_types: str) -> Log:
        """Return a copy limited to `change_types`; the filter is pushed down to Parquet."""
        return replace(self, changes=change_types)


INSTANCES = Log(
    "audit_instances",
    "nova_instances",
    {
        "uuid": TEXT,
        "hostname": TEXT,
        "user_id": TEXT,
        "project_id": TEXT,
        "host": TEXT,
        "node": TEXT,
        "vm_state": TEXT,
        "vcpus": LONG,
        "memory_mb": LONG,
        "root_gb": LONG,
        "created_at": TIME,
        "deleted_at": TIME,
    },
)
ACTIONS = Log(
    "audit_actions",
    "nova_instance_actions",
    {
        "id": LONG,
        "instance_uuid": TEXT,
        "action": TEXT,
        "user_id": TEXT,
        "created_at": TIME,
    },
)
EVENTS = Log(
    "audit_action_events",
    "nova_instance_actions_events",
    {
        "id": LONG,
        "action_id": LONG,
        "event": TEXT,
        "start_time": TIME,
        "finish_time": TIME,
        "result": TEXT,
        "host": TEXT,
        "traceback": TEXT,
    },
)
COMPUTE_NODES = Log(
    "audit_compute_nodes",
    "nova_compute_nodes",
    {
        "hypervisor_hostname": TEXT,
        "host": TEXT,
        "vcpus": LONG,
        "memory_mb": LONG,
        "local_gb": LONG,
        "created_at": TIME,
        "deleted_at": TIME,
    },
)
SERVICES = Log(
    "audit_services", "nova_services", {"host": TEXT, "binary": TEXT, "disabled": FLAG}
)
BAREMETAL_NODES = Log(
    "audit_baremetal",
    "ironic_nodes",
    {"uuid": TEXT, "maintenance": FLAG},
    source_table="nodes",
)
ENROLMENTS = Log(
    "audit_baremetal",
    "blazar_computehosts",
    {"id": TEXT, "hypervisor_hostname": TEXT, "created_at": TIME},
    source_table="computehosts",
)
CAPABILITIES = Log(
    "audit_baremetal",
    "blazar_computehost_extra_capabilities",
    {"computehost_id": TEXT, "property_id": TEXT, "capability_value": TEXT},
    source_table="capabilities",
)
PROPERTY_NAMES = Log(
    "audit_baremetal",
    "blazar_resource_properties",
    {"id": TEXT, "property_name": TEXT},
    source_table="properties",
)
ALL_LOGS = {
    log.name: log
    for log in (
        *(INSTANCES, ACTIONS, EVENTS, COMPUTE_NODES, SERVICES),
        *(BAREMETAL_NODES, ENROLMENTS, CAPABILITIES, PROPERTY_NAMES),
    )
}


@dataclass(frozen=True)
class AuditFolder:
    """Reader for the audit logs under `folder`, limited to `sites` (None for all sites)."""

    spark: SparkSession
    folder: str
    sites: Collection[str] | None = None

    def read(self, log: Log) -> DataFrame:
        """Return the log's readable rows, with the envelope columns and typed payload fields."""
        return readable_rows(self.decoded(log))

    def decoded(self, log: Log) -> DataFrame:
        """Return all of the log's rows after `decode`, including malformed ones."""
        return decode(self.raw(log), log)

    def raw(self, log: Log) -> DataFrame:
        """Return the log's rows with unparsed payloads."""
        if Location(self.spark, table_path(self.folder, log.table)).exists():
            return select_rows(
                read_table(self.spark, self.folder, log.table), log, self.sites
            )
        return select_rows(self._per_site(log), replace(log, source_table=None))

    def _per_site(self, log: Log) -> DataFrame:
        file_name = log.export_name
        sites = (
            Location(self.spark, self.folder).names()
            if self.sites is None
            else self.sites
        )
        paths = {site: join(self.folder, site, file_name) for site in sites}
        found = {
            site: path
            for site, path in paths.items()
            if Location(self.spark, path).exists()
        }
        if not found or (self.sites is not None and found != paths):
            site = "<site>" if self.sites is None else min(paths.keys() - found.keys())
            raise FileNotFoundError(
                f"audit log {log.name} is missing: {self.folder} holds neither "
                f"{log.table}.parquet nor {site}/{file_name}"
            )
        return union_all(
            read_site_export(self.spark, site, path) for site, path in found.items()
        )


def select_rows(
    raw_df: DataFrame, log: Log, sites: Collection[str] | None = None
) -> DataFrame:
    """Filter a raw table to the rows that belong to `log` and `sites`."""
    if sites is not None:
        raw_df = raw_df.where(F.col("site").isin(*sites))
    if log.source_table:
        raw_df = raw_df.where(F.col("source_table") == log.source_table)
    if log.changes:
        raw_df = raw_df.where(F.col("audit_event_type").isin(*log.changes))
    return raw_df


def decode(raw_df: DataFrame, log: Log) -> DataFrame:
    """Parse payloads into the log's typed fields, adding `log_name`, `readable` and `raw_text`.

    A payload is readable if it is one complete JSON object. Otherwise all its fields are null and
    `raw_text` holds the original payload.
    """
    # Emit the fields from a generator (inline) to block predicate pushdown. With a projection,
    # each pushed-down filter would re-parse the payload. Cast the fields before the generator,
    # because Spark interprets those expressions inside a generator but uses codegen outside it.
    parsed_df = raw_df.withColumn(
        "_parsed", parse_payload(F.col("data"), string_fields(log.fields))
    )
    typed_df = parsed_df.select(
        *ENVELOPE, _parse_payload(tuple(log.fields.items())).alias("_row")
    )
    return typed_df.select(
        F.lit(log.name).alias("log_name"), *ENVELOPE, F.inline(F.array("_row"))
    )


def readable_rows(decoded: DataFrame) -> DataFrame:
    """Return the rows whose payload was parsed successfully."""
    return decoded.where("readable").drop("log_name", "readable", "raw_text")


def unreadable_rows(decoded: DataFrame) -> DataFrame:
    """Return the malformed rows, with their log name, envelope and raw text."""
    return decoded.where(~F.col("readable")).select("log_name", *ENVELOPE, "raw_text")


def filter_inserts(df: DataFrame) -> DataFrame:
    """Return the INSERT events, which hold each database row's initial image."""
    return df.where(F.col("audit_event_type") == "INSERT")


def exclude_deletes(df: DataFrame) -> DataFrame:
    """Return the INSERT and UPDATE events, which cover every version of each database row."""
    return df.where(F.col("audit_event_type").isin("INSERT", "UPDATE"))


def is_delete() -> Column:
    """Return a predicate that matches DELETE events."""
    return F.col("audit_event_type") == "DELETE"


@built_once
def _parse_payload(fields: tuple[tuple[str, FieldType], ...]) -> Column:
    data, parsed = F.col("data"), F.col("_parsed")
    typed_cols = (
        typed_field(get_payload(parsed), data, name, dtype).alias(name)
        for name, dtype in fields
    )
    null_cols = (F.lit(None).alias(name) for name, _ in fields)
    valid_row = F.struct(
        F.lit(True).alias("readable"), *typed_cols, F.lit(None).alias("raw_text")
    )
    malformed_row = F.struct(
        F.lit(False).alias("readable"), *null_cols, data.alias("raw_text")
    )
    return F.when(is_valid_payload(parsed), valid_row).otherwise(malformed_row)
