"""Schemas and readers for the input tables, each stored in the data folder as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.storage.files import Location, join

_AUDIT_SCHEMA = (
    "audit_id long, site string, audit_event_type string, audit_changed_at timestamp_ntz, "
    "data string"
)
_DUMPS_SCHEMA = (
    "backup_dir string, file_name string, modified_at timestamp_ntz, content binary"
)

SCHEMAS = {
    "audit_instances": _AUDIT_SCHEMA,
    "audit_actions": _AUDIT_SCHEMA,
    "audit_action_events": _AUDIT_SCHEMA,
    "audit_compute_nodes": _AUDIT_SCHEMA,
    "audit_services": _AUDIT_SCHEMA,
    "audit_baremetal": f"{_AUDIT_SCHEMA}, source_table string",
    "cell_instances": (
        "cell string, id long, uuid string, hostname string, user_id string, project_id string, "
        "host string, node string, vcpus long, memory_mb long, root_gb long, image_ref string, "
        "vm_state string, created_at timestamp_ntz, launched_at timestamp_ntz, "
        "deleted_at timestamp_ntz"
    ),
    "cell_actions": (
        "cell string, id long, instance_uuid string, action string, request_id string, "
        "user_id string, project_id string, created_at timestamp_ntz"
    ),
    "cell_action_events": (
        "cell string, id long, action_id long, event string, start_time timestamp_ntz, "
        "finish_time timestamp_ntz, result string, host string, traceback string"
    ),
    "api_servers": (
        "id string, name string, user_id string, project_id string, hypervisor_hostname string, "
        "deleted boolean, flavor struct<vcpus: long, ram: long, disk: long>"
    ),
    "api_action_details": (
        "instance_uuid string, request_id string, action string, events "
        "array<struct<event: string, result: string, start_time: string, finish_time: string>>"
    ),
    "dump_files": _DUMPS_SCHEMA,
    "dump_archive": _DUMPS_SCHEMA,
    "backup_folders": "backup_dir string, site string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table using its declared schema."""
    path = table_path(folder, name)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"input table {name} is missing: {path} does not exist")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def literal_table(
    spark: SparkSession, names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python worker a list would require."""
    structs = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
