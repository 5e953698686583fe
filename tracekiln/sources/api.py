"""Read saved compute API responses: server listings and actions with their nested events.

Response files contain one JSON object per line. Each is either a raw API response (a
`{"servers": [...]}` page or an `{"instanceAction": {...}}`) or a single flattened server or action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.payload import is_valid_payload, parse_payload, get_payload
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sources.tables import SCHEMAS, read_table
from tracekiln.storage.files import Location, join
from tracekiln.storage.workspace import materialize

SERVERS = "api_servers"
ACTION_DETAILS = "api_action_details"

# Maps server column names to API field names.
_API_NAMES = {
    "project_id": "tenant_id",
    "hypervisor_hostname": "OS-EXT-SRV-ATTR:hypervisor_hostname",
}
_SERVER_SCHEMA = ", ".join(
    [
        SCHEMAS[SERVERS],
        "status string",
        *(f"`{name}` string" for name in _API_NAMES.values()),
    ]
)


def read_api_responses(
    spark: SparkSession,
    folder: str,
    include_deleted: bool = True,
    quarantine: Quarantine | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read `api_servers` and `api_action_details`, each from `<name>.jsonl` or `<name>.parquet`.

    If no `quarantine` is given, an invalid line raises an error.
    """
    tables = []
    for name, read_jsonl in (
        (SERVERS, read_servers),
        (ACTION_DETAILS, read_action_details),
    ):
        jsonl_path = join(folder, f"{name}.jsonl")
        if Location(spark, jsonl_path).exists():
            quarantine = quarantine or Quarantine.in_scratch(spark, strict=True)
            tables.append(read_jsonl(spark, jsonl_path, quarantine))
        else:
            tables.append(read_table(spark, folder, name))
    servers_df, details_df = tables
    return (
        servers_df
        if include_deleted
        else servers_df.where(~servers_df.deleted.eqNullSafe(True))
    ), details_df


def read_servers(spark: SparkSession, path: str, quarantine: Quarantine) -> DataFrame:
    """Read the responses under `path`, returning one row per listed server."""
    fields = [_SERVER_SCHEMA, f"servers array<struct<{_SERVER_SCHEMA}>>"]
    servers_df = _read_entries(
        spark, path, fields, "servers", ["id"], quarantine, SERVERS
    )
    coalesced_cols = {
        column: F.coalesce(column, name) for column, name in _API_NAMES.items()
    }
    coalesced_cols["deleted"] = F.coalesce("deleted", F.col("status") == "DELETED")
    return servers_df.withColumns(coalesced_cols).drop("status", *_API_NAMES.values())


def read_action_details(
    spark: SparkSession, path: str, quarantine: Quarantine
) -> DataFrame:
    """Read the responses under `path`, returning one row per action."""
    fields = [
        SCHEMAS[ACTION_DETAILS],
        f"instanceAction struct<{SCHEMAS[ACTION_DETAILS]}>",
    ]
    keys = ["instance_uuid", "request_id"]
    return _read_entries(
        spark, path, fields, "instanceAction", keys, quarantine, ACTION_DETAILS
    )


def _read_entries(
    spark: SparkSession,
    path: str,
    fields: list[str],
    wrapper_field: str,
    required_keys: list[str],
    quarantine: Quarantine,
    table_name: str,
) -> DataFrame:
    """Read the entries under each line's `wrapper_field`, falling back to the top-level object.

    A line is quarantined if it is not a complete JSON object, or if any of its entries is missing
    one of the `required_keys`.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"saved responses are missing: {path} does not exist")
    lines_df = spark.read.text(str(path), recursiveFileLookup=True).where(
        F.trim("value") != ""
    )
    # Wrap the parse in a generator (explode) so downstream steps do not re-parse each line.
    parsed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        "value",
        F.explode(F.array(parse_payload(F.col("value"), fields))).alias("parsed"),
    ).withColumn("response", get_payload(F.col("parsed")))

    schema = parsed_df.schema["response"].dataType
    flat_entry = F.struct(
        *(F.col("response")[field].alias(field) for field in schema.names[:-2])
    )
    nested_entries = F.col("response")[wrapper_field]
    if schema[wrapper_field].dataType.typeName() != "array":
        nested_entries = F.when(all_not_null(nested_entries), F.array(nested_entries))
    entries = F.coalesce(nested_entries, F.array(flat_entry))

    def is_missing_key(entry: Column) -> Column:
        return ~all_not_null(*(entry[key] for key in required_keys))

    reason = F.when(~is_valid_payload(F.col("parsed")), "unreadable").when(
        F.exists(entries, is_missing_key), "unknown_shape"
    )
    rejected = F.when(
        all_not_null(reason), F.struct("file", reason.alias("reason"), "value")
    )
    decoded_df = materialize(
        parsed_df.select(entries.alias("entries"), rejected.alias("rejected"))
    )
    rejected_df = decoded_df.where(all_not_null("rejected")).select("rejected.*")
    quarantine.set_aside(
        rejected_df.withColumnRenamed("value", "raw_text"), f"{table_name}_lines"
    )
    return decoded_df.where(~all_not_null("rejected")).select(F.inline("entries"))
