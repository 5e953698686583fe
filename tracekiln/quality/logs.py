"""Audit log checks for malformed, duplicate, late-arriving and orphaned records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.payload import is_valid_payload, parse_payload
from tracekiln.functions.times import SECONDS_PER_HOUR, add_seconds
from tracekiln.operators.joins import salted_join, union_all
from tracekiln.operators.ordered import OrderedGroups, max_before
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sources import audit
from tracekiln.sources.tables import SCHEMAS, read_table, table_path
from tracekiln.storage.workspace import materialize

AUDIT_TABLES = tuple(name for name in SCHEMAS if name.startswith("audit_"))
ORPHAN_LOGS = (
    audit.INSTANCES.only("uuid"),
    audit.ACTIONS.only("id", "instance_uuid"),
    audit.EVENTS.only("action_id"),
)

_LOG_KEY = ["log_name", "site"]


def read_validated_logs(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = AUDIT_TABLES
) -> DataFrame:
    """Read and union the raw logs, adding `log_name`. Raises if a log or column is missing."""
    logs = []
    for name in tables:
        log = read_table(spark, data_dir, name)
        stored_cols = spark.read.parquet(table_path(data_dir, name)).columns
        if missing := [column for column in log.columns if column not in stored_cols]:
            raise ValueError(f"audit log {name} lacks the columns {', '.join(missing)}")
        source_table = (
            F.col("source_table") if "source_table" in log.columns else F.lit(None)
        )
        columns = {"log_name": F.lit(name), "source_table": source_table.cast("string")}
        logs.append(log.withColumns(columns))
    return union_all(logs)


def validate(
    raw_logs: DataFrame, quarantine: Quarantine, late_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count duplicate, malformed, resent and late-arriving rows per log and site.

    A row is late if its change time is more than `late_seconds` behind that of an earlier arrival.
    Malformed rows are quarantined.
    """
    ordered_entries = OrderedGroups.of(
        _deduplicate_entries(raw_logs), _LOG_KEY, "audit_id"
    )
    quarantine.set_aside(
        audit.unreadable_rows(ordered_entries.rows()), "unreadable_payloads"
    )

    is_late = add_seconds("audit_changed_at", late_seconds) < F.col("newest_before")
    changes = (
        ordered_entries.running(newest_before=max_before("audit_changed_at"))
        .rows()
        .groupBy(*_LOG_KEY, "audit_changed_at", "digest", "readable")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("entries"),
            F.count_if(is_late).alias("late"),
        )
    )
    is_valid = F.col("readable")
    entry_count = F.col("entries")
    return changes.groupBy(*_LOG_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - entry_count).alias("repeated"),
        F.sum(F.when(is_valid, 0).otherwise(entry_count)).alias("unreadable"),
        F.sum(F.when(is_valid, entry_count - 1).otherwise(0)).alias("resent"),
        F.sum("late").alias("late"),
        F.min("audit_changed_at").alias("first_change"),
        F.max("audit_changed_at").alias("last_change"),
    )


def find_orphans(
    instances: DataFrame, actions: DataFrame, events: DataFrame
) -> DataFrame:
    """Find inserted actions and events that the trace drops because their parent has no INSERT."""
    actions = materialize(actions)
    return _find_orphaned_children(
        "action", actions, "instance_uuid", instances, "uuid"
    ).unionByName(_find_orphaned_children("event", events, "action_id", actions, "id"))


def _find_orphaned_children(
    kind: str,
    children: DataFrame,
    foreign_key: str,
    parents: DataFrame,
    parent_key: str,
) -> DataFrame:
    child_refs = audit.filter_inserts(children).select(
        "audit_id", "site", F.col(foreign_key).alias("parent_key")
    )
    parent_status = parents.groupBy("site", F.col(parent_key).alias("parent_key")).agg(
        F.bool_or(F.col("audit_event_type") == "INSERT").alias("inserted")
    )
    joined = salted_join(
        child_refs.distinct(),
        parent_status,
        ["parent_key", "site"],
        spread="audit_id",
        keep_unmatched=True,
    )
    reason = (
        F.when(~all_not_null("parent_key"), "no_reference")
        .when(~all_not_null("inserted"), "unknown_parent")
        .when(~F.col("inserted"), "no_insert")
    )
    return joined.select(
        F.lit(kind).alias("kind"),
        "audit_id",
        "site",
        F.col("parent_key").cast("string"),
        reason.alias("reason"),
    ).where(all_not_null("reason"))


def _deduplicate_entries(raw_logs: DataFrame) -> DataFrame:
    """Return one narrow row per `audit_id`, with its occurrence `count` and a content hash."""
    parsed = raw_logs.withColumn("parsed", parse_payload(F.col("data")))
    is_valid = is_valid_payload(F.col("parsed"))
    content = F.concat_ws("\0", "source_table", "audit_event_type", "data")
    return parsed.groupBy(
        "log_name",
        *audit.ENVELOPE,
        F.unhex(F.sha2(content, 256)).alias("digest"),
        is_valid.alias("readable"),
        F.when(~is_valid, F.col("data")).alias("raw_text"),
    ).count()
