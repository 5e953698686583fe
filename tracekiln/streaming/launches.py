"""Instance launch latency, updated incrementally from the action and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import SECONDS_PER_DAY, add_seconds, seconds_between
from tracekiln.sources import audit
from tracekiln.storage.store import UNREADABLE_TABLE, Changes, Store, Table
from tracekiln.storage.workspace import run_concurrently
from tracekiln.streaming.runner import LandingZone, deduplicate_by_audit_id
from tracekiln.vocabulary import BUILD, LAUNCH_ACTION

LAUNCHES = Table("launches")
_REQUESTS = Table("requests", by="action_id")
_BUILDS = Table("builds", by="action_id")
_ACTION_KEY = ["action_id", "site"]
_AUDIT_LOGS = (
    audit.ACTIONS.only("id", "instance_uuid", "action", "created_at").of_changes(
        "INSERT"
    ),
    audit.EVENTS.only("action_id", "event", "finish_time", "result").of_changes(
        "INSERT"
    ),
)


def start_launch_latency(
    landing: LandingZone, store: Store, within_seconds: int = SECONDS_PER_DAY
) -> StreamingQuery:
    """Join launch requests to builds finished within `within_seconds` and append to `LAUNCHES`.

    Either side may arrive first. Each pair is emitted by the batch that contains the later arrival.
    """
    is_request = (F.col("action") == LAUNCH_ACTION) & all_not_null("id", "created_at")
    is_build = (F.col("event") == BUILD) & all_not_null("action_id", "finish_time")

    def compute_changes(batch_df: DataFrame) -> Changes:
        batch_requests_df = batch_df.where(is_request).select(
            "audit_id",
            "site",
            F.col("id").alias("action_id"),
            "instance_uuid",
            "created_at",
        )
        batch_builds_df = batch_df.where(is_build).select(
            "audit_id", "site", "action_id", "finish_time", "result"
        )
        requests_df, builds_df = run_concurrently(
            lambda: deduplicate_by_audit_id(batch_requests_df, store, _REQUESTS),
            lambda: deduplicate_by_audit_id(batch_builds_df, store, _BUILDS),
        )
        stored_builds_df = store.read(
            _BUILDS, like=builds_df, matching=requests_df.select(*_ACTION_KEY)
        )
        stored_requests_df = store.read(
            _REQUESTS, like=requests_df, matching=builds_df.select(*_ACTION_KEY)
        )
        launches_df = _join_requests_to_builds(
            requests_df, builds_df.unionByName(stored_builds_df), within_seconds
        ).unionByName(
            _join_requests_to_builds(stored_requests_df, builds_df, within_seconds)
        )
        return {
            LAUNCHES: launches_df,
            _REQUESTS: requests_df,
            _BUILDS: builds_df,
            UNREADABLE_TABLE: audit.unreadable_rows(batch_df),
        }

    stream_df = landing.logs(_AUDIT_LOGS).where(
        is_request | is_build | ~F.col("readable")
    )
    return landing.run(stream_df, store, compute_changes)


def _join_requests_to_builds(
    requests_df: DataFrame, builds_df: DataFrame, within_seconds: int
) -> DataFrame:
    joined_df = requests_df.withColumnRenamed("audit_id", "action_audit_id").join(
        builds_df.withColumnRenamed("audit_id", "event_audit_id"), _ACTION_KEY
    )
    requested_at = F.col("created_at")
    is_in_window = F.col("finish_time").between(
        requested_at, add_seconds(requested_at, within_seconds)
    )
    return joined_df.where(is_in_window).select(
        "action_audit_id",
        "event_audit_id",
        "site",
        "instance_uuid",
        requested_at.alias("requested_at"),
        "result",
        seconds_between(requested_at, "finish_time").alias("latency_sec"),
    )
