"""Incremental sessionization of incoming user actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import add_seconds
from tracekiln.operators.intervals import with_session_start
from tracekiln.storage.store import Changes, Store, Table
from tracekiln.storage.workspace import materialize
from tracekiln.streaming.runner import LandingZone
from tracekiln.vocabulary import LAUNCH_ACTION, is_tenant

# Cluster sessions by end time so the ones a batch can still affect are stored together.
SESSIONS = Table("sessions_by_end", keys=("last_action_at", "user_id"))


def start_user_sessions(
    landing: LandingZone, store: Store, gap_seconds: int = 30 * 60
) -> StreamingQuery:
    """Maintain `SESSIONS`, grouping a user's consecutive actions at most `gap_seconds` apart."""
    actions_df = landing.table("cell_actions").where(
        is_tenant("user_id") & all_not_null("created_at")
    )
    single_action_sessions_df = actions_df.select(
        "user_id",
        F.col("created_at").alias("started_at"),
        F.col("created_at").alias("last_action_at"),
        F.lit(1).cast("long").alias("actions"),
        F.col("action").eqNullSafe(LAUNCH_ACTION).cast("long").alias("launches"),
    )
    return landing.run(
        single_action_sessions_df,
        store,
        lambda batch_df: merge_sessions(store, batch_df, gap_seconds),
    )


def merge_sessions(store: Store, batch_df: DataFrame, gap_seconds: int) -> Changes:
    """Merge new sessions (such as single actions) with each user's stored ones; return the changes.

    A late-arriving session can extend a stored session backwards or merge two of them, without
    requiring the earlier actions to be retained.
    """
    stored_df = materialize(get_candidate_sessions(store, batch_df, gap_seconds))
    sessions_df = batch_df.unionByName(stored_df)
    merged_df = (
        with_session_start(
            sessions_df, ["user_id"], "started_at", "last_action_at", gap_seconds
        )
        .groupBy("user_id", F.col("session_start").alias("started_at"))
        .agg(
            F.max("last_action_at").alias("last_action_at"),
            F.sum("actions").alias("actions"),
            F.sum("launches").alias("launches"),
        )
    )
    return {SESSIONS: SESSIONS.changes(stored_df, merged_df)}


def get_candidate_sessions(
    store: Store, batch_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the stored sessions of the users in the batch.

    Excludes sessions that ended more than `gap_seconds` before the batch's earliest action.
    """
    (earliest_start,) = batch_df.agg(F.min("started_at").cast("string")).first()
    cutoff = add_seconds(F.lit(earliest_start).cast("timestamp_ntz"), -gap_seconds)
    recent_df = store.read(SESSIONS, like=batch_df, since=cutoff)
    return recent_df.join(batch_df.select("user_id").distinct(), "user_id", "left_semi")
