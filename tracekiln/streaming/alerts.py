"""Streaming alerts for steps that miss their deadline, updated from incoming audit files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import SECONDS_PER_HOUR, add_seconds
from tracekiln.sources import audit
from tracekiln.storage.store import UNREADABLE_TABLE, Changes, Store, Table
from tracekiln.storage.workspace import materialize_all
from tracekiln.streaming.runner import LandingZone

_STEP_KEY = ("event_id", "site")
ALERTS = Table("alerts", keys=_STEP_KEY)
_STEPS = Table("steps", keys=_STEP_KEY)
_PENDING_STEPS = Table("not_yet_due", replaced=True)
_CLOCK = Table("clock", replaced=True)
_EVENT_LOG = audit.EVENTS.only("id", "event", "host", "finish_time")


def start_unfinished_alerts(
    landing: LandingZone, store: Store, allowed_seconds: int = SECONDS_PER_HOUR
) -> StreamingQuery:
    """Maintain `ALERTS` for steps with no finish logged within `allowed_seconds` of their first row.

    Deadlines are checked against event time: the latest change timestamp seen so far. An alert is
    `open` once that time passes the deadline, and `finished_late` once a finish is logged after
    the deadline. A late-arriving row that shows an on-time finish retracts the alert.
    """
    deadline = add_seconds("opening.opened_at", allowed_seconds)
    closed_at = F.col("closed_at")

    def compute_changes(batch_df: DataFrame) -> Changes:
        clock_df, steps_df = materialize_all(
            [_advance_clock(batch_df, store), _get_candidate_steps(batch_df, store)]
        )
        status = F.when(closed_at > deadline, "finished_late").when(
            closed_at.isNull() & (deadline < clock_df.scalar()), "open"
        )
        status_df = steps_df.select(
            "site",
            "event_id",
            "opening.event",
            "opening.host",
            "opening.opened_at",
            closed_at,
            status.alias("status"),
        )
        alerts_df = status_df.where(all_not_null("status"))
        stored_alerts_df = store.read(
            ALERTS, like=alerts_df, matching=steps_df.select(*_STEP_KEY)
        )
        return {
            ALERTS: ALERTS.changes(stored_alerts_df, alerts_df),
            _STEPS: steps_df,
            _PENDING_STEPS: status_df.where(
                closed_at.isNull() & ~all_not_null("status")
            ).select(*_STEP_KEY),
            _CLOCK: clock_df,
            UNREADABLE_TABLE: audit.unreadable_rows(batch_df),
        }

    return landing.run(landing.logs([_EVENT_LOG]), store, compute_changes)


def _advance_clock(batch_df: DataFrame, store: Store) -> DataFrame:
    times_df = batch_df.select(F.col("audit_changed_at").alias("now"))
    return times_df.unionByName(store.read(_CLOCK, like=times_df)).agg(
        F.max("now").alias("now")
    )


def _get_candidate_steps(batch_df: DataFrame, store: Store) -> DataFrame:
    """Return the `opening` row and `closed_at` of each step in the batch or still pending."""
    changed_at = F.col("audit_changed_at")
    events_df = audit.exclude_deletes(audit.readable_rows(batch_df)).where(
        all_not_null("id")
    )
    updates_df = events_df.select(
        "site",
        F.col("id").alias("event_id"),
        F.struct(changed_at.alias("opened_at"), "audit_id", "event", "host").alias(
            "opening"
        ),
        F.when(all_not_null("finish_time"), changed_at).alias("closed_at"),
    )
    batch_keys_df = updates_df.select(*_STEP_KEY)
    candidate_keys_df = batch_keys_df.unionByName(
        store.read(_PENDING_STEPS, like=batch_keys_df)
    )
    return (
        updates_df.unionByName(
            store.read(_STEPS, like=updates_df, matching=candidate_keys_df)
        )
        .groupBy(*_STEP_KEY)
        .agg(F.min("opening").alias("opening"), F.min("closed_at").alias("closed_at"))
    )
