"""Hourly event and failure counts, updated incrementally from incoming audit files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import hour_start, seconds_between
from tracekiln.sources import audit
from tracekiln.storage.store import UNREADABLE_TABLE, Changes, Store, Table
from tracekiln.streaming.runner import LandingZone, deduplicate_by_audit_id
from tracekiln.vocabulary import failed

HOURLY_RATES = Table("hourly_rates", keys=("hour_start", "event", "site"))
_COUNTED_EVENTS = Table("counted", by="audit_id")
_EVENT_LOG = audit.EVENTS.only(
    "event", "start_time", "finish_time", "result"
).of_changes("INSERT")


def start_hourly_rates(landing: LandingZone, store: Store) -> StreamingQuery:
    """Maintain `HOURLY_RATES`: finished events, errors and max duration by site, hour and event."""

    def compute_changes(batch_df: DataFrame) -> Changes:
        finished_df = audit.readable_rows(batch_df).where(
            all_not_null("event", "finish_time")
        )
        new_events_df = deduplicate_by_audit_id(finished_df, store, _COUNTED_EVENTS)
        batch_rates_df = new_events_df.groupBy(
            "site", hour_start("finish_time").alias("hour_start"), "event"
        ).agg(
            F.count("*").alias("events"),
            F.count_if(failed()).alias("errors"),
            F.max(seconds_between("start_time", "finish_time")).alias(
                "max_duration_sec"
            ),
        )
        stored_rates_df = store.read(
            HOURLY_RATES,
            like=batch_rates_df,
            matching=batch_rates_df.select(*HOURLY_RATES.keys),
        )
        totals_df = (
            batch_rates_df.unionByName(stored_rates_df)
            .groupBy("site", "hour_start", "event")
            .agg(
                F.sum("events").alias("events"),
                F.sum("errors").alias("errors"),
                F.max("max_duration_sec").alias("max_duration_sec"),
            )
        )
        return {
            HOURLY_RATES: totals_df,
            _COUNTED_EVENTS: new_events_df.select("audit_id"),
            UNREADABLE_TABLE: audit.unreadable_rows(batch_df),
        }

    return landing.run(landing.logs([_EVENT_LOG]), store, compute_changes)
