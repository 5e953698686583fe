"""Incrementally update the instance trace as new batches of the audit logs are synced."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.operators.joins import union_all
from tracekiln.options import Sites, TraceOptions
from tracekiln.plans import instances as plan
from tracekiln.sources import audit
from tracekiln.storage.store import UNREADABLE_TABLE, Changes, Store, Table
from tracekiln.storage.workspace import (
    materialize,
    materialize_all,
    materialize_with_metric,
    run_concurrently,
)

TRACE = Table("trace")
INSTANCES = Table("instances", by="uuid")
ACTIONS = Table("actions", by="action_id")
# Rows that arrived before their parent row. Each is re-read only when its parent arrives.
EARLY_ACTIONS = Table("early_actions", by="uuid")
EARLY_EVENTS = Table("early_events", by="action_id")
# High-water mark of each log: the highest `audit_id` applied so far.
POSITIONS = Table("positions", replaced=True)
# Every applied `audit_id`. Looked up only for rows at or below the high-water mark.
APPLIED_ROWS = Table("applied_rows", by="audit_id")

_INSTANCE = ["uuid", "site"]
_ACTION = ["action_id", "site"]


class LateDeliveryError(ValueError):
    """Raised when a batch has INSERTs that precede, in log order, those used in the trace."""


class IncrementalInstanceTrace:
    """Maintain an instance trace that equals a full recompute over all batches applied so far.

    Rows with the same `audit_id` must arrive in the same batch. Already applied ids are skipped,
    so batches may overlap, be replayed under any name, or arrive out of order. The logs need not
    be in sync: an event is buffered until its action and instance have arrived.

    Only the first INSERT of an instance or action is used, so the trace is append-only. A batch
    with an earlier, conflicting INSERT raises `LateDeliveryError` and leaves the store unchanged.
    The trace must then be rebuilt in a new store.
    """

    def __init__(self, store: Store, sites: Sites, options: TraceOptions) -> None:
        store.pin(f"{options.fingerprint(sites)}-{APPLIED_ROWS.name}")
        self._store = store
        self._sites = sites
        self._options = options

    def trace(self) -> DataFrame:
        return self._store.read(TRACE)

    def apply(
        self,
        batch_name: str,
        instances: DataFrame,
        actions: DataFrame,
        events: DataFrame,
    ) -> None:
        """Apply the next batch of raw rows from the three audit logs."""
        self._store.apply(batch_name, lambda: self._changes(instances, actions, events))

    def _changes(self, *batch: DataFrame) -> Changes:
        store = self._store
        decoded_logs = self._unseen(batch)
        instances, actions, events = map(audit.readable_rows, decoded_logs)
        instance_inserts = plan.get_first_instance_inserts(
            instances, self._sites, self._options.masker, "audit_id"
        )
        action_inserts = plan.get_first_action_inserts(
            actions, self._options, "audit_id"
        )
        new_instances, new_actions = run_concurrently(
            partial(self._new, instance_inserts, INSTANCES, _INSTANCE),
            partial(self._new, action_inserts, ACTIONS, _ACTION),
        )
        instances = new_instances.drop("audit_id")
        actions = new_actions.drop("audit_id")
        finished_events = events.where(all_not_null("action_id", "finish_time")).select(
            *_ACTION, *plan.STEP
        )

        # Only these actions can be joined to their instance for the first time in this batch.
        candidate_actions = self._with_stored(
            actions, EARLY_ACTIONS, instances.select(*_INSTANCE)
        )
        required_actions = materialize(
            self._with_stored(
                candidate_actions, ACTIONS, finished_events.select(*_ACTION)
            ).distinct()
        )
        parent_instances = self._with_stored(
            instances, INSTANCES, required_actions.select(*_INSTANCE)
        )
        matched_actions = materialize(
            plan.join_actions_to_instances(required_actions, parent_instances, "site")
        )
        matched_events = self._with_stored(
            finished_events, EARLY_EVENTS, candidate_actions.select(*_ACTION)
        ).join(matched_actions, _ACTION)

        applied_ids = union_all(
            log.select("log_name", "audit_id") for log in decoded_logs
        )
        positions = applied_ids.unionByName(store.read(POSITIONS, like=applied_ids))
        return {
            TRACE: plan.to_trace(matched_events, self._options, "site"),
            INSTANCES: new_instances,
            ACTIONS: new_actions,
            EARLY_ACTIONS: actions.where(all_not_null("uuid")).join(
                matched_actions, _ACTION, "left_anti"
            ),
            EARLY_EVENTS: finished_events.join(matched_actions, _ACTION, "left_anti"),
            POSITIONS: positions.groupBy("log_name").agg(
                F.max("audit_id").alias("audit_id")
            ),
            APPLIED_ROWS: applied_ids,
            UNREADABLE_TABLE: union_all(map(audit.unreadable_rows, decoded_logs)),
        }

    def _unseen(self, batch: tuple[DataFrame, ...]) -> list[DataFrame]:
        """Return the decoded rows of each log that have not been applied yet."""
        high_water_marks = (
            dict(self._store.read(POSITIONS).collect()) if self._store.applied else {}
        )
        decoded_logs = []
        for raw_df, log in zip(batch, plan.TRACE_LOGS, strict=True):
            rows = audit.select_rows(raw_df, log, self._sites)
            if log.name in high_water_marks:
                is_late = (F.col("audit_id") <= high_water_marks[log.name]).eqNullSafe(
                    True
                )
                late_rows = rows.where(is_late)
                late_ids = late_rows.select(
                    F.lit(log.name).alias("log_name"), "audit_id"
                )
                applied_ids = self._store.read(
                    APPLIED_ROWS, like=late_ids, matching=late_ids
                )
                rows = rows.where(~is_late).unionByName(
                    late_rows.join(applied_ids, "audit_id", "left_anti")
                )
            decoded_logs.append(audit.decode(rows, log))
        return materialize_all(decoded_logs)

    def _new(
        self, inserts: DataFrame, table: Table, key_columns: list[str]
    ) -> DataFrame:
        """Return the batch's first INSERTs whose key is not yet in `table`."""
        inserts = materialize(inserts)
        stored_rows = self._store.read(
            table, like=inserts, matching=inserts.select(*key_columns)
        )
        content = F.struct(*(name for name in inserts.columns if name != "audit_id"))
        stored_by_key = stored_rows.select(
            *key_columns, F.struct("audit_id", content.alias("content")).alias("chosen")
        )
        stored_insert = F.col("chosen")
        is_late_conflict = (F.col("audit_id") < stored_insert["audit_id"]) & (
            content != stored_insert["content"]
        )
        joined_df, conflict_count = materialize_with_metric(
            inserts.join(stored_by_key, key_columns, "left"),
            F.count_if(is_late_conflict),
        )
        if conflict_count:
            raise LateDeliveryError(
                f"{conflict_count} {table.name} have an earlier INSERT than the one in the trace"
            )
        return joined_df.where(stored_insert.isNull()).select(*inserts.columns)

    def _with_stored(
        self, df: DataFrame, table: Table, lookup_keys: DataFrame
    ) -> DataFrame:
        return df.unionByName(self._store.read(table, like=df, matching=lookup_keys))
