"""Current state of each instance, maintained by upserting changes from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tracekiln.plans import inventory
from tracekiln.sources import audit
from tracekiln.storage.store import UNREADABLE_TABLE, Changes, Store, Table
from tracekiln.storage.workspace import materialize

LATEST_CHANGES = Table("latest_changes", keys=tuple(inventory.INSTANCE_KEY))


class InstanceStateTable:
    """Keeps the latest change per instance by event time, regardless of batch arrival order.

    Purges are retained as tombstones so an older, late-arriving change cannot restore an instance.
    """

    def __init__(self, store: Store) -> None:
        self._store = store

    def state(self) -> DataFrame:
        return inventory.exclude_purged(self._store.read(LATEST_CHANGES))

    def apply(self, batch_name: str, raw_df: DataFrame) -> None:
        """Apply a batch of raw instance log rows, upserting only the affected instances."""
        self._store.apply(batch_name, lambda: self._changes(raw_df))

    def _changes(self, raw_df: DataFrame) -> Changes:
        decoded_df = materialize(audit.decode(raw_df, inventory.STATE_LOG))
        changes_df = inventory.to_state_changes(audit.readable_rows(decoded_df))
        affected_keys_df = changes_df.select(*inventory.INSTANCE_KEY)
        stored_df = self._store.read(
            LATEST_CHANGES, like=changes_df, matching=affected_keys_df
        )
        latest_df = inventory.latest_changes(changes_df.unionByName(stored_df))
        return {
            LATEST_CHANGES: latest_df,
            UNREADABLE_TABLE: audit.unreadable_rows(decoded_df),
        }
