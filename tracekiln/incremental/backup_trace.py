"""Incremental updates to the machine trace as new backup dumps arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import machine_layout
from tracekiln.functions.columns import all_not_null
from tracekiln.functions.times import UNIX_EPOCH, timestamp_literal
from tracekiln.operators.dedupe import keep_first
from tracekiln.operators.joins import union_all
from tracekiln.options import VM, TraceOptions
from tracekiln.plans import snapshots
from tracekiln.plans.machines import (
    EVENT_KEY,
    machine_trace,
    generate_hypervisor_candidates,
)
from tracekiln.sources.backups import (
    DUMP_KEY,
    Backups,
    group_by_backup_dir,
    filter_by_name_list,
    filter_by_name_pattern,
    unpack,
)
from tracekiln.storage.store import Changes, Store, Table
from tracekiln.storage.workspace import materialize, run_concurrently

PROCESSED_FILES = Table("processed_files", by="backup_dir")
USABLE_DUMPS = Table("usable_dumps", by="backup_dir")
# Hosts present in each dump.
EXTRACTS = Table("extracts", by="filed_at")
# Candidate events from each dump that no earlier dump contained at processing time.
CANDIDATES = Table("shown_candidates", by="backup_dir")
# Hosts present in a dump but missing from `next_file`, its successor at processing time.
VANISHED_HOSTS = Table("vanished_hosts", by="backup_dir")
TRACE = Table("trace", keys=("backup_dir", *EVENT_KEY))

_DUMP_SORT_KEYS = ("snapshot_time", "file_name")
_DUMP_PAIR_KEYS = [*DUMP_KEY, "next_file"]


class IncrementalBackupTrace:
    """Keeps `trace` equal to a full recompute over all ingested files, in any arrival order.

    Each dump is unpacked and parsed into typed rows once. The earliest dump containing an event
    takes precedence, so events are stored with their dump's sort key and can be superseded by an
    older, late-arriving dump.

    Only inferred DELETE events depend on two dumps. To detect them, a new dump's hosts are compared
    only with those of the two adjacent dumps. A stored DELETE remains valid while its dumps are
    still adjacent. Only changed trace rows are written.
    """

    def __init__(self, store: Store, instance_type: str, options: TraceOptions) -> None:
        store.pin(f"{options.fingerprint({'*': instance_type})}-{CANDIDATES.name}")
        self._store = store
        self._instance_type = instance_type
        self._options = options
        self._layout = machine_layout(instance_type, options)

    def trace(self) -> DataFrame:
        return self._store.read(TRACE)

    def processed_files(self) -> DataFrame:
        """Return the processed files, each with its `readable` flag."""
        return self._store.read(PROCESSED_FILES)

    def apply(self, batch_name: str, files_df: DataFrame) -> None:
        """Ingest unprocessed files whose names match the backup pattern."""
        self._store.apply(batch_name, lambda: self._changes(files_df))

    def _changes(self, files_df: DataFrame) -> Changes:
        store = self._store
        instance_type = self._instance_type
        options = self._options
        file_keys_df = files_df.select(*DUMP_KEY)
        processed_df = store.read(
            PROCESSED_FILES, like=file_keys_df, matching=file_keys_df
        )
        new_files_df = filter_by_name_list(
            filter_by_name_pattern(files_df, options.backup_pattern),
            processed_df,
            listed=False,
        )
        new_backups = unpack(
            new_files_df, snapshots.get_required_tables(instance_type, options)
        )
        usable_df = snapshots.usable_dumps(new_backups, instance_type, options).select(
            *DUMP_KEY, "snapshot_time"
        )
        usable_df, (snapshots_df, new_candidates_df) = run_concurrently(
            partial(materialize, usable_df), partial(self._shown_by, new_backups)
        )
        dirs_df = union_all(df.select("backup_dir") for df in (usable_df, snapshots_df))
        affected_dirs_df = materialize(dirs_df.distinct())

        stored_candidates_df = store.read(
            CANDIDATES, like=new_candidates_df, matching=affected_dirs_df
        )
        all_candidates = [
            new_candidates_df.withColumn("is_new", F.lit(True)),
            stored_candidates_df,
        ]
        changes = {}
        if instance_type == VM:
            changes, deletions_df = self._vanished(
                usable_df, snapshots_df, affected_dirs_df
            )
            all_candidates.append(deletions_df)
        # An inferred DELETE may be retracted, so prefer one recorded in a dump.
        sort_key = F.struct(~all_not_null("shown_in"), "shown_in")
        all_candidates = union_all(all_candidates, fill_missing=True)
        deduplicated_df = materialize(
            keep_first(all_candidates, [*EVENT_KEY, "backup_dir"], sort_key)
        )

        events_df = deduplicated_df.drop("shown_in", "is_new")
        updated_trace_df = machine_trace(events_df, "backup_dir", self._layout, options)
        stored_trace_df = store.read(
            TRACE, like=updated_trace_df, matching=affected_dirs_df
        )
        file_status_df = new_backups.records.where(all_not_null("readable"))
        return changes | {
            PROCESSED_FILES: file_status_df.select(
                *DUMP_KEY, "modified_at", "readable"
            ),
            USABLE_DUMPS: usable_df,
            CANDIDATES: deduplicated_df.where("is_new").select(
                *new_candidates_df.columns
            ),
            TRACE: TRACE.changes(stored_trace_df, updated_trace_df),
        }

    def _shown_by(self, backups: Backups) -> tuple[DataFrame, DataFrame]:
        """Return materialized snapshots and their candidate events with a `shown_in` sort key."""
        if self._instance_type == VM:
            snapshots_df = materialize(
                snapshots.build_hypervisor_snapshots(
                    backups, self._options, "file_name"
                )
            )
            sort_key = F.struct(
                *_DUMP_SORT_KEYS, *snapshots.snapshot_sort_order(self._options)
            ).alias("shown_in")
            return snapshots_df, generate_hypervisor_candidates(
                snapshots_df, "backup_dir", sort_key
            )
        snapshots_df = materialize(
            snapshots.build_baremetal_snapshots(backups, self._layout, *_DUMP_SORT_KEYS)
        )
        sort_key = F.struct(*_DUMP_SORT_KEYS).alias("shown_in")
        return snapshots_df, snapshots.generate_baremetal_candidates(
            snapshots_df, self._layout, "backup_dir", sort_key
        )

    def _vanished(
        self, usable_df: DataFrame, snapshots_df: DataFrame, affected_dirs_df: DataFrame
    ) -> tuple[Changes, DataFrame]:
        """Return store changes for the new dumps and all inferred DELETEs in `affected_dirs_df`."""
        store, is_new = self._store, F.col("is_new")
        stored_dumps_df = store.read(
            USABLE_DUMPS, like=usable_df, matching=affected_dirs_df
        )
        dumps_df = usable_df.withColumn("is_new", F.lit(True)).unionByName(
            stored_dumps_df.withColumn("is_new", F.lit(False))
        )
        dump_series = group_by_backup_dir(dumps_df).following(
            next_file="file_name", event_time="snapshot_time", next_is_new="is_new"
        )
        dump_pairs_df = materialize(dump_series.rows().where(all_not_null("next_file")))
        new_pairs_df = dump_pairs_df.where(is_new | F.col("next_is_new"))
        adjacent_dumps_df = new_pairs_df.where(is_new != F.col("next_is_new")).select(
            "backup_dir",
            F.when(is_new, F.col("next_file"))
            .otherwise(F.col("file_name"))
            .alias("file_name"),
            _filed_at(
                F.when(is_new, F.col("event_time")).otherwise(F.col("snapshot_time"))
            ),
        )

        extracts_df = snapshots_df.select(
            *DUMP_KEY, "host", _filed_at(F.col("snapshot_time"))
        )
        hosts_df = extracts_df.unionByName(
            store.read(EXTRACTS, like=extracts_df, matching=adjacent_dumps_df)
        )
        next_hosts_df = hosts_df.select(
            "backup_dir", "host", F.col("file_name").alias("next_file")
        )
        expected_df = hosts_df.join(new_pairs_df.select(*_DUMP_PAIR_KEYS), DUMP_KEY)
        unmatched_df = expected_df.join(
            next_hosts_df, ["host", "backup_dir", "next_file"], "left_anti"
        )
        new_deletions_df = materialize(
            unmatched_df.select(*_DUMP_PAIR_KEYS, "host").distinct()
        )

        stored_deletions_df = store.read(
            VANISHED_HOSTS, like=new_deletions_df, matching=affected_dirs_df
        )
        valid_deletions_df = new_deletions_df.unionByName(stored_deletions_df).join(
            dump_pairs_df, _DUMP_PAIR_KEYS
        )
        deleted_hosts_df = valid_deletions_df.select(
            "backup_dir", "host", F.col("event_time").alias("deleted_at")
        )
        tombstones_df = snapshots_df.limit(0).unionByName(
            deleted_hosts_df, allowMissingColumns=True
        )
        changes = {EXTRACTS: extracts_df, VANISHED_HOSTS: new_deletions_df}
        return changes, generate_hypervisor_candidates(tombstones_df, "backup_dir")


def _filed_at(snapshot_time: Column) -> Column:
    return F.coalesce(snapshot_time, timestamp_literal(UNIX_EPOCH)).alias("filed_at")
