"""Parquet tables with exactly-once batch commits for incremental and streaming jobs.

    <folder>/batches/<attempt>/<table>/                 data written by one batch attempt
    <folder>/applied/<number>/<attempt>_<batch name>    empty commit marker, moved into place last

A batch writes all its tables to a new folder and becomes visible only once its commit marker is in
place. A job that fails in between leaves orphan files that are never read. Only one marker can
claim a batch number, so when two jobs conflict, one fails without changing the store. This requires
a file system with atomic renames.

Every eighth batch also compacts the previous seven, every 64th the previous 63, and so on. Readers
therefore open at most a few dozen folders, regardless of the age of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.operators.changes import diff_by_key
from tracekiln.operators.dedupe import keep_last
from tracekiln.storage.files import Location, ManagedFolder, join
from tracekiln.storage.lookup import (
    LOOKUP_KEY_COLUMN,
    look_up,
    look_up_since,
    with_place,
    write_for_lookup,
)
from tracekiln.storage.workspace import run_concurrently, temporary_workspace

_BATCH, _REMOVED = "_batch", "_removed"
MERGED_BATCHES = 8


class StaleStoreError(ValueError):
    """Another job has applied a batch since this one opened the store."""


@dataclass(frozen=True)
class Table:
    """A table definition. Batches append rows unless `keys` or `replaced` is set.

    Attributes:
        keys: the key columns on which each batch's rows are upserted.
        replaced: whether each batch overwrites the whole table.
        by: the lookup column. Defaults to the first key.
    """

    name: str
    keys: tuple[str, ...] = ()
    replaced: bool = False
    by: str | None = None

    @property
    def lookup_column(self) -> str | None:
        return self.by or next(iter(self.keys), None)

    def changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the upserts and tombstones that turn the stored `old_df` into `new_df`."""
        is_removed = F.col("new").isNull().alias(_REMOVED)
        columns = (
            name if name in self.keys else f"new.{name}" for name in new_df.columns
        )
        return diff_by_key(old_df, new_df, self.keys).select(*columns, is_removed)


Changes = Mapping[Table, DataFrame]

# Quarantine table for audit rows that jobs cannot parse.
UNREADABLE_TABLE = Table("unreadable")


class _Batch(NamedTuple):
    attempt: str
    name: str


class Store:
    """A job's tables and the commit log of batches applied to them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, str(folder)
        self._batches = [
            self._marked(commit_folder)
            for commit_folder in self._location("applied").names()
        ]
        self._own_folders: dict[int, ManagedFolder] = {}

    @property
    def applied(self) -> list[str]:
        """The names of the committed batches, in order."""
        return [batch.name for batch in self._batches]

    def pin(self, fingerprint: str) -> None:
        """Record the settings fingerprint on first use, and reject any different one afterwards."""
        stored_fingerprints = self._location("settings").names()
        if not stored_fingerprints:
            self._location("settings", fingerprint).create()
        elif stored_fingerprints != [fingerprint]:
            raise ValueError(
                f"{self.folder} was built with another salt, epoch or other settings"
            )

    def read(
        self,
        table: Table,
        like: DataFrame | None = None,
        matching: DataFrame | None = None,
        since: Column | None = None,
    ) -> DataFrame:
        """Read the table as of the last committed batch.

        Args:
            like: a DataFrame that supplies the read schema. If given, an empty store returns an
                empty DataFrame instead of raising.
            matching: read only rows that match this DataFrame on all its columns. These must
                include the table's lookup column and, for a keyed table, must be key columns.
            since: read only rows whose timestamp lookup column is at or after this constant.
        """
        if not self._batches:
            if like is None:
                raise FileNotFoundError(f"no batch has been applied to {self.folder}")
            return _empty_like(self.spark, like)

        last = len(self._batches)
        batch_numbers = [last] if table.replaced else _covering_batches(last)
        rows = self._scan(table, batch_numbers, like)
        if matching is not None:
            rows = look_up(rows, table.lookup_column, matching).select(*rows.columns)
        if since is not None:
            rows = look_up_since(rows, table.lookup_column, since)
        if table.keys and len(batch_numbers) > 1:
            rows = keep_last(rows, table.keys, _BATCH).where(~F.col(_REMOVED))
        return rows.drop(_BATCH, _REMOVED, LOOKUP_KEY_COLUMN)

    def apply(self, name: str, prepare_changes: Callable[[], Changes]) -> None:
        """Commit the result of `prepare_changes` as batch `name`, unless it is already committed.

        The commit is atomic across tables. Every batch must include every table.
        """
        if name in self.applied:
            return
        batch = _Batch(uuid.uuid4().hex, name)
        number = len(self._batches) + 1
        folder = ManagedFolder(self.spark, join(self.folder, "batches", batch.attempt))
        with temporary_workspace(self.spark):
            write_table = partial(self._write, batch.attempt, number)
            run_concurrently(
                *(
                    partial(write_table, table, rows)
                    for table, rows in prepare_changes().items()
                )
            )
        if not self._commit(batch, number):
            folder.remove()
            raise StaleStoreError(
                f"another job has changed {self.folder}; open it again and retry"
            )
        self._batches.append(batch)
        self._own_folders[number] = folder
        self._remove_merged(number - MERGED_BATCHES)

    def _write(self, attempt: str, number: int, table: Table, rows: DataFrame) -> None:
        rows = _with_version_columns(rows, number) if table.keys else rows
        compaction_boundary = number - _span(number)
        batches_to_compact = [
            n for n in _covering_batches(number - 1) if n > compaction_boundary
        ]
        if batches_to_compact and not table.replaced:
            rows = rows.unionByName(
                self._scan(table, batches_to_compact, rows).drop(LOOKUP_KEY_COLUMN)
            )
            if table.keys:
                keep_tombstones = F.lit(compaction_boundary > 0)
                rows = keep_last(rows, table.keys, _BATCH).where(
                    ~F.col(_REMOVED) | keep_tombstones
                )
        if table.lookup_column:
            write_for_lookup(rows, table.lookup_column, self._path(attempt, table))
        else:
            rows.write.parquet(self._path(attempt, table))

    def _commit(self, batch: _Batch, number: int) -> bool:
        """Try to commit the batch under `number`, and return whether it succeeded.

        In a race, the losing job's marker may end up nested in the winning job's commit folder.
        """
        staging_parts = ("batches", batch.attempt, f"_{batch.attempt}")
        commit_folder = f"{number:010d}"
        self._location(
            *staging_parts, f"{batch.attempt}_{quote(batch.name, safe='')}"
        ).create()
        if not self._location("applied", commit_folder).exists():
            self._location(*staging_parts).move_to(
                self._location("applied", commit_folder)
            )
        return self._marked(commit_folder) == batch

    def _remove_merged(self, as_of: int) -> None:
        """Delete the folders written by this run that were already compacted at batch `as_of`.

        Readers are assumed to have moved past that batch.
        """
        live_batches = _covering_batches(as_of)
        for number in [
            n for n in self._own_folders if n <= as_of and n not in live_batches
        ]:
            self._own_folders.pop(number).remove()

    def _scan(
        self, table: Table, batch_numbers: list[int], like: DataFrame | None
    ) -> DataFrame:
        reader = self.spark.read
        if like is not None:
            like = _with_version_columns(like, 0) if table.keys else like
            like = (
                with_place(like, table.lookup_column) if table.lookup_column else like
            )
            reader = reader.schema(like.schema)
        return reader.parquet(
            *(self._path(self._batches[n - 1].attempt, table) for n in batch_numbers)
        )

    def _marked(self, commit_folder: str) -> _Batch:
        if not commit_folder.isdigit():
            raise ValueError(f"{self.folder} is not a store of this version")
        names = self._location("applied", commit_folder).names()
        attempt, name = next(name for name in names if not name.startswith("_")).split(
            "_", 1
        )
        return _Batch(attempt, unquote(name))

    def _path(self, attempt: str, table: Table) -> str:
        return join(self.folder, "batches", attempt, table.name)

    def _location(self, *names: str) -> Location:
        return Location(self.spark, join(self.folder, *names))


def _span(number: int) -> int:
    """Return how many batches are compacted into batch `number`, including itself."""
    return (
        1
        if number % MERGED_BATCHES
        else MERGED_BATCHES * _span(number // MERGED_BATCHES)
    )


def _covering_batches(last: int) -> list[int]:
    """Return the batch numbers whose folders together contain the rows of batches 1 to `last`."""
    return [*_covering_batches(last - _span(last)), last] if last > 0 else []


def _with_version_columns(rows: DataFrame, number: int) -> DataFrame:
    is_removed = F.col(_REMOVED) if _REMOVED in rows.columns else F.lit(False)
    return rows.withColumns({_REMOVED: is_removed, _BATCH: F.lit(number)})


def _empty_like(spark: SparkSession, like: DataFrame) -> DataFrame:
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in like.schema
    )
    return spark.range(0).select(*null_cols).limit(0)
