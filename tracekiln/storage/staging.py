"""Publish multiple folders in a single atomic commit.

    <base>/_staged-<attempt>/<name>/         staged output, hidden from readers
    <base>/_staged-<attempt>/_commit.json    manifest of staged folders, committed by one rename
    <base>/<name>/                           final location of the folder
    <base>_replaced/<attempt>/<name>/        backup of the previous version

A job that fails before the commit changes nothing. After the commit, the new folders are
authoritative: `get_pending_moves` tells readers which have not been moved yet, and the next job
that writes any of them completes those moves first. A reader that accesses a folder directly sees
the complete old version, briefly nothing, or the complete new version.

The driver performs two renames per folder regardless of file count, so the file system must support
atomic folder renames. Replaced data is retained outside the published folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tracekiln.storage.files import Location, ManagedFolder, join

_STAGED, _COMMIT = "_staged-", "_commit.json"


@contextmanager
def staged(spark: SparkSession, base: str, names: Sequence[str]) -> Iterator[str]:
    """Yield a staging path whose subfolders `names` replace those in `base` on success."""
    for staging_path in {
        path
        for name, path in get_pending_moves(spark, base).items()
        if _overlaps(name, names)
    }:
        _move_into_place(spark, base, staging_path)

    attempt_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_folder = ManagedFolder(spark, join(base, _STAGED + attempt_id))
    staging_path = staging_folder.uri()
    draft_manifest = Location(spark, join(staging_path, f"{_COMMIT}.draft"))
    try:
        yield staging_path
        draft_manifest.create(json.dumps(list(names)).encode())
    except BaseException:
        staging_folder.remove()
        raise
    draft_manifest.move_to(Location(spark, join(staging_path, _COMMIT)))
    _move_into_place(spark, base, staging_path)
    staging_folder.remove()


def get_pending_moves(spark: SparkSession, base: str) -> dict[str, str]:
    """Map each committed subfolder that has not been moved yet to its staging path."""
    staging_paths = (
        join(base, name)
        for name in Location(spark, base).names()
        if name.startswith(_STAGED)
    )
    return {
        name: path
        for path in staging_paths
        for name in _list_unmoved_subfolders(spark, path)
    }


def resolve_base_folder(name: str, base: str, pending_moves: dict[str, str]) -> str:
    """Return the staging path of a pending move that overlaps `name`, or `base` if none does."""
    return next(
        (
            path
            for subfolder, path in pending_moves.items()
            if _overlaps(subfolder, [name])
        ),
        base,
    )


def _list_unmoved_subfolders(spark: SparkSession, staging_path: str) -> list[str]:
    manifest = Location(spark, join(staging_path, _COMMIT))
    try:
        names = json.loads(manifest.read()) if manifest.exists() else []
    except Py4JJavaError:
        # A concurrent job on other subfolders may have just finished and deleted its staging folder.
        if manifest.exists():
            raise
        return []
    return [
        name for name in names if Location(spark, join(staging_path, name)).exists()
    ]


def _move_into_place(spark: SparkSession, base: str, staging_path: str) -> None:
    backup_path = join(
        f"{Location(spark, base).uri()}_replaced", staging_path.rpartition(_STAGED)[2]
    )
    for name in _list_unmoved_subfolders(spark, staging_path):
        if (target := Location(spark, join(base, name))).exists():
            target.move_to(Location(spark, join(backup_path, name)))
        Location(spark, join(staging_path, name)).move_to(target)


def _overlaps(path: str, other_paths: Sequence[str]) -> bool:
    """Return whether `path` equals, or is an ancestor or descendant of, any of `other_paths`."""
    return any(
        f"{path}/".startswith(f"{other}/") or other.startswith(f"{path}/")
        for other in other_paths
    )
