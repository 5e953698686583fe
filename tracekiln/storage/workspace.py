"""Materialized intermediate results that survive executor loss.

Results are written under the shared directory configured in `spark.checkpoint.dir`, and are
deleted when their workspace exits or, outside a workspace, when the application ends. They contain
unmasked identifiers, so the directory needs the same access restrictions as the input data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tracekiln.storage.files import ManagedFolder, ScratchFolder, join

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Directory of the innermost active `temporary_workspace`, if any.
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage, for results that are read more than once.

    Writes Parquet instead of a checkpoint so that readers can prune columns and downstream
    queries are planned with accurate size statistics.
    """
    return _store(rows, create_scratch_dir(rows.sparkSession, "rows"), *partition_by)


def materialize_with_metric(
    rows: DataFrame, metric: Column, *partition_by: str
) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return `metric`, a sum or count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), *partition_by
    )
    return materialized_df, observation.get["measure"] or 0


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate results it created."""
    folder = create_scratch_dir(spark, "rows")
    with temporary_workspace(spark):
        return _store(build(), folder)


def materialize_all(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(*(partial(materialize, df) for df in dfs))


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory accessible to all executors and return its URI."""
    return _create_dir(spark, purpose).uri()


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in long runs."""
    folder = _create_dir(spark, "workspace")
    token = _workspace.set(folder.uri())
    try:
        yield
    finally:
        _workspace.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they use disk space until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _store(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.partitionBy(*partition_by).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _create_dir(spark: SparkSession, purpose: str) -> ManagedFolder:
    name = f"tracekiln-{purpose}-{uuid.uuid4().hex}"
    if workspace := _workspace.get():
        return ManagedFolder(spark, join(workspace, name))
    return ScratchFolder(spark, join(_get_shared_dir(spark), name))


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(_get_local_temp_dir().name).as_uri()
    raise RuntimeError(
        f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a private temporary directory for local-mode sessions with no checkpoint directory."""
    return tempfile.TemporaryDirectory(prefix="tracekiln-", ignore_cleanup_errors=True)
