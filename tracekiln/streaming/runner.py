"""Stream files from a landing zone and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracekiln.operators.joins import union_all
from tracekiln.sources import audit
from tracekiln.sources.tables import SCHEMAS, table_path
from tracekiln.storage.files import join
from tracekiln.storage.store import Changes, Store, Table
from tracekiln.storage.workspace import materialize


@dataclass(frozen=True)
class LandingZone:
    """A data directory whose tables receive new rows as Parquet files.

    Attributes:
        interval: processing-time trigger interval, such as "5 minutes". If unset, a job
            processes all available files and then stops.
        files_per_batch: maximum number of files per table in each micro-batch.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int = 1000

    def table(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # Use a glob pattern so the path can be either a single file or a directory.
        pattern = table_path(self.folder, f"{{{name}}}")
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            pattern
        )

    def logs(
        self, logs: Iterable[audit.Log], sites: Collection[str] | None = None
    ) -> DataFrame:
        """Decode the audit logs and union them into one stream with all of their columns."""
        decoded_dfs = (
            audit.decode(audit.select_rows(self.table(log.table), log, sites), log)
            for log in logs
        )
        return union_all(decoded_dfs, fill_missing=True)

    def run(
        self,
        stream_df: DataFrame,
        store: Store,
        compute_changes: Callable[[DataFrame], Changes],
    ) -> StreamingQuery:
        """Start a query that runs `compute_changes` on each micro-batch and commits to `store`.

        The checkpoint is kept in the store's directory. After a restart, Spark replays the last
        micro-batch with the same batch ID, and it is skipped if it was already committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.apply(
                f"micro-batch-{batch_id}",
                lambda: compute_changes(materialize(batch_df)),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", join(store.folder, "progress")
        ).start()


def deduplicate_by_audit_id(
    df: DataFrame, store: Store, processed_table: Table
) -> DataFrame:
    """Drop duplicate rows and rows whose `audit_id` is already in `processed_table`."""
    keys_df = df.select(*dict.fromkeys(["audit_id", processed_table.lookup_column]))
    processed_df = store.read(processed_table, like=keys_df, matching=keys_df)
    return materialize(df.distinct().join(processed_df, "audit_id", "left_anti"))
