"""Quarantine for malformed input records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracekiln.operators.joins import union_all
from tracekiln.sinks.tables import write_table
from tracekiln.sources.audit import readable_rows, unreadable_rows
from tracekiln.sources.tables import table_path
from tracekiln.storage.workspace import (
    materialize_all,
    materialize_and_clean_up,
    create_scratch_dir,
    run_concurrently,
)

LOG = logging.getLogger(__name__)


class UnreadableInputError(ValueError):
    """Raised when a job encounters malformed input in strict mode."""


@dataclass(frozen=True)
class Quarantine:
    """A private directory for malformed records, which are stored unmasked.

    In `strict` mode, any quarantined record fails the job.
    """

    folder: str
    strict: bool = False

    @classmethod
    def in_scratch(cls, spark: SparkSession, strict: bool = False) -> Quarantine:
        """Create a temporary quarantine that lasts until the application ends."""
        return cls(create_scratch_dir(spark, "quarantine"), strict)

    def set_aside(self, df: DataFrame, name: str) -> int:
        """Write `df` to the quarantine table `name`, then report and return the row count."""
        observation = Observation()
        write_table(
            df.observe(observation, F.count("*").alias("rows")), self.folder, name
        )
        if count := observation.get["rows"]:
            message = (
                f"{count} unusable records set aside in {table_path(self.folder, name)}"
            )
            if self.strict:
                raise UnreadableInputError(message)
            LOG.warning(message)
        return count

    def screen(
        self, logs: Sequence[DataFrame], name: str, transform: Callable[..., DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the readable rows of the decoded logs and quarantine the rest.

        Only the materialized result is kept. The decoded logs and all other intermediate data
        are cleaned up.
        """

        def transform_and_quarantine() -> DataFrame:
            decoded_dfs = materialize_all(logs)
            result_df, _ = run_concurrently(
                lambda: transform(*map(readable_rows, decoded_dfs)),
                lambda: self.set_aside(
                    union_all(map(unreadable_rows, decoded_dfs)), name
                ),
            )
            return result_df

        return materialize_and_clean_up(logs[0].sparkSession, transform_and_quarantine)
