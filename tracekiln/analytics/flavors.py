"""Popularity of the standard instance flavors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.formats import SIZE
from tracekiln.functions.columns import all_not_null
from tracekiln.operators.dedupe import first_non_null
from tracekiln.sources.tables import literal_table


class Flavor(NamedTuple):
    """A named instance size."""

    flavor: str
    vcpus: int
    memory_mb: int
    root_gb: int


# The standard flavors of the cloud.
FLAVORS = (
    Flavor("m1.tiny", 1, 512, 1),
    Flavor("m1.small", 1, 2048, 20),
    Flavor("m1.medium", 2, 4096, 40),
    Flavor("storage.medium", 1, 4096, 2048),
    Flavor("m1.large", 4, 8192, 80),
    Flavor("m1.xlarge", 8, 16384, 160),
    Flavor("m1.xxlarge", 8, 32768, 160),
    Flavor("m1.xxxlarge", 16, 32768, 160),
)


def label_flavors(trace: DataFrame, flavors: Sequence[Flavor] = FLAVORS) -> DataFrame:
    """Add the `flavor` matching each row's size, or null. Only the lookup table is broadcast."""
    flavor_lookup = literal_table(trace.sparkSession, Flavor._fields, flavors)
    return trace.join(F.broadcast(flavor_lookup), list(SIZE), "left")


def first_flavor_per_instance(
    trace: DataFrame, flavors: Sequence[Flavor] = FLAVORS
) -> DataFrame:
    """Return each instance's earliest standard flavor by start time, or null if it has none."""
    return (
        label_flavors(trace.where(all_not_null("instance_uuid")), flavors)
        .groupBy("instance_uuid")
        .agg(
            first_non_null("flavor", "start_time", "finish_time", "flavor").alias(
                "flavor"
            ),
            F.min("start_time").alias("first_start"),
            F.count("*").alias("events"),
        )
    )


def popularity(trace: DataFrame, flavors: Sequence[Flavor] = FLAVORS) -> DataFrame:
    """Return the instance count, share and rank per flavor for a computed or published trace."""
    labelled = first_flavor_per_instance(trace, flavors).where(all_not_null("flavor"))
    counts = labelled.groupBy("flavor").agg(F.count("*").alias("instances"))
    # The unpartitioned window has only one row per flavor. Decimals keep half-even rounding exact.
    rank_window = Window.orderBy(F.desc("instances"), "flavor")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("instances").over(total_window).cast("decimal(16,0)")
    share = (F.col("instances") * 100).cast("decimal(18,0)") / total
    return counts.select(
        "*",
        F.bround(share, 2).cast("double").alias("share_percent"),
        F.row_number().over(rank_window).alias("flavor_rank"),
    ).orderBy("flavor_rank")
