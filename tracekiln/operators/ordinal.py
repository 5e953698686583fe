"""Ordinal encoding that masks names while preserving their sort order and equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.operators.joins import salted_join
from tracekiln.operators.ordered import OrderedGroups, count_before
from tracekiln.storage.workspace import materialize_with_metric

MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_VALUE = 48


def with_ordinals(
    df: DataFrame,
    group_keys: Sequence[str],
    input_col: str,
    output_col: str,
    salt_col: str,
) -> DataFrame:
    """Add `output_col`, the 0-based dense rank of `input_col` within each group.

    Values are ordered by code point, and nulls get no rank. Only distinct values are sorted.
    `df` is read twice, so it should be materialized. If the distinct values fit within
    `MAX_BROADCAST_BYTES`, they are broadcast to avoid shuffling `df`. Otherwise, rows with very
    frequent values, including null, are salted by `salt_col`.
    """
    join_keys = [*group_keys, input_col]
    size_metric = F.sum(F.octet_length(F.concat_ws("", *join_keys)) + _BYTES_PER_VALUE)
    distinct_df, size_bytes = materialize_with_metric(
        df.select(*join_keys).where(all_not_null(input_col)).distinct(), size_metric
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        ordinal = (
            F.row_number()
            .over(Window.partitionBy(*group_keys).orderBy(input_col))
            .cast("long")
            - 1
        )
        encoded = df.join(
            F.broadcast(distinct_df.coalesce(1).withColumn(output_col, ordinal)),
            join_keys,
            "left",
        )
    else:
        ordinals = (
            OrderedGroups.of(distinct_df, group_keys, input_col)
            .running(**{output_col: count_before()})
            .rows()
        )
        encoded = salted_join(df, ordinals, join_keys, salt_col, keep_unmatched=True)
    return encoded.select(*df.columns, output_col)
