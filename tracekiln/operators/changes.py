"""Differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with the non-key columns in `old` and `new` structs.

    The struct is null on a side where the key is missing. Keys must be unique and non-null on both
    sides. Non-key columns are compared with null-safe equality.
    """
    non_key_struct = F.struct(*(name for name in new_df.columns if name not in keys))
    before = old_df.select(*keys, non_key_struct.alias("old"))
    after = new_df.select(*keys, non_key_struct.alias("new"))
    return before.join(after, list(keys), "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
