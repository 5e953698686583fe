"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName

ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 10_000


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: ColumnOrName,
    keep_unmatched: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner equi-join (left with `keep_unmatched`), salting the hot keys of `facts`.

    Adaptive query execution cannot split a skewed partition if one side comes directly from an
    aggregation on the join keys, as a deduplicated lookup table does. Instead, the fact rows of a
    hot key are hashed on `spread` into salt buckets of about `rows_per_salt` rows, and only that
    key's lookup rows are replicated, once per bucket.

    The hot key list is broadcast. It holds a hash and a bucket count for up to `MAX_HOT_KEYS` of
    the most frequent keys; any other key has too small a share of the rows to need salting.
    `facts` is read twice, so it should be a materialized table or an aggregation.
    """
    how = "left" if keep_unmatched else "inner"
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        facts.groupBy(key_hash.alias("_hot_key"))
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", F.ceil(F.col("count") / rows_per_salt).alias("_shares"))
    )
    num_salts = F.least(F.coalesce("_shares", F.lit(1)), F.lit(MAX_SALTS))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_hot_key", key_hash).join(
            F.broadcast(hot_keys), "_hot_key", "left"
        )

    salted_facts = with_salt_count(facts).select(
        *facts.columns, F.pmod(F.xxhash64(spread), num_salts).alias("_salt")
    )
    replicated_lookup = with_salt_count(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(lookup: DataFrame, size: int, threshold: int) -> DataFrame:
    """Add a broadcast hint to `lookup` if its measured `size` is at most `threshold`."""
    return F.broadcast(lookup) if size <= threshold else lookup


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates.

    With `fill_missing`, missing columns are filled with nulls.
    """
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
