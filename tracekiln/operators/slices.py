"""Split large ordered groups into slices with roughly equal row counts.

As in a range partitioner, boundaries come from a sample, so they follow the data distribution
whether rows span years or arrive in one burst. They are then fixed in the query plan, so a retried
task assigns each row to the same slice. Sampling affects only the balance between tasks.

Slices are assigned by a binary search unrolled into one projection per step, which Spark compiles.
The boundaries are passed as a scalar subquery, so each task holds one copy and they do not inflate
the plan text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from tracekiln.functions.columns import ColumnOrName, as_column
from tracekiln.storage.workspace import materialize_with_metric

MIN_ROWS_SETTING = "spark.tracekiln.minSliceRows"
# Beyond this limit, slices get larger instead. It bounds the data collected or broadcast for them.
MAX_SLICE_BOUNDARIES = 16_384
# Slice ID: increasing within a group, unique across groups, and null for unsliced groups.
SLICE_COLUMN = "_slice"

_MIN_ROWS = 200
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 8


def position(order_by: Sequence[ColumnOrName]) -> Column:
    """Combine the `order_by` columns into one struct sort key (ascending, nulls first)."""
    return F.struct(
        *(as_column(column).alias(f"_{index}") for index, column in enumerate(order_by))
    )


@dataclass(frozen=True)
class SliceBoundaries:
    """The lower bounds of the slices in a table's large groups.

    Attributes:
        count: the number of slices.
        place: a row's sort key: a hash of its keys, followed by its sort columns.
        keys: a row's group keys as a struct.
        table: a single row holding the ascending lower bounds (`places`) and their group `keys`.
        in_cut_group: a cheap predicate that matches all rows of sliced groups, with rare false
            positives.
    """

    count: int
    place: Column
    keys: Column
    table: DataFrame | None = None
    in_cut_group: Column | None = None

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        row_count: int,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
    ) -> SliceBoundaries:
        """Compute boundaries from a sample of `df`. Rows tied on `order_by` share a slice."""
        # xxhash64 skips nulls, so include a null indicator for each key.
        key_hash_sql = (
            "xxhash64(0" + "".join(f", `{key}` IS NULL, `{key}`" for key in keys) + ")"
        )
        unsliced = cls(
            0, position([F.expr(key_hash_sql), *order_by]), position([F.lit(0), *keys])
        )
        spark = df.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        target_slices = min(_SLICES_PER_TASK * num_partitions, MAX_SLICE_BOUNDARIES)
        rows_per_slice = max(
            row_count / target_slices,
            int(spark.conf.get(MIN_ROWS_SETTING, str(_MIN_ROWS))),
        )
        if row_count <= rows_per_slice:
            return unsliced

        stride = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
        sample_df = df.sample(stride / rows_per_slice, seed=0)
        sample_df = sample_df.select(
            unsliced.place.alias("places"), unsliced.keys.alias("keys")
        )
        sample_schema = sample_df.schema.toNullable()
        sample_table = (
            sample_df.orderBy("places").limit(2 * stride * target_slices).toArrow()
        )
        starts = _select_slice_starts(
            sample_table.cast(to_arrow_schema(sample_schema)), stride
        )
        if not (num_slices := len(starts["places"])):
            return unsliced

        boundary_table = pa.table(
            {
                name: pa.ListArray.from_arrays([0, num_slices], starts[name])
                for name in starts
            }
        )
        schema = StructType(
            [
                StructField(field.name, ArrayType(field.dataType))
                for field in sample_schema
            ]
        )
        hashes = ", ".join(
            f"{value}L" for value in starts["places"].field(0).unique().to_pylist()
        )
        is_sliced = F.expr(f"{key_hash_sql} IN ({hashes})")
        return cls(
            num_slices,
            unsliced.place,
            unsliced.keys,
            spark.createDataFrame(boundary_table, schema),
            is_sliced,
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID as `SLICE_COLUMN`.

        Materialize the result before filtering on that column, or the optimizer will inline the
        binary search into one huge expression.
        """
        if not self.count:
            return df.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
        slice_id = F.col(SLICE_COLUMN)
        sort_key = F.col("_place")
        starts = self.table.select("places").scalar()
        # Unsliced groups start from null, which short-circuits every comparison in the search.
        df = df.withColumn(SLICE_COLUMN, F.when(self.in_cut_group, -1))
        df = df.withColumn("_place", F.when(slice_id.isNotNull(), self.place))
        for bit in reversed(range(self.count.bit_length())):
            step = F.when(
                F.get(starts, slice_id + (1 << bit)) <= sort_key, 1 << bit
            ).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, slice_id + step)
        return df.withColumn(
            SLICE_COLUMN, F.when(self.group() == self.keys, slice_id)
        ).drop("_place")

    def group(self) -> Column:
        """Look up the group keys for the slice ID in `SLICE_COLUMN`."""
        return F.get(self.table.select("keys").scalar(), F.col(SLICE_COLUMN))


def materialize_with_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, SliceBoundaries]:
    """Eagerly materialize `df` and return it with its slice boundaries."""
    materialized, row_count = materialize_with_metric(df, F.count("*"))
    return materialized, SliceBoundaries.sample(materialized, row_count, keys, order_by)


def _select_slice_starts(
    sample_table: pa.Table, stride: int
) -> dict[str, pa.StructArray]:
    """Select every `stride`th row from each group with more than `stride` sampled rows.

    A group's first boundary has null sort columns, so no row in the group sorts before it.
    """
    sort_keys, keys = (column.combine_chunks() for column in sample_table.columns)
    (hashes, *order_columns), start_indices, order_indices = sort_keys.flatten(), [], []
    for _, group_indices in groupby(
        range(len(sample_table)), hashes.to_pylist().__getitem__
    ):
        if len(group_starts := list(group_indices)[::stride]) > 1:
            start_indices += group_starts
            order_indices += [None, *group_starts[1:]]
    start_indices, order_indices = pa.array(start_indices, pa.int64()), pa.array(
        order_indices, pa.int64()
    )
    field_arrays = [
        hashes.take(start_indices),
        *(column.take(order_indices) for column in order_columns),
    ]
    return {
        "places": pa.StructArray.from_arrays(field_arrays, type=sort_keys.type),
        "keys": keys.take(start_indices),
    }
