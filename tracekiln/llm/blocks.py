"""Hash partitioning of a corpus into blocks of a few megabytes, for multi-pass operators.

Rows are assigned to blocks by ID and text, and sorted deterministically within each block. An
intermediate result can therefore be keyed by block and position, regardless of the ID values, and
stays valid after a task retry. All passes within a job reuse the same shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracekiln.llm.corpus import count_text_bytes

BLOCK_BYTES = 8 << 20
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into blocks.

    `rows` has the columns `block`, `doc_id`, `text` (binary) and, optionally, an `others` struct
    of passthrough columns.
    """

    rows: DataFrame
    text_bytes: int
    count: int
    tasks: int

    @classmethod
    def of(cls, documents_df: DataFrame, carry_others: bool = False) -> Blocks:
        shuffle_partitions = int(
            documents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        text_bytes = count_text_bytes(documents_df)
        num_blocks = max(text_bytes // BLOCK_BYTES + 1, shuffle_partitions)
        doc_id = F.col("doc_id").cast("long")
        text = F.col("text").cast("string").cast("binary")
        block_id = F.pmod(F.xxhash64(doc_id, text), F.lit(num_blocks)).cast("int")
        columns = [block_id.alias("block"), doc_id.alias("doc_id"), text.alias("text")]
        if carry_others:
            other_cols = (
                _quoted_col(name) for name in documents_df.columns if name != "text"
            )
            columns.append(F.struct(*other_cols).alias("others"))
        num_tasks = max(num_blocks // _BLOCKS_PER_TASK, shuffle_partitions)
        return cls(documents_df.select(columns), text_bytes, num_blocks, num_tasks)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each sorted block."""
        return self._by_block(self.rows).applyInArrow(
            lambda block: func(_sort_block(block)), schema
        )

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with `other_df` on `block` and apply `func` to each pair of groups."""
        cogrouped = self._by_block(self.rows).cogroup(self._by_block(other_df))
        return cogrouped.applyInArrow(
            lambda block, other: func(_sort_block(block), other), schema
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return df.repartition(self.tasks, "block").groupBy("block")


def get_block_texts(block: pa.Table) -> pa.Array:
    """Return a block's texts, replacing nulls with empty bytes."""
    return block["text"].combine_chunks().fill_null(b"")


def restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the columns of `original_df` from `text` and the `others` struct."""
    text = F.col("text").cast("string")
    columns = {
        name: text if name == "text" else F.col("others")[name]
        for name in original_df.columns
    }
    return df.select([column.alias(name) for name, column in columns.items()])


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
