"""Readers and helpers for the text operators' input tables and files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column, zero_if_null
from tracekiln.sources.tables import table_path


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `documents` table. Operators need `doc_id` and `text`; mixing needs `source` too."""
    return spark.read.parquet(table_path(input_dir, "documents"))


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `pages` table, with columns `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(input_dir, "pages"))


def read_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `benchmark` table, with columns `item_id` and `text`."""
    return spark.read.parquet(table_path(input_dir, "benchmark"))


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `embeddings` table, with columns `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(table_path(input_dir, "embeddings"))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir) / filename


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def to_utf8(text: ColumnOrName) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Like `to_utf8`, but replace each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text)).cast("binary")


def count_text_bytes(documents_df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return documents_df.agg(zero_if_null(F.sum(F.length(to_utf8("text"))))).first()[0]
