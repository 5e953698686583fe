"""Read a single site's audit log export, which is ordered but has no site or position column."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.times import (
    UNIX_EPOCH,
    naive_timestamp,
    add_seconds,
    timestamp_literal,
)

_ROW_INDEX_BITS = 40
# Spark formats file URIs inconsistently, as either file:/ or file:///.
_SCHEME = r"^\w+:/+"


def read_site_export(spark: SparkSession, site: str, path: str) -> DataFrame:
    """Read a site export into the combined schema. Multiple files are ordered by path."""
    raw_df = spark.read.parquet(path)
    file_col = F.regexp_replace("_metadata.file_path", _SCHEME, "").alias("file")
    df = raw_df.select("*", file_col, "_metadata.row_index")
    position = F.col("row_index")

    files = sorted(re.sub(_SCHEME, "", uri) for uri in raw_df.inputFiles())
    if len(files) > 1:
        file_numbers = pa.table({"file": files, "file_number": range(len(files))})
        df = df.join(spark.createDataFrame(file_numbers), "file")
        position += F.shiftleft("file_number", _ROW_INDEX_BITS)
    return df.select(
        position.alias("audit_id"),
        F.lit(site).alias("site"),
        "audit_event_type",
        _change_time(dict(raw_df.dtypes)["audit_changed_at"]).alias("audit_changed_at"),
        F.col("data").cast("string"),
    )


def _change_time(source_type: str) -> Column:
    """Normalize `audit_changed_at` (naive timestamp, string or UTC instant) to a naive timestamp."""
    changed_at = F.col("audit_changed_at")
    if source_type == "timestamp":
        epoch_seconds = F.unix_micros(changed_at).cast("decimal(18,0)") / 1_000_000
        return add_seconds(timestamp_literal(UNIX_EPOCH), epoch_seconds)
    return naive_timestamp(changed_at) if source_type == "string" else changed_at
