"""Read large files in byte ranges so that many tasks can process one file in parallel.

A CSV field can contain line breaks, so a task that starts mid-file cannot find a record boundary,
and Spark reads multiline CSV in a single task. This module uses two passes instead. The first
counts the quotes in each range and locates its records for both cases: starting inside or outside a
quoted field. Only these statistics are shuffled by file, where a running quote count determines
which case applies. The second pass parses record-aligned spans. Records are never shuffled, and
record numbers do not depend on how the file is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tracekiln.functions.columns import zero_if_null
from tracekiln.sources import range_reader
from tracekiln.sources.archives import decompress_gzip_files, max_unsplit_bytes
from tracekiln.storage.task_files import PLAIN_COPY_TYPE
from tracekiln.storage.workspace import materialize

cloudpickle.register_pickle_by_value(range_reader)

RANGE_BYTES_SETTING = "spark.tracekiln.rangeBytes"

_MIN_RANGE_BYTES = 1 << 20
_MAX_RANGE_BYTES = 64 << 20
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def range_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the configured range size, or the bytes per core clamped to the size limits."""
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism, _MIN_RANGE_BYTES
    )
    return int(
        spark.conf.get(RANGE_BYTES_SETTING, str(min(bytes_per_core, _MAX_RANGE_BYTES)))
    )


def split_into_ranges(
    files_df: DataFrame, length: Column, range_size: Column
) -> DataFrame:
    """Explode each non-empty file into [`start`, `end`) ranges of at most `range_size` bytes."""
    start_offsets = F.explode(F.sequence(F.lit(0).cast("long"), length - 1, range_size))
    ranges_df = files_df.where(length > 0).withColumn("start", start_offsets)
    return ranges_df.withColumn("end", F.least(F.col("start") + range_size, length))


def list_files(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Return the `path` and `length` of each non-empty file."""
    files_df = spark.read.load(list(paths), "binaryFile", _LISTING_SCHEMA, **options)
    return files_df.select("path", "length")


def read_csv(
    files_df: DataFrame,
    names: Sequence[str],
    series: Sequence[str] = ("path",),
    has_header: bool = True,
) -> DataFrame:
    """Read CSV records as string columns, with `record_no` and any extra `files_df` columns.

    Args:
        files_df: each file's `path` and `length`, and optionally a decompressed `copy` to read
            instead. Large `.gz` files without a copy are decompressed here (see `archives`).
        names: the CSV column names. With `has_header`, each file's header must match them.
        series: the grouping columns for record numbering. Records are numbered from 1 across all
            files in a group, ordered by path.
    """
    spark = files_df.sparkSession
    length = F.col("length")
    if "copy" not in files_df.columns:
        files_df = files_df.withColumn("copy", F.lit(None).cast(PLAIN_COPY_TYPE))
    is_compressed = F.col("path").endswith(".gz") & F.col("copy").isNull()
    total_bytes, file_count, max_compressed_bytes = files_df.agg(
        zero_if_null(F.sum(length)),
        F.count("*"),
        zero_if_null(F.max(F.when(is_compressed, length))),
    ).first()
    range_size = range_bytes(spark, total_bytes)
    if max_compressed_bytes > (
        unsplit_limit := max_unsplit_bytes(spark, total_bytes, range_size)
    ):
        copies_df = decompress_gzip_files(
            files_df.where(is_compressed & (length > unsplit_limit)), range_size
        ).toDF("path", "_new")
        files_df = files_df.join(copies_df, "path", "left").withColumn(
            "copy", F.coalesce("copy", "_new")
        )
        files_df = files_df.withColumn(
            "length", F.coalesce("copy.length", length)
        ).drop("_new")
        (total_bytes,) = files_df.agg(F.sum(length)).first()
    ranges_df = split_into_ranges(
        files_df, length, F.when(is_compressed, length).otherwise(range_size)
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(total_bytes // range_size + file_count, num_cores),
        total_bytes // max(range_size, _MAX_RANGE_BYTES),
        1,
    )
    range_stats_df = ranges_df.repartition(num_partitions).mapInArrow(
        range_reader.survey,
        StructType(
            [*ranges_df.schema, *from_arrow_schema(range_reader.RANGE_STATS_SCHEMA)]
        ),
    )

    passthrough_cols = [
        name for name in files_df.columns if name not in ("path", "length", "copy")
    ]
    spans_df = materialize(
        _spans(
            range_stats_df, series, has_header, F.struct("length", *passthrough_cols)
        )
    )
    csv_fields = (StructField(name, StringType()) for name in names)
    records_df = spans_df.repartition(num_partitions).mapInArrow(
        partial(range_reader.parse, names=list(names), has_header=has_header),
        StructType(
            [
                spans_df.schema["labels"],
                StructField("record_no", LongType()),
                *csv_fields,
            ]
        ),
    )
    return records_df.withColumns(
        {name: F.col("labels")[name] for name in passthrough_cols}
    ).drop("labels")


def _spans(
    range_stats_df: DataFrame, series: Sequence[str], has_header: bool, labels: Column
) -> DataFrame:
    """Align byte ranges to record boundaries.

    Each span runs from one range's first record to the next range's first record. `records` is its
    record count, and `before` is the number of preceding data records in its `series` group.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    frame_start = Window.unboundedPreceding
    series_window = (
        Window.partitionBy(*series)
        .orderBy("path", "start")
        .rowsBetween(frame_start, -1)
    )
    parity = (
        zero_if_null(F.sum("quotes").over(file_window.rowsBetween(frame_start, -1))) % 2
    ).cast("int")
    header_rows = (F.col("opens_file") & has_header).cast("long")
    return (
        range_stats_df.withColumns(
            {"records": F.get("counts", parity), "first": F.get("firsts", parity)}
        )
        .where(F.col("records") > 0)
        .withColumn("end", F.coalesce(F.lead("first").over(file_window), "length"))
        .withColumn("opens_file", F.row_number().over(file_window) == 1)
        .select(
            "path",
            "copy",
            F.col("first").alias("start"),
            "end",
            "records",
            "opens_file",
            zero_if_null(
                F.sum(F.col("records") - header_rows).over(series_window)
            ).alias("before"),
            labels.alias("labels"),
        )
    )
