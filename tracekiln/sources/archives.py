"""Decompress a large gzip file or zip member in parallel.

Each task traces one range of the compressed bytes (see `deflate_blocks`). Only a size and a few
kilobytes per range are then shuffled by stream to compute each range's output offset and sliding
window. A second pass writes an uncompressed copy to scratch space, which readers can split like
any uncompressed file.

A copy is valid only if its length and checksum match those recorded in the archive. Anything else
falls back to a sequential read in a single task, which also distinguishes a corrupt file from one
with several concatenated streams.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.sources import archive_reader, deflate_blocks
from tracekiln.storage.task_files import PLAIN_COPY_TYPE, map_file_partitions
from tracekiln.storage.workspace import (
    materialize,
    materialize_with_metric,
    create_scratch_dir,
)

cloudpickle.register_pickle_by_value(archive_reader)
cloudpickle.register_pickle_by_value(deflate_blocks)

# Splitting inflates a stream three times, so it only pays off if a straggler task would cost more.
_MAX_SHARES_IN_ONE = 3
_STREAM_SCHEMA = (
    "path string, archive string, begin long, end long, crc long, length long"
)
_TRACED_SCHEMA = f"{_STREAM_SCHEMA}, first long, size long"
_COPY_SCHEMA = f"path string, copy {PLAIN_COPY_TYPE}"


def max_unsplit_bytes(spark: SparkSession, total_bytes: int, range_bytes: int) -> int:
    """Return the largest gzip file size to read in one task, given `total_bytes` of input."""
    return _MAX_SHARES_IN_ONE * max(
        total_bytes // spark.sparkContext.defaultParallelism, range_bytes
    )


def decompress_gzip_files(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Return the `path` and uncompressed `copy` of each valid single-stream gzip file."""
    streams_df = map_file_partitions(
        files_df.select("path").distinct(), archive_reader.gzip_streams, _STREAM_SCHEMA
    )
    return _inflate(streams_df, range_bytes)


def list_zip_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per zip member, with a `path` of the form `<archive>/<member>`.

    As in a directory listing, names starting with a dot or an underscore are skipped as hidden.
    """
    paths_df = archives_df.select("path").repartition(_default_parallelism(archives_df))
    members_df = map_file_partitions(
        paths_df, archive_reader.zip_streams, _STREAM_SCHEMA
    )
    return materialize(
        members_df.where(~F.substr("path", F.length("archive") + 1).rlike("/[._]"))
    )


def extract_zip_members(members_df: DataFrame, range_bytes: int) -> DataFrame:
    """Extract the members from `list_zip_members`, adding the uncompressed `copy` to each row."""
    split_copies_df = _inflate(
        members_df.where(F.col("end") - F.col("begin") > range_bytes), range_bytes
    )
    remaining_df = members_df.join(split_copies_df, "path", "left_anti").repartition(
        _default_parallelism(members_df)
    )
    scratch = create_scratch_dir(members_df.sparkSession, "unpacked")
    unsplit_copies_df = map_file_partitions(
        remaining_df,
        partial(archive_reader.save_members, scratch, range_bytes),
        _COPY_SCHEMA,
    )
    return members_df.join(
        materialize(unsplit_copies_df.unionByName(split_copies_df)), "path"
    )


def _inflate(streams_df: DataFrame, range_bytes: int) -> DataFrame:
    """Decompress streams in parallel and materialize the `path` and `copy` of the valid ones."""
    starts = F.explode(F.sequence("begin", F.col("end") - 1, F.lit(range_bytes)))
    ranges_df = streams_df.where(F.col("begin") < F.col("end")).withColumn(
        "start", starts
    )
    ranges_df = ranges_df.withColumn(
        "stop", F.least(F.col("start") + range_bytes, "end")
    )
    ranges_df, num_ranges = materialize_with_metric(ranges_df, F.count("*"))
    num_partitions = max(min(num_ranges, 8 * _default_parallelism(streams_df)), 1)
    ranges_df = ranges_df.repartition(num_partitions)
    traced_df = map_file_partitions(
        ranges_df, archive_reader.trace, f"{_TRACED_SCHEMA}, origins binary"
    )

    stream_window = Window.partitionBy("path")
    preceding_window = stream_window.orderBy("first").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = traced_df.withColumns(
        {
            "offset": zero_if_null(F.sum("size").over(preceding_window)),
            "total": F.sum("size").over(stream_window),
            "is_whole": F.bool_and(all_not_null("size")).over(stream_window),
        }
    )
    # Gzip records only the low 32 bits of the uncompressed length.
    valid_length_df = offsets_df.where(
        F.col("is_whole") & ((F.col("total") - F.col("length")) % 2**32 == 0)
    )
    with_windows_df = map_file_partitions(
        valid_length_df.sortWithinPartitions("path", "first"),
        archive_reader.hand_on_windows,
        f"{_TRACED_SCHEMA}, offset long, total long, window binary",
    )

    scratch = create_scratch_dir(streams_df.sparkSession, "unpacked")
    saved_df = map_file_partitions(
        materialize(with_windows_df).repartition(num_partitions),
        partial(archive_reader.save_ranges, scratch, range_bytes),
        f"{_COPY_SCHEMA}, crc long, share long",
    )
    crc_matches = F.bool_and(all_not_null("share")) & (
        F.bit_xor("share") == F.first("crc")
    )
    crc_checks_df = saved_df.groupBy("path", "copy").agg(crc_matches.alias("is_sound"))
    return materialize(crc_checks_df.where("is_sound").select("path", "copy"))


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
