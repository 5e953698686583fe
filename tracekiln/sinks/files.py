"""Writes records as sorted text files."""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import CSV, JSONL
from tracekiln.sinks import part_writer
from tracekiln.sinks.records import Records
from tracekiln.storage.files import Location, ManagedFolder, join

cloudpickle.register_pickle_by_value(part_writer)


def write_records(
    records: Records, path: str, partitions: DataFrame | None = None, gzip: bool = False
) -> None:
    """Write records to `part-*.csv` or `part-*.jsonl` files, sorted when read in file name order.

    Args:
        records: the records to write. Sorting scans the rows twice, so materialize them first.
        path: the output directory, which must hold no earlier output of these records. Use
            `staged` to overwrite.
        partitions: one row per partition directory, such as `site=...`, with string columns that
            also exist in the records. Empty partitions still get a file.
        gzip: whether to compress each file.

    Spark's CSV writer would convert a line feed inside a field to CRLF, and its text writer only
    supports the `.txt` extension. Instead, Spark sorts and serializes the records, and each task
    streams its rows to its own files. The driver never handles part files. Every CSV part file
    includes the header.
    """
    spark = records.rows.sparkSession
    if partitions is None:
        partitions = spark.range(1, numPartitions=1).select()
    file_format, line_sep = (CSV, "\r\n") if records.header else (JSONL, "\n")
    # Use the input partition ID as the final tiebreaker so duplicates can be split across tasks.
    df = records.rows.withColumn("_origin", F.spark_partition_id())
    text = F.when(F.col("_origin").isNotNull(), F.concat(records.line, F.lit(line_sep)))
    sorted_lines = (
        df.unionByName(partitions, allowMissingColumns=True)
        .orderBy(*partitions.columns, *records.order, "_origin")
        .select(
            F.concat_ws("\0", *partitions.columns).alias("labels"),
            text.otherwise("").cast("binary").alias("text"),
        )
    )

    attempts_dir = ManagedFolder(spark, join(path, f"_attempts-{uuid.uuid4().hex}"))
    writer = part_writer.PartWriter(
        Location(spark, path).uri(),
        attempts_dir.uri(),
        tuple(partitions.columns),
        header=records.header + line_sep if records.header else "",
        ending=f".{file_format}.gz" if gzip else f".{file_format}",
    )
    try:
        sorted_lines.mapInArrow(writer.write, "nothing int").collect()
    finally:
        attempts_dir.remove()
