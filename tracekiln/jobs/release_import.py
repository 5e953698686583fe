"""Import a release from its distribution format into typed tables.

Each trace is named `<site>_<instance or machine>_events.csv` and may be anywhere under the release
folder, as either a single file of any size or a folder of part files. Each file is read in
parallel, and `record_no` stores each record's position so the published order can be restored.

Zip archives are treated as folders, and each member is extracted in parallel. If a trace also
exists outside an archive, that copy takes precedence.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.formats import CSV_COLUMNS, INSTANCE, MACHINE
from tracekiln.functions.columns import zero_if_null
from tracekiln.sinks.tables import write_table
from tracekiln.sources.archives import extract_zip_members, list_zip_members
from tracekiln.sources.published import parse_csv_records
from tracekiln.sources.ranges import list_files, range_bytes, read_csv
from tracekiln.storage.workspace import run_concurrently, temporary_workspace

_TRACE_FILE_PATTERN = (
    r"\A(.*/([^/]+)_(instance|machine)_events\.csv)(?:/part-[^/]*\.csv)?(?:\.gz)?\z"
)
_TRACE_KEYS = ["site", "trace_type"]


class ImportedRelease(NamedTuple):
    """The stored `instance_events` and `machine_events` tables, partitioned by site.

    Both contain `site`, `record_no`, the typed trace columns and `properties_text`. Instance size
    is split into one column per component. Machine `properties` is an array of key-value pairs,
    or null if the text is flagged as `unreadable`.
    """

    instances: DataFrame
    machines: DataFrame

    def records(self) -> DataFrame:
        """Union both tables, using the finish time as the event time of instance events."""
        column_renames = {"finish_time": "event_time", "finish_sec": "event_time_sec"}
        instances = self.instances.withColumnsRenamed(column_renames).withColumn(
            "trace_type", F.lit(INSTANCE)
        )
        machines = self.machines.withColumn("trace_type", F.lit(MACHINE))
        return instances.unionByName(machines, allowMissingColumns=True).select(
            "site",
            "trace_type",
            "record_no",
            "host",
            "event",
            "event_time",
            "event_time_sec",
            "instance_uuid",
            "start_time",
            "start_sec",
            "event_duration",
            "result",
            "instance_name",
            "user_id",
            "project_id",
            F.col("properties_text").alias("properties"),
        )


def import_release(
    spark: SparkSession, source: str, output_folder: str
) -> ImportedRelease:
    """Read the traces under `source` and write them as tables under `output_folder`."""

    def import_trace(trace_type: str) -> DataFrame:
        trace_files = files.where(F.col("trace_type") == trace_type).drop(
            "trace", "trace_type"
        )
        raw_df = read_csv(trace_files, CSV_COLUMNS[trace_type], series=["site"])
        typed_df = parse_csv_records(raw_df, trace_type, "site", "record_no")
        return write_table(typed_df, output_folder, f"{trace_type}_events", "site")

    with temporary_workspace(spark):
        files = _list_trace_files(spark, source)
        return ImportedRelease(
            *run_concurrently(
                lambda: import_trace(INSTANCE), lambda: import_trace(MACHINE)
            )
        )


def _list_trace_files(spark: SparkSession, source: str) -> DataFrame:
    """List all trace files. Archive members are extracted, and `copy` refers to the result."""
    all_files = list_files(spark, [source], recursiveFileLookup="true")
    unarchived_files = _parse_trace_paths(all_files)
    archives = all_files.where(F.col("path").endswith(".zip"))
    if archives.isEmpty():
        _require_single_release(unarchived_files, source)
        return unarchived_files

    members = _parse_trace_paths(list_zip_members(archives)).join(
        unarchived_files, _TRACE_KEYS, "left_anti"
    )
    _require_single_release(
        unarchived_files.unionByName(members, allowMissingColumns=True), source
    )
    compressed_bytes, archive_with_gzip = members.agg(
        zero_if_null(F.sum(F.col("end") - F.col("begin"))),
        F.min(F.when(F.col("path").endswith(".gz"), F.col("archive"))),
    ).first()
    if archive_with_gzip:
        raise ValueError(f"{archive_with_gzip} holds gzip files; unzip it first")
    extracted_files = extract_zip_members(
        members, range_bytes(spark, compressed_bytes)
    ).select(*unarchived_files.columns, "copy")
    return unarchived_files.unionByName(extracted_files, allowMissingColumns=True)


def _parse_trace_paths(files: DataFrame) -> DataFrame:
    capture_groups = {"trace": 1, "site": 2, "trace_type": 3}
    return files.where(F.col("path").rlike(_TRACE_FILE_PATTERN)).withColumns(
        {
            name: F.regexp_extract("path", _TRACE_FILE_PATTERN, group)
            for name, group in capture_groups.items()
        }
    )


def _require_single_release(files: DataFrame, source: str) -> None:
    trace_counts = files.groupBy(*_TRACE_KEYS).agg(F.count_distinct("trace")).collect()
    if not trace_counts:
        raise FileNotFoundError(
            f"{source} holds no files named like <site>_instance_events.csv"
        )
    if duplicate_sites := sorted(
        {site for site, _, count in trace_counts if count > 1}
    ):
        raise ValueError(
            f"{source} holds more than one release of {', '.join(duplicate_sites)}"
        )
