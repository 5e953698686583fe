"""Publish and verify a release for distribution: CSV files with public names, plus a manifest.

    <base>/<site>_cloud_trace_<date>/<site>_<instance or machine>_events.csv/part-*.csv
    <base>/<site>_cloud_trace_<date>/manifest.json

The manifest contains counts and a checksum for each trace. The checksum is a sum of record hashes,
so a copy still verifies after its part files are merged, split or re-sorted. All sites are
committed atomically, and a site's traces and manifest become visible together (`storage.staging`).
"""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.formats import CSV, CSV_COLUMNS, TRACE_TYPES
from tracekiln.functions.columns import zero_if_null
from tracekiln.jobs.output import Output, Trace
from tracekiln.jobs.release import build_traces
from tracekiln.options import Sites, TraceOptions
from tracekiln.sinks.files import write_records
from tracekiln.sources.published import read_csv_records
from tracekiln.sources.range_reader import MALFORMED_CSV_MESSAGE
from tracekiln.storage.files import Location, join
from tracekiln.storage.staging import resolve_base_folder, get_pending_moves, staged
from tracekiln.storage.workspace import run_concurrently, temporary_workspace

MANIFEST = "manifest.json"

_CHECKSUM_DIGITS = 12
_MANIFEST_ENTRY_SCHEMA = (
    "site string, trace_type string, path string, records long, record_bytes long, checksum long, "
    "matched long, skipped long"
)


class CorruptReleaseError(ValueError):
    """Raised when the files of a release do not match its manifest."""


def publish_handout(
    spark: SparkSession,
    source: str,
    sites: Sites,
    output: Output,
    run_date: date,
    options: TraceOptions,
) -> DataFrame:
    """Publish both traces of each site from the audit logs and return the manifest entries."""
    entries = []
    folder_names = [_site_folder(site, run_date) for site in sites]
    with temporary_workspace(spark):
        traces = build_traces(spark, source, sites, output, run_date, options)
        with staged(spark, output.folder, folder_names) as staging_folder:
            staging_output = replace(output, folder=staging_folder)
            for site in sites:
                write_tasks = (
                    partial(_write, trace, site, staging_output, run_date)
                    for trace in traces
                )
                site_entries = run_concurrently(*write_tasks)
                manifest = Location(
                    spark, join(staging_folder, _site_folder(site, run_date), MANIFEST)
                )
                manifest.create(json.dumps(site_entries, indent=2).encode())
                entries += site_entries
    entries_array = F.from_json(
        F.lit(json.dumps(entries)), f"array<struct<{_MANIFEST_ENTRY_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries_array))


def verify_handout(spark: SparkSession, base: str, run_date: date) -> list[str]:
    """Verify each site's files for `run_date` against its manifest and return the site names."""
    folder_suffix = _site_folder("", run_date)
    pending_moves = get_pending_moves(spark, base)
    folder_names = sorted({*Location(spark, base).names(), *pending_moves})
    if not (
        sites := [
            name.removesuffix(folder_suffix)
            for name in folder_names
            if name.endswith(folder_suffix)
        ]
    ):
        raise CorruptReleaseError(f"{base} holds no release of {run_date}")
    for site in sites:
        folder = resolve_base_folder(_site_folder(site, run_date), base, pending_moves)
        manifest = _require_existing_path(
            spark, join(folder, _site_folder(site, run_date), MANIFEST)
        )
        entries = {entry["trace_type"]: entry for entry in json.loads(manifest.read())}
        for trace_type in TRACE_TYPES:
            path = _require_existing_path(
                spark, join(folder, _trace_path(site, run_date, trace_type))
            ).uri()
            actual_totals = _compute_file_totals(spark, path, trace_type)
            if not actual_totals.items() <= entries.get(trace_type, {}).items():
                raise CorruptReleaseError(
                    f"{path} differs from its manifest; it has {actual_totals}"
                )
    return sites


def _write(trace: Trace, site: str, output: Output, run_date: date) -> dict:
    """Write one site's trace and return its manifest entry."""
    records = trace.records(CSV)
    path = _trace_path(site, run_date, trace.trace_type)
    records = replace(records, rows=records.rows.where(F.col("site") == site))
    write_records(records, join(output.folder, path), gzip=output.gzip)
    metadata = {"site": site, "trace_type": trace.trace_type, "path": path}
    return metadata | _compute_totals(records.lines()) | trace.extraction_counts(site)


def _compute_file_totals(
    spark: SparkSession, path: str, trace_type: str
) -> dict[str, int]:
    try:
        with temporary_workspace(spark):
            return _compute_totals(
                read_csv_records(spark, path, CSV_COLUMNS[trace_type])
            )
    except PythonException as error:
        if MALFORMED_CSV_MESSAGE not in str(error):
            raise
        raise CorruptReleaseError(
            f"a file of {path} {MALFORMED_CSV_MESSAGE}"
        ) from error


def _compute_totals(records: DataFrame) -> dict[str, int]:
    hash_prefix = F.substring(F.sha2("line", 256), 1, _CHECKSUM_DIGITS)
    hash_sum = zero_if_null(F.sum(F.conv(hash_prefix, 16, 10).cast("decimal(28, 0)")))
    totals = records.agg(
        F.count("*").alias("records"),
        zero_if_null(F.sum(F.octet_length("line"))).alias("record_bytes"),
        (hash_sum % 16**_CHECKSUM_DIGITS).cast("long").alias("checksum"),
    )
    return totals.first().asDict()


def _require_existing_path(spark: SparkSession, path: str) -> Location:
    if not (location := Location(spark, path)).exists():
        raise CorruptReleaseError(f"{path} is missing")
    return location


def _site_folder(site: str, run_date: date) -> str:
    return f"{site}_cloud_trace_{run_date:%Y_%m_%d}"


def _trace_path(site: str, run_date: date, trace_type: str) -> str:
    return join(_site_folder(site, run_date), f"{site}_{trace_type}_events.csv")
