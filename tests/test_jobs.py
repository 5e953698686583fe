"""Test the output files written by the batch jobs."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from tests import brute_force
from tests.sample_cloud import OPTIONS, SALT, SITES, VM_SITES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    expected_rows,
    read_part_files,
    read_table_rows,
)
from tracekiln import VM, TraceOptions
from tracekiln.catalog import resolve_sql_dependencies
from tracekiln.formats import INSTANCE_COLUMNS, INSTANCE_ORDER
from tracekiln.jobs import instance_trace, machine_trace, release
from tracekiln.jobs.output import Output
from tracekiln.sinks.quarantine import UnreadableInputError
from tracekiln.sources.backups import read_files_from_table
from tracekiln.sources.cells import read_cell_extract
from tracekiln.sources.published import read_instance_traces, read_machine_traces

INSTANCE_HEADER = (
    "INSTANCE_UUID,EVENT,START_TIME,START_SEC,FINISH_TIME,FINISH_SEC,EVENT_DURATION,RESULT,"
    "INSTANCE_NAME,USER_ID,PROJECT_ID,HOST_NAME (PHYSICAL),PROPERTIES\r\n"
)
MACHINE_HEADER = "EVENT_TIME,EVENT_TIME_SEC,HOST_NAME (PHYSICAL),EVENT,PROPERTIES\r\n"
JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


@pytest.fixture
def many_files(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def body(folder, header: str) -> str:
    """Assert that every part file starts with the header and return the concatenated records."""
    parts = read_part_files(folder)
    assert parts and all(part.startswith(header) for part in parts)
    return "".join(part.removeprefix(header) for part in parts)


def published_order(row: tuple) -> list:
    values = (row[INSTANCE_COLUMNS.index(name)] for name in INSTANCE_ORDER)
    return [(value is not None, value) for value in values]


@pytest.mark.parametrize(
    ("file_format", "header", "end"),
    [("csv", INSTANCE_HEADER, "\r\n"), ("jsonl", "", "\n")],
    ids=["csv", "jsonl"],
)
def test_instance_files_are_sorted_and_round_trip(
    spark, odd_dir, tmp_path, many_files, file_format, header, end
):
    output = Output(str(tmp_path / "out"), file_format)
    trace = instance_trace.publish_from_audit(spark, odd_dir, SITES, output, OPTIONS)
    expected = expected_rows(odd_dir, "site_instance_traces")
    for site in {row[0] for row in expected}:
        rows = sorted(
            (row[1:] for row in expected if row[0] == site), key=published_order
        )
        lines = (
            brute_force.instance_line(row, file_format, site != "vm_east")
            for row in rows
        )
        partition_dir = tmp_path / f"out/instance_events/site={site}"
        assert body(partition_dir, header) == "".join(line + end for line in lines)
    assert len(read_part_files(output.folder)) > len(SITES)
    assert_same_rows(trace.counts.values(), expected_rows(odd_dir, "extraction_counts"))

    loaded_df = read_instance_traces(spark, output.path("instance")).select(
        "site", *INSTANCE_COLUMNS
    )
    written_df = trace.rows
    if file_format == "csv":
        written_df = written_df.replace("None", None, "result").where(
            "site = 'vm_east'"
        )
        loaded_df = loaded_df.where("site = 'vm_east'")
    assert_same_rows(loaded_df, written_df.collect())


def test_rerun_overwrites_only_its_own_trace(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for cells in (None, ["no such cell"]):
        tables = read_cell_extract(spark, odd_dir, cells)
        instance_trace.publish_from_cells(tables, Output(str(tmp_path)), OPTIONS)
    assert read_part_files(tmp_path) == [INSTANCE_HEADER]
    assert (tmp_path / "notes.txt").exists()


def test_strict_mode_quarantines_unreadable_rows_and_publishes_nothing(
    spark, odd_dir, tmp_path
):
    output = Output(str(tmp_path / "out"), strict=True)
    with pytest.raises(UnreadableInputError):
        instance_trace.publish_from_audit(spark, odd_dir, VM_SITES, output, OPTIONS)
    assert not (tmp_path / "out").exists()
    quarantined = read_table_rows(tmp_path / "out_quarantine", "instance_payloads")
    unreadable_sql = resolve_sql_dependencies(
        """-- Uses: audit_rows
        SELECT log_name, audit_id, site, audit_event_type, audit_changed_at, data FROM audit_rows
        WHERE payload IS NULL AND site = 'vm_east' AND audit_event_type = 'INSERT'
            AND log_name IN ('audit_instances', 'audit_actions', 'audit_action_events')
        """,
        SALT,
    )
    assert_same_rows(
        map(dict.values, quarantined),
        connect_duckdb(odd_dir).sql(unreadable_sql).fetchall(),
    )


def test_job_leaves_only_masked_result_in_checkpoint_dir(spark, odd_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    output = Output(str(tmp_path / "out"))
    trace = machine_trace.publish_from_audit(spark, odd_dir, VM_SITES, output, OPTIONS)
    (new_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    assert_same_rows(spark.read.parquet(str(new_path)), trace.rows[VM].collect())


def test_quarantine_must_be_outside_output_folder(spark, tmp_path):
    output = Output(str(tmp_path), quarantine_folder=str(tmp_path / "x" / ".." / "bad"))
    with pytest.raises(ValueError, match="outside"):
        output.quarantine(spark)


def test_backup_trace_includes_backup_dir_and_reports_skipped_dumps(
    spark, odd_dir, tmp_path
):
    output = Output(str(tmp_path / "out"))
    machine_trace.publish_from_backups(
        read_files_from_table(spark, odd_dir), VM, output, OPTIONS
    )
    dumps = brute_force.read_dumps(read_table_rows(odd_dir, "dump_files"))
    loaded_df = read_machine_traces(spark, output.path("machine"))
    assert_same_rows(
        loaded_df.select("backup_dir", "host", "event_time", "event"),
        [row[:4] for row in brute_force.hypervisor_trace(dumps)],
    )
    skipped = read_table_rows(tmp_path / "out_quarantine", "skipped_dumps")
    reasons = {(row["backup_dir"], row["file_name"]): row["reason"] for row in skipped}
    for dump in dumps:
        if dump.tables is None or dump.folder.startswith("metal"):
            assert reasons[dump.folder, dump.name] == (
                "lacks_tables" if dump.number else "unreadable"
            )


def test_release_overwrites_only_its_site_and_date_partitions(spark, odd_dir, tmp_path):
    base_dir = tmp_path / "releases"

    def publish(sites, run_date, options, *trace_types):
        release.publish_release(
            spark,
            odd_dir,
            sites,
            Output(str(base_dir)),
            run_date,
            options,
            *trace_types,
        )
        partitions = base_dir.glob("site=*/*/*")
        return {
            str(path.relative_to(base_dir)): "".join(read_part_files(path))
            for path in partitions
        }

    first = publish(SITES, JULY, OPTIONS)
    second = publish(VM_SITES, JULY, TraceOptions())
    third = publish(VM_SITES, AUGUST, OPTIONS, ["machine"])
    assert len(first) == 6
    assert all(
        (first[partition] != second[partition]) == ("vm_east" in partition)
        for partition in first
    )
    assert third.items() > second.items() and len(third) == 7

    expected_summary = expected_rows(odd_dir, "publish_site_traces")
    assert_same_rows(
        release.describe_release(spark, str(base_dir), JULY), expected_summary
    )
    run_log = release.read_run_log(spark, str(base_dir), JULY)
    for partition, entry in zip(sorted(first), run_log, strict=True):
        site, _, trace_type = (
            segment.partition("=")[2] for segment in partition.split("/")
        )
        assert entry == json.loads((base_dir / partition / release.RUN_LOG).read_text())
        assert entry["row_count"] == sum(
            r[4] for r in expected_summary if r[:2] == (site, trace_type)
        )
        if trace_type == "instance":
            assert entry["matched"] - entry["skipped"] == entry["row_count"]

    # Both traces from the second run share the same random salt.
    path_prefix = f"{base_dir}/site=vm_east/run_date={JULY}/trace_type="
    instances_df = read_instance_traces(spark, path_prefix + "instance").where(
        "host != ''"
    )
    machines_df = read_machine_traces(spark, path_prefix + "machine")
    assert instances_df.join(machines_df, "host", "left_anti").isEmpty()


def test_compressed_release_contains_sorted_records(
    spark, odd_dir, tmp_path, many_files
):
    output = Output(str(tmp_path / "out"), gzip=True)
    release.publish_release(
        spark, odd_dir, VM_SITES, output, JULY, OPTIONS, ["instance"]
    )
    rows = sorted(expected_rows(odd_dir, "instance_trace_vm"), key=published_order)
    lines = (brute_force.instance_line(row, "csv", False) + "\r\n" for row in rows)
    assert len(list(tmp_path.rglob("part-*.csv.gz"))) > 1
    assert body(tmp_path / "out/site=vm_east", INSTANCE_HEADER) == "".join(lines)
    assert read_instance_traces(spark, output.folder).count() == len(rows)


@pytest.mark.parametrize(
    ("sites", "trace_types", "error"),
    [
        ({"vm_east": "container"}, ["instance"], "unknown instance type"),
        (VM_SITES, ["network"], "unknown trace type"),
        ({}, ["instance"], "at least one site"),
        (VM_SITES, ["machine"], "audit_compute_nodes is missing"),
    ],
)
def test_invalid_release_is_rejected_before_writing(
    spark, tmp_path, sites, trace_types, error
):
    output = Output(str(tmp_path / "out"))
    with pytest.raises((ValueError, FileNotFoundError), match=error):
        release.publish_release(
            spark, str(tmp_path), sites, output, JULY, OPTIONS, trace_types
        )
    assert not list(tmp_path.iterdir())
