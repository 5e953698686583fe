"""Test each named query against its equivalent SQL, or brute force if SQL cannot express it."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Row

from tests import brute_force
from tests.sample_cloud import PROFILE, SALT
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    expected_rows,
    read_table_rows,
    write_tables,
)
from tracekiln.catalog import equivalent_sql, named_queries
from tracekiln.operators.slices import MIN_ROWS_SETTING
from tracekiln.quality.logs import AUDIT_TABLES
from tracekiln.sources.tables import SCHEMAS

QUERIES = named_queries()
SQL = equivalent_sql(SALT)
PREVIOUS_RELEASE = PROFILE.date("previous_release")

DUMP_REFERENCES = {
    "dump_hypervisor_snapshots": brute_force.hypervisor_snapshots,
    "dump_baremetal_snapshots": brute_force.baremetal_snapshots,
    "dump_vanished_hosts": brute_force.vanished_hosts,
    "dump_hypervisor_candidates": brute_force.hypervisor_candidates,
    "dump_baremetal_candidates": brute_force.baremetal_candidates,
    "machine_trace_vm_dumps": brute_force.hypervisor_trace,
    "machine_trace_baremetal_dumps": brute_force.baremetal_trace,
}


EXPORTS = [name for name in QUERIES if name.endswith("_export")]


@pytest.fixture(scope="module")
def running(request, spark, data_dir, odd_dir):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    small_slice_session = spark.newSession()
    small_slice_session.conf.set(MIN_ROWS_SETTING, "2")
    inputs = {"supplied": (spark, data_dir), "odd": (small_slice_session, odd_dir)}

    def run_query(name: str, dataset: str) -> tuple[str, list[Row]]:
        session, folder = inputs[dataset]
        return folder, QUERIES[name](session, folder).collect()

    tests = (item for item in request.session.items if "result" in item.fixturenames)
    cases = [
        (test.callspec.params["name"], test.callspec.params["result"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["supplied", "odd"])
def result(request, running, name) -> tuple[str, list[Row]]:
    """Return (input folder, query rows) for the supplied data or edge-case data in small slices."""
    return running[name, request.param].result()


@pytest.mark.parametrize("name", SQL)
def test_query_matches_equivalent_sql(name, result):
    folder, rows = result
    expected = connect_duckdb(folder).sql(SQL[name])
    assert list(rows[0].asDict()) == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", DUMP_REFERENCES)
def test_dump_query_matches_brute_force(name, result):
    folder, rows = result
    assert rows
    assert_same_rows(
        rows,
        DUMP_REFERENCES[name](
            brute_force.read_dumps(read_table_rows(folder, "dump_files"))
        ),
    )


@pytest.mark.parametrize("name", EXPORTS)
def test_export_matches_python_serialization(name, result):
    folder, rows = result
    trace_type, _, file_format, _ = name.split("_")
    format_line = (
        brute_force.instance_line
        if trace_type == "instance"
        else brute_force.machine_line
    )
    trace_rows = [
        ("vm_east", *row) for row in expected_rows(folder, f"{trace_type}_trace_vm")
    ]
    trace_rows += expected_rows(folder, f"{trace_type}_trace_baremetal")
    assert_same_rows(
        rows,
        [
            (site, format_line(row, file_format, site != "vm_east"))
            for site, *row in trace_rows
        ],
    )


@pytest.mark.parametrize("name", ["dump_audit_reconciliation"])
def test_reconciliation_uses_audit_log_as_of_dump_time(name, result):
    folder, rows = result
    audit_rows = sorted(
        expected_rows(folder, "node_service_asof"), key=lambda row: (row[4], row[0])
    )
    snapshots = brute_force.hypervisor_snapshots(
        brute_force.read_dumps(read_table_rows(folder, "dump_files"))
    )
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for dump, host, capacity in {
        (row[:3], row[6], row[11:14]) for row in snapshots if not row[10]
    }:
        history = [row for row in audit_rows if row[1] == host and row[4] <= dump[2]]
        counts[dump][
            (
                3
                if not history
                else 2 if history[-1][5] else int(history[-1][6:9] != capacity)
            )
        ] += 1
    assert_same_rows(
        rows, [(*dump, *status_counts) for dump, status_counts in counts.items()]
    )


@pytest.mark.parametrize("name", ["machine_trace_stitched"])
def test_stitched_trace_matches_brute_force(name, result):
    folder, rows = result
    site_by_dir = {
        row["backup_dir"]: row["site"]
        for row in read_table_rows(folder, "backup_folders")
    }
    files = {
        (file["backup_dir"], file["file_name"]): file
        for file in read_table_rows(folder, "dump_archive")
        + read_table_rows(folder, "dump_files")
        if site_by_dir.get(file["backup_dir"]) == "vm_east"
    }
    audit_rows = [
        row
        for row in read_table_rows(folder, "audit_compute_nodes")
        if row["site"] == "vm_east"
    ]
    cutover = min(row["audit_changed_at"] for row in audit_rows)
    audit_candidates = expected_rows(folder, "vm_machine_candidates")
    dumps = brute_force.read_dumps(list(files.values()))
    assert {row.source for row in rows} == {"dump", "audit"}
    assert_same_rows(rows, brute_force.stitched_trace(dumps, audit_candidates, cutover))


@pytest.mark.parametrize("name", ["machine_trace_release_diff"])
def test_release_diff_matches_changes_between_traces(name, result, tmp_path):
    folder, rows = result
    previous_logs = {
        log: [
            row
            for row in read_table_rows(folder, log)
            if row["audit_changed_at"] < PREVIOUS_RELEASE
        ]
        for log in AUDIT_TABLES
    }
    old, new = (
        {row[:3]: row[4:] for row in expected_rows(input_dir, "machine_trace_vm")}
        for input_dir in (write_tables(tmp_path, **previous_logs), folder)
    )
    expected = []
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            pairs = zip(old.get(key, [None] * 4), new.get(key, [None] * 4), strict=True)
            expected.append(
                (*key, change_type, *(value for pair in pairs for value in pair))
            )
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "name",
    [
        "publish_site_traces",
        "machine_trace_vm_dumps",
        "audit_log_validation",
        "user_project_communities",
        "stream_unfinished_events",
        "launch_failure_model",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](
        spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))
    ).isEmpty()
