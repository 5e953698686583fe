"""Tests that the CLI dispatches to every job with the correct arguments."""

from __future__ import annotations

import json
import re

import pytest

from tests import brute_force
from tests.support import expected_rows, read_part_files, read_table_rows
from tracekiln.catalog import named_queries
from tracekiln.cli import main
from tracekiln.incremental.instance_state import InstanceStateTable
from tracekiln.storage.store import Store
from tracekiln.streaming.sessions import SESSIONS

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> int:
    return main(command.split())


def test_instance_trace_then_flavors(odd_dir, tmp_path, capsys):
    (tmp_path / "secret").write_text("--salt\npepper\n")
    period_args = "--start 2024-02-01 --end 2024-04-30T23:59:59"
    io_args = f"--input {odd_dir} --sites vm_east --output {tmp_path}/out"
    assert (
        run(f"instance-trace {io_args} --format jsonl {period_args} @{tmp_path}/secret")
        == 0
    )
    lines = "".join(read_part_files(tmp_path / "out")).splitlines()
    expected = sorted(row[0] for row in expected_rows(odd_dir, "instance_trace_period"))
    assert sorted(json.loads(line)["INSTANCE_UUID"] for line in lines) == expected

    assert (
        run(f"flavors --input {tmp_path}/out/instance_events --flavor mini 1 512 1")
        == 0
    )
    assert "mini" in capsys.readouterr().out


@pytest.fixture
def backup_files(odd_dir, tmp_path) -> list[dict]:
    """Write one series of dumps to the `backups` folder and return their records."""
    (tmp_path / "backups").mkdir()
    files = [
        file
        for file in read_table_rows(odd_dir, "dump_files")
        if file["backup_dir"] == "vm/a"
    ]
    for file in files:
        (tmp_path / "backups" / file["file_name"]).write_bytes(file["content"])
    return files


def test_machine_trace_from_backup_folders(backup_files, tmp_path):
    io_args = f"--source backups --input {tmp_path}/backups --output {tmp_path}/out"
    assert (
        run(f"machine-trace {io_args} --mask-method none --cells nova --rack-group 0")
        == 0
    )
    text = "".join(read_part_files(tmp_path / "out"))
    nodes = brute_force.hypervisor_snapshots(brute_force.read_dumps(backup_files))
    created_hosts = {row[6] for row in nodes if row[3] == "nova" and row[8]}
    assert set(re.findall(",([^,]+),CREATE,", text)) == created_hosts
    assert set(re.findall(r"'rack': (\d+)", text)) == {"0"}


def test_update_and_stream(spark, odd_dir, tmp_path):
    assert (
        run(
            f"update instance-state --input {odd_dir} --store {tmp_path}/a --delivery one"
        )
        == 0
    )
    state_df = InstanceStateTable(Store(spark, tmp_path / "a")).state()
    assert state_df.count() == len(expected_rows(odd_dir, "instance_states"))

    assert run(f"stream user-sessions --input {odd_dir} --store {tmp_path}/b") == 0
    sessions_df = Store(spark, tmp_path / "b").read(SESSIONS)
    assert sessions_df.count() == len(expected_rows(odd_dir, "stream_user_sessions"))


@pytest.mark.usefixtures("backup_files")
@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "instance-trace --source cells --cells nova {tables} {out}",
            "instance_events",
        ),
        (
            "instance-trace --source api --instance-type baremetal {tables} {out}",
            "instance_events",
        ),
        (
            "machine-trace --sites metal_north=baremetal --all-changes {tables} {out}",
            "*/site=*",
        ),
        (
            "machine-trace --source backup-table --format jsonl {tables} {out}",
            "machine_events",
        ),
        (
            "release --sites vm_east --traces machine --gzip {tables} {out}",
            "site=vm_east/*/*",
        ),
        ("stitched-trace --sites vm_east {tables} {out}", "machine_events"),
        ("extract-dumps {backups} {out}", "dump_totals.parquet"),
        (
            "load-log audit_baremetal.nodes {tables} {out}",
            "audit_baremetal_nodes_typed.parquet",
        ),
        ("validate {tables} {out}", "audit_log_validation.parquet"),
        (
            "update instance-trace --delivery a --sites vm_east {tables} {store}",
            "batches/*/trace",
        ),
        ("update backup-trace --delivery a {backups} {store}", "batches/*/trace"),
        (
            "stream machine-trace --sites vm_east {tables} {store}",
            "batches/*/machine_trace",
        ),
    ],
)
def test_command_writes_output(odd_dir, tmp_path, command, written):
    placeholders = {
        "tables": f"--input {odd_dir}",
        "backups": f"--input {tmp_path}/backups",
        "out": f"--output {tmp_path}/out",
        "store": f"--store {tmp_path}/out --salt pepper",
    }
    assert run(command.format(**placeholders)) == 0
    assert any(part.stat().st_size for part in tmp_path.glob(f"out/{written}/part-*"))


def test_queries(odd_dir, tmp_path, capsys):
    assert run("list-queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    assert run(f"query cell_instance_counts --input {odd_dir} --output {tmp_path}") == 0
    assert len(read_table_rows(tmp_path, "cell_instance_counts")) == 3


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("instance-trace --sites a --start yesterday", "start is not an ISO 8601 time"),
        ("instance-trace", "--sites"),
        ("release --sites a=container", "unknown instance type"),
        ("validate", "audit_instances is missing"),
        ("query nonsense", "unknown query"),
        ("query rack_outages", "at least one site"),
        ("query instance_trace_period --sites a", "needs the date period_start"),
        (
            "machine-trace --sites a=baremetal --rack-property rack",
            "unknown rack property",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(tmp_path, capsys, arguments, message):
    assert run(f"{arguments} --input {tmp_path} --output {tmp_path}/out") == 1
    assert message in capsys.readouterr().err
