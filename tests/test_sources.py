"""Tests that source readers produce consistent tables and reject invalid input."""

from __future__ import annotations

import json
import os
import uuid
from datetime import UTC
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.sample_cloud import OPTIONS
from tests.support import assert_same_rows, at, expected_rows, read_table_rows
from tracekiln import BAREMETAL, VM
from tracekiln.cloud import Cloud
from tracekiln.formats import FLAT_SIZE_HEADER, INSTANCE_HEADER
from tracekiln.plans.instances import build_api_trace
from tracekiln.quality.logs import read_validated_logs
from tracekiln.sources import audit, dump_reader
from tracekiln.sources.api import read_api_responses
from tracekiln.sources.published import read_instance_traces

FLAT_HEADER = ",".join([*INSTANCE_HEADER.values(), *FLAT_SIZE_HEADER.values()])
PACKED_HEADER = ",".join([*INSTANCE_HEADER.values(), "PROPERTIES"])
CELLS_BEFORE_SIZE = "i,None,None,None,2024-01-01T00:00:00,1.5,None,,n,u,p,h"


def export_per_site(data_dir: str, output_dir: Path) -> str:
    """Write the audit logs as per-site database exports, each with a different timestamp type."""
    timestamp_converters = {
        "vm_east": lambda time: time.isoformat() + "+02:00",
        "metal_north": lambda time: time.replace(tzinfo=UTC),
        "metal_south": lambda time: time,
    }
    for log in audit.ALL_LOGS.values():
        rows = sorted(
            read_table_rows(data_dir, log.table), key=lambda row: row["audit_id"]
        )
        for site, convert_timestamp in timestamp_converters.items():
            table = pa.Table.from_pylist(
                [
                    row
                    | {"audit_changed_at": convert_timestamp(row["audit_changed_at"])}
                    for row in rows
                    if row["site"] == site
                    and row.get("source_table") == log.source_table
                ]
            )
            if table.num_rows:
                table = table.select(["audit_event_type", "audit_changed_at", "data"])
                path = output_dir / site / log.export_name
                partitions = {
                    path / "day=1/a b.parquet": table[:20],
                    path / "day=2/a b.parquet": table[20:],
                }
                for file, partition in (
                    partitions if site == "vm_east" else {path: table}
                ).items():
                    file.parent.mkdir(parents=True, exist_ok=True)
                    pq.write_table(partition, file)
    return str(output_dir)


def test_per_site_exports_produce_expected_traces(spark, odd_dir, tmp_path):
    cloud = Cloud(spark, export_per_site(odd_dir, tmp_path))
    assert_same_rows(
        cloud.instance_trace(), expected_rows(odd_dir, "site_instance_traces")
    )
    assert_same_rows(
        cloud.machine_trace(VM).drop("site"), expected_rows(odd_dir, "machine_trace_vm")
    )
    assert_same_rows(
        cloud.machine_trace(BAREMETAL),
        expected_rows(odd_dir, "machine_trace_baremetal"),
    )
    with pytest.raises(
        FileNotFoundError, match="nowhere/openstack_audit.audit_nova_services"
    ):
        audit.AuditFolder(spark, cloud.folder, ["vm_east", "nowhere"]).raw(
            audit.SERVICES
        )


def test_errors_identify_missing_logs_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="audit_instances"):
        read_validated_logs(spark, str(tmp_path))
    pq.write_table(
        pa.table({"audit_id": [1], "site": ["a"]}), tmp_path / "audit_instances.parquet"
    )
    with pytest.raises(
        ValueError, match="audit_instances lacks the columns audit_event_type"
    ):
        read_validated_logs(spark, str(tmp_path))


def test_reads_api_responses_from_json_lines(spark, odd_dir, tmp_path):
    for name in ("api_servers", "api_action_details"):
        (tmp_path / f"{name}.jsonl").write_text(
            "\n".join(map(json.dumps, read_table_rows(odd_dir, name)))
        )
    trace = build_api_trace(*read_api_responses(spark, str(tmp_path)), OPTIONS)
    assert_same_rows(trace, expected_rows(odd_dir, "instance_trace_api"))
    active_servers, _ = read_api_responses(spark, str(tmp_path), include_deleted=False)
    assert active_servers.count() == sum(
        not row["deleted"] for row in read_table_rows(odd_dir, "api_servers")
    )


def test_read_dumps_raises_on_missing_file(tmp_path):
    missing_file = {
        "backup_dir": "a",
        "file_name": "gone.sql",
        "folder_uri": tmp_path.as_uri(),
    }
    with pytest.raises(FileNotFoundError):
        list(
            dump_reader.read_dumps(
                [
                    pa.RecordBatch.from_pylist(
                        [missing_file], dump_reader.LISTING_SCHEMA
                    )
                ],
                None,
            )
        )


def test_detects_layout_of_each_file_from_header(spark, tmp_path):
    properties = "\"{'memory_mb': 512, 'root_gb': None, 'vcpus': 1}\""
    (tmp_path / "new one.csv").write_text(
        f"{PACKED_HEADER}\r\n{CELLS_BEFORE_SIZE},{properties}\r\n"
    )
    (tmp_path / "old.csv").write_text(
        f"{FLAT_HEADER}\n{CELLS_BEFORE_SIZE},1,512.0,None\n"
    )
    row = (
        "i",
        None,
        None,
        None,
        at(0),
        1.5,
        None,
        "",
        "n",
        "u",
        "p",
        "h",
        512,
        None,
        1,
    )
    assert_same_rows(
        read_instance_traces(spark, str(tmp_path)), [("csv", *row), ("flat", *row)]
    )
    assert_same_rows(
        read_instance_traces(spark, str(tmp_path / "old.csv")), [("flat", *row)]
    )


def test_reads_mixed_layout_partitions_without_driver_file_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("tracekiln.storage.files.Location.head")
    flat_csv = f"{FLAT_HEADER}\n{CELLS_BEFORE_SIZE},1,2,3\n"
    json_line = '{"INSTANCE_UUID": "j"}\n\n'
    files = {
        "site=007/part-0.csv": flat_csv,
        "site=007/part-1.txt": json_line,
        "site=a%2Fb+c/deeper/year=2024/a b.jsonl": json_line * 2,
        "site=empty/part-0.csv": "",
        "loose": flat_csv,
    }
    for name, text in files.items():
        (tmp_path / "all=x" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "all=x" / name).write_text(text)
    actual = read_instance_traces(spark, str(tmp_path / "all=x")).select(
        "layout", "site", "year"
    )
    expected = [("flat", "007", None), ("jsonl", "007", None), ("flat", None, None)]
    assert_same_rows(actual, expected + [("jsonl", "a/b+c", "2024")] * 2)


def test_unknown_headers_are_rejected(spark, tmp_path):
    (tmp_path / "part-0").write_text(f"{FLAT_HEADER}\n{CELLS_BEFORE_SIZE},1,2,3\n")
    (tmp_path / "part-1").write_text(
        f"{FLAT_HEADER.replace('EVENT', 'STEP')}\n{CELLS_BEFORE_SIZE},1,2,3\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_instance_traces(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="unknown header"):
        read_instance_traces(spark, str(tmp_path / "part-1"))
