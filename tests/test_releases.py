"""Test handouts and their manifests, and reports on releases from arbitrary clouds."""

from __future__ import annotations

import hashlib
import json
import re
from datetime import date
from pathlib import Path
from random import Random

import pytest

from tests import brute_force
from tests.sample_cloud import OPTIONS, SITES, VM_SITES
from tests.support import (
    assert_same_rows,
    at,
    expected_rows,
    read_table_rows,
    write_tables,
)
from tracekiln import BAREMETAL
from tracekiln.cli import main
from tracekiln.formats import INSTANCE_COLUMNS
from tracekiln.jobs.handout import CorruptReleaseError, publish_handout, verify_handout
from tracekiln.jobs.output import Output
from tracekiln.jobs.reports import check_linkage
from tracekiln.quality.linkage import FIELDS, linkage_risk
from tracekiln.quality.logs import AUDIT_TABLES

JULY = date(2024, 7, 1)
SITE_RENAMES = {"vm_east": "007", "metal_north": "1.50", "metal_south": "a:b"}


def test_handout_verification_detects_modified_or_missing_traces(
    spark, odd_dir, tmp_path
):
    base = tmp_path / "out"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    sites = VM_SITES | {"unused": BAREMETAL}
    entries = publish_handout(
        spark, odd_dir, sites, Output(str(base)), JULY, OPTIONS
    ).collect()
    assert set(checkpoint_dir.iterdir()) == existing_checkpoints

    rows = expected_rows(odd_dir, "instance_trace_vm")
    lines = [brute_force.instance_line(row, "csv", False).encode() for row in rows]
    checksum = (
        sum(int(hashlib.sha256(line).hexdigest()[:12], 16) for line in lines) % 2**48
    )
    (counts,) = (
        row
        for row in expected_rows(odd_dir, "extraction_counts")
        if row[0] == "vm_east"
    )
    path = "vm_east_cloud_trace_2024_07_01/vm_east_instance_events.csv"
    totals = (len(lines), sum(map(len, lines)), checksum, counts[2], counts[4])
    assert tuple(entries[0]) == ("vm_east", "instance", path, *totals)
    assert [entry[3:] for entry in entries[2:]] == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, None, None),
    ]
    manifest = json.loads((base / path).with_name("manifest.json").read_text())
    assert manifest == [entry.asDict() for entry in entries[:2]]
    assert {part.suffix for part in base.rglob("part-*")} == {".csv"}
    assert verify_handout(spark, str(base), JULY) == sorted(sites)

    assert (
        main(f"import-release --input {base} --output {tmp_path}/tables".split()) == 0
    )
    imported = read_table_rows(tmp_path / "tables", "instance_events")
    assert sorted(row["record_no"] for row in imported) == list(range(1, len(rows) + 1))
    # In CSV, the string "None" is indistinguishable from null.
    published = ([None if cell == "None" else cell for cell in row] for row in rows)
    assert_same_rows(
        ([row[name] for name in INSTANCE_COLUMNS] for row in imported), published
    )

    part = min((base / path).glob("part-*"))
    part.write_bytes(part.read_bytes().replace(b"Success", b"Failure", 1))
    with pytest.raises(CorruptReleaseError, match="differs from its manifest"):
        verify_handout(spark, str(base), JULY)
    part.write_bytes(part.read_bytes() + b"one,cell too few")
    with pytest.raises(CorruptReleaseError, match="not well-formed"):
        verify_handout(spark, str(base), JULY)
    (base / path).rename(tmp_path / "elsewhere")
    with pytest.raises(CorruptReleaseError, match="is missing"):
        verify_handout(spark, str(base), JULY)


def test_reports_support_arbitrary_site_names(spark, odd_dir, tmp_path):
    logs = {
        name: [
            row | {"site": SITE_RENAMES[row["site"]]}
            for row in read_table_rows(odd_dir, name)
            if row["site"] in SITE_RENAMES
        ]
        for name in AUDIT_TABLES
    }
    sites = " ".join(f"{SITE_RENAMES[site]}={kind}" for site, kind in SITES.items())
    # The salt is a dummy value for this test.
    cloud_args = f"--input {write_tables(tmp_path / 'logs', **logs)} --sites {sites} --salt thyme"
    for command in [
        f"release {cloud_args} --output {tmp_path}/release --run-date {JULY}",
        f"report --input {tmp_path}/release --output {tmp_path} --run-date {JULY}",
        f"query extraction_counts {cloud_args} --output {tmp_path}",
    ]:
        assert main(command.split()) == 0

    report = [
        tuple(row.values()) for row in read_table_rows(tmp_path, "monthly_report")
    ]
    expected = expected_rows(odd_dir, "monthly_cloud_report")
    assert_same_rows(
        [(*row[:7], *row[8:]) for row in report],
        [(SITE_RENAMES[site], *row[:6], *row[7:]) for site, *row in expected],
    )
    assert {row[7] for row in report} & {row[7] for row in expected} <= {None}
    assert_same_rows(
        map(dict.values, read_table_rows(tmp_path, "extraction_counts")),
        [
            (SITE_RENAMES[site], *row)
            for site, *row in expected_rows(odd_dir, "extraction_counts")
        ],
    )


def test_linkage_risk_matches_pairwise_comparison(spark):
    rng = Random(1)

    def make_release(salt: str) -> list[tuple]:
        """Generate rows with null times, shared fingerprints, empty masked IDs and duplicates."""
        rows = []
        for step in rng.choices(range(150), k=200):
            fingerprint = (
                ["build", "stop", None][step % 3],
                at(step) if step % 7 else None,
                at(step // 6),
            )
            raw_ids = (
                step // size + (rng.random() < 0.1) for size in (3, 4, 20, 50, 2)
            )
            rows.append(
                (
                    *fingerprint,
                    *(
                        f"{salt}{raw_id}" if raw_id % 9 != 1 else ""
                        for raw_id in raw_ids
                    ),
                )
            )
        return rows

    def get_fingerprints(rows: list[tuple], field: int, mask: str) -> set[tuple]:
        candidates = {row[:3] for row in rows if row[field] == mask}
        return {
            key
            for key in candidates
            if len({row[3] for row in rows if row[:3] == key}) == 1
        }

    old = make_release("old")
    new = make_release("new")
    expected = []
    for field, name in enumerate(FIELDS, 3):
        old_masks, new_masks = (
            {row[field] for row in rows} - {""} for rows in (old, new)
        )
        match_counts = {
            (n, o): len(
                get_fingerprints(new, field, n) & get_fingerprints(old, field, o)
            )
            for n in new_masks
            for o in old_masks
        }
        for mask in new_masks:
            best = min(
                old_masks,
                key=lambda other, mask=mask: (-match_counts[mask, other], other),
            )
            count = match_counts[mask, best]
            competing_counts = [
                n
                for pair, n in match_counts.items()
                if (pair[0] == mask) != (pair[1] == best)
            ]
            expected.append(
                (
                    name,
                    mask,
                    best if count else None,
                    count,
                    count > max(competing_counts),
                )
            )
    assert {row[4] for row in expected} == {True, False} and None in {
        row[2] for row in expected
    }

    schema = "event string, start_time timestamp_ntz, finish_time timestamp_ntz, "
    schema += ", ".join(f"{name} string" for name in FIELDS)
    trace_dfs = (spark.createDataFrame(rows, schema) for rows in (old, new * 2))
    assert_same_rows(linkage_risk(*trace_dfs), expected)


def test_salt_rotation_alone_does_not_prevent_linkage(spark, data_dir, tmp_path):
    for name in ("old", "new"):
        command = f"instance-trace --source cells --input {data_dir} --output {tmp_path}/{name}"
        assert main(command.split()) == 0
    trace_args = f"--earlier {tmp_path}/old --input {tmp_path}/new"
    assert main(f"linkage {trace_args} --output {tmp_path}/private".split()) == 0
    risks = read_table_rows(tmp_path / "private", "linkage_risk")
    assert sum(row["linked"] for row in risks) > 0.95 * len(risks)
    assert all(row["new_mask"] != row["old_mask"] for row in risks)
    with pytest.raises(ValueError, match="must lie outside"):
        check_linkage(
            spark, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/new/checks"
        )


def test_fingerprint_shuffle_key_excludes_masked_ids(spark, stored_plans):
    def make_release(salt: str):
        """Build a trace of one synthetic instance whose first event appears on two hosts."""
        events = [(0, "a"), (0, "b"), (1, "a"), (2, "a")]
        rows = [
            ("build", at(0), at(hour), *[salt] * 4, salt + host)
            for hour, host in events
        ]
        return spark.createDataFrame(
            rows, ["event", "start_time", "finish_time", *FIELDS]
        )

    expected = [(name, "new", "old", 3, True) for name in FIELDS[:4]]
    expected += [("host", "newa", "olda", 3, True), ("host", "newb", "olda", 1, False)]
    assert_same_rows(linkage_risk(make_release("old"), make_release("new")), expected)
    assert not re.search(r"hashpartitioning\(mark#\d+, [a-z]", "".join(stored_plans))
