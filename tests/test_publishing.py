"""Test that tasks name their own part files and that publishing is atomic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import count
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tests.support import read_part_files
from tracekiln import VM, TraceOptions
from tracekiln.formats import CSV, CSV_COLUMNS, TRACE_TYPES
from tracekiln.jobs import release
from tracekiln.jobs.output import Output
from tracekiln.sinks.part_writer import PartWriter
from tracekiln.sinks.records import Records
from tracekiln.storage.files import Location
from tracekiln.storage.staging import get_pending_moves

JULY = date(2024, 7, 1)
SITES = {"east": VM, "a,b} ü/*": VM}


@dataclass
class FakeTrace:
    """A test double for a computed trace, with arbitrary text as its records."""

    rows: DataFrame
    line: Column
    trace_type: str = "instance"

    def records(self, file_format: str) -> Records:
        header = ",".join(CSV_COLUMNS[self.trace_type]) if file_format == CSV else None
        return Records(self.rows, self.line, ["id"], header)

    def extraction_counts(self, site: str) -> dict:
        return {}


@pytest.mark.parametrize("gzip", [False, True])
@pytest.mark.parametrize("file_format", ["csv", "jsonl"])
def test_part_files_are_named_without_driver_renames(
    spark, settings, monkeypatch, tmp_path, file_format, gzip
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    driver_paths = []
    original_init = Location.__init__

    def spy_init(location, session, path):
        driver_paths.append(str(path))
        original_init(location, session, path)

    monkeypatch.setattr(Location, "__init__", spy_init)
    trace = FakeTrace(spark.range(4000), F.col("id").cast("string"))
    Output(str(tmp_path / "out"), file_format, gzip=gzip).write(trace)

    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(files) == 8 and not any("/part-" in path for path in driver_paths)
    assert {path.name.partition(".")[2] for path in files} == {
        file_format + ".gz" * gzip
    }
    lines = [
        line
        for part in read_part_files(tmp_path)
        for line in part.splitlines()[file_format == CSV :]
    ]
    assert lines == [str(number) for number in range(4000)]


def test_part_writer_is_idempotent_across_task_retries(tmp_path, monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    (tmp_path / "attempts").mkdir()
    writer = PartWriter(
        f"file:{tmp_path}/out", f"file:{tmp_path}/attempts", ("site",), "H\n", ".csv"
    )
    batch = pa.record_batch(
        {"labels": ["a", "a", "b"], "text": [b"1\n", b"2\n", b"3\n"]}
    )

    def fail_after_first_batch():
        yield batch
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError, match="lost"):
        writer.write(fail_after_first_batch())
    assert read_part_files(tmp_path) == ["H\n1\n2\n"]
    for _ in range(2):
        writer.write([batch, batch[2:]])
    assert read_part_files(tmp_path) == ["H\n1\n2\n", "H\n3\n3\n"]


def test_overwrite_keeps_previous_trace_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    output = Output(str(tmp_path / "out"))
    df = spark.range(50)
    output.write(FakeTrace(df, F.lit("first")))
    old_paths = sorted(tmp_path.rglob("*"))
    old_parts = read_part_files(tmp_path)
    failing_line = F.when(F.col("id") == 49, F.raise_error("stopped")).otherwise(
        "second"
    )
    with pytest.raises(Exception, match="stopped"):
        output.write(FakeTrace(df, failing_line))
    assert (
        sorted(tmp_path.rglob("*")) == old_paths
        and read_part_files(tmp_path) == old_parts
    )

    output.write(FakeTrace(df, F.lit("third")))
    assert read_part_files(tmp_path / "out") == [
        text.replace("first", "third") for text in old_parts
    ]
    assert read_part_files(tmp_path / "out_replaced") == old_parts


def test_release_is_atomic_when_any_rename_fails(spark, tmp_path, monkeypatch):
    base = tmp_path / "releases"
    original_move = Location.move_to
    df = spark.range(2, numPartitions=1).withColumn(
        "site", F.explode(F.lit(list(SITES)))
    )

    def publish(version: str, fail_after: int = 99) -> None:
        """Publish traces with `version` in every field, raising after `fail_after` renames."""
        lines = {
            kind: F.lit(",".join([version] * len(CSV_COLUMNS[kind])))
            for kind in TRACE_TYPES
        }
        traces = [FakeTrace(df, line, kind) for kind, line in lines.items()]
        rename_counter = count()

        def move_or_fail(source: Location, target: Location) -> None:
            if next(rename_counter) == fail_after:
                raise RuntimeError("stopped")
            original_move(source, target)

        monkeypatch.setattr(release, "build_traces", lambda *_: traces)
        monkeypatch.setattr(Location, "move_to", move_or_fail)
        release.publish_release(
            spark, "unused", SITES, Output(str(base)), JULY, TraceOptions()
        )

    def read_versions(folder) -> set[str]:
        return {part.rpartition(",")[2].strip() for part in read_part_files(folder)}

    publish("old")
    # One rename commits, and two per site move the old folder out and the new one in.
    for fail_after in range(1 + 2 * len(SITES)):
        with pytest.raises(RuntimeError, match="stopped"):
            publish("new", fail_after)
        for folder in base.glob("site=*/run_date=*"):
            assert len(read_versions(folder)) == 1 and len(list(folder.iterdir())) == 2
        instances_df, machines_df = release.read_release(spark, str(base), JULY)
        actual = (
            instances_df.select("site", "event")
            .union(machines_df.select("site", "event"))
            .collect()
        )
        assert sorted(actual) == sorted(
            [(site, "new" if fail_after else "old") for site in SITES] * 4
        )

        publish("old")
        assert not get_pending_moves(spark, str(base))
        assert [read_versions(folder) for folder in base.glob("site=*")] == [
            {"old"}
        ] * len(SITES)
