"""Test that large files yield the same rows for any byte-range split. All files are synthetic."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.odd_cloud import sql_dump
from tests.support import assert_same_rows, at, write_tables
from tracekiln.formats import CSV_COLUMNS
from tracekiln.jobs.release_import import import_release
from tracekiln.sources import bzip2_blocks, range_reader
from tracekiln.sources.backups import (
    list_files_in_folders,
    read_files_from_table,
    unpack,
)
from tracekiln.sources.published import read_instance_traces
from tracekiln.sources.ranges import RANGE_BYTES_SETTING, list_files, read_csv
from tracekiln.storage import workspace

CELLS = [
    "",
    "x",
    " é😀 ",
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    'a,b\r\n"c",d\r\n',
    "None",
]


def to_csv_bytes(rows: list[list[str]], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


@pytest.mark.parametrize("range_bytes", [1, 7, 300, 1 << 20])
def test_record_numbers_are_independent_of_range_boundaries(
    spark, settings, tmp_path, range_bytes
):
    settings({RANGE_BYTES_SETTING: str(range_bytes)})
    rng = Random(range_bytes)
    rows = [["".join(rng.choices(CELLS, k=2)), rng.choice(CELLS)] for _ in range(40)]
    rows += [["\N{BYTE ORDER MARK}", "long\n" * 150], ["", ""], ["last", "one"]]
    content = to_csv_bytes([["A", "B"], *rows])
    files = {
        "plain 100%.csv": content,
        "unended.csv": content.removesuffix(b"\r\n"),
        "blank lines.csv": content.replace(b"\r\nlast", b"\r\n\r\n\nlast") + b"\r\n",
        "line feeds.csv": to_csv_bytes([["A", "B"], *rows], "\n"),
        "packed.csv.gz": gzip.compress(content),
    }
    for name, data in (files | {"empty.csv": b"", "header.csv": b"A,B"}).items():
        (tmp_path / name).write_bytes(data)

    files_df = list_files(spark, [str(tmp_path)]).withColumn(
        "name", F.substring_index("path", "/", -1)
    )
    expected = [
        (record_no, *row, name)
        for name in files
        for record_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(read_csv(files_df, ["A", "B"]), expected)


def test_unbalanced_quote_raises_instead_of_misaligning_records(
    spark, settings, tmp_path
):
    settings({RANGE_BYTES_SETTING: "8"})
    (tmp_path / "damaged.csv").write_bytes(b'A,B\r\n1,5" disk\r\n2,x\r\n3,y\r\n')
    with pytest.raises(Exception, match="not well-formed CSV"):
        read_csv(list_files(spark, [str(tmp_path)]), ["A", "B"]).collect()


def test_large_trace_is_split_evenly_across_tasks(spark, tmp_path):
    def make_record(index: int) -> list[str]:
        times = [at(index).isoformat(), str(index)] * 2
        return [
            "i",
            "e",
            *times,
            "0.0",
            f'line\r\n"{index}"\nbreak',
            "n",
            "u",
            "p",
            "h",
            "{}",
        ]

    path = tmp_path / "trace.csv"
    path.write_bytes(
        to_csv_bytes([CSV_COLUMNS["instance"], *map(make_record, range(100_000))])
    )
    trace_df = read_instance_traces(spark, str(path))
    expected = F.concat(
        F.lit('line\r\n"'), F.col("start_sec").cast("int"), F.lit('"\nbreak')
    )
    counts_df = trace_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("result") == expected)
    )
    counts = [count for _, count in counts_df.collect()]
    assert sum(counts) == 100_000 and max(counts) < 2.2 * 100_000 / len(counts)
    assert len(counts) >= min(spark.sparkContext.defaultParallelism, 4)


def test_import_numbers_records_across_part_files_and_parses_properties(
    spark, tmp_path
):
    folder = tmp_path / "release" / "a_b_machine_events.csv"
    folder.mkdir(parents=True)
    cells = ["{'rack': 3, 'kind': 'two\\nlines'}", "{}", "{cut off"]
    parts = [
        to_csv_bytes([CSV_COLUMNS["machine"], [at(0), -1, "h", "CREATE", cell]])
        for cell in cells
    ]
    for index, part in enumerate(parts):
        (folder / f"part-{index}.csv.gz").write_bytes(gzip.compress(part))

    imported = import_release(
        spark, str(tmp_path / "release"), str(tmp_path / "tables")
    )
    assert imported.instances.isEmpty()
    assert_same_rows(
        imported.machines.select("site", "record_no", "properties", "unreadable"),
        [
            ("a_b", 1, [("rack", "3"), ("kind", "two\nlines")], None),
            ("a_b", 2, [], None),
            ("a_b", 3, None, "{cut off"),
        ],
    )
    (tmp_path / "a_b_machine_events.csv").write_bytes(parts[0])
    with pytest.raises(ValueError, match="more than one release of a_b"):
        import_release(spark, str(tmp_path), str(tmp_path / "tables"))
    with pytest.raises(FileNotFoundError):
        import_release(spark, str(tmp_path / "tables"), str(tmp_path / "again"))


def large_dump() -> bytes:
    """Build a SQL dump with identically named tables in two databases.

    The dump has many INSERT statements whose string values look like SQL.
    """
    rng = Random(1)
    tables = {
        name: (["id", "text"], [{"id": 0, "text": name}]) for name in ("hosts", "other")
    }
    sql = sql_dump({"first": tables, "second": {"none": (["id"], []), **tables}})
    for name in [*tables] * 2:
        values = [f"({n},'USE `x`;\\n({rng.random()}é')" for n in range(4000)]
        lines = (
            ",".join(values[start : start + 25]) for start in range(0, len(values), 25)
        )
        sql = sql.replace(
            f"(0,'{name}')", f";\nINSERT INTO `{name}` VALUES ".join(lines), 1
        )
    return sql.encode()


def test_bzip2_blocks_are_found_from_any_offset_and_across_streams(monkeypatch):
    monkeypatch.setattr(bzip2_blocks, "_SEARCH_BYTES", 50)
    content = large_dump()
    compressed = b"".join(
        bz2.compress(part, 1) for part in (content[:250_000], b"", content[250_000:])
    )
    blocks = list(bzip2_blocks.blocks(pa.BufferReader(compressed), 0))
    assert len(blocks) > 6 and b"".join(block for _, block in blocks) == content
    for index, (offset, _) in enumerate(blocks[:-1]):
        assert (
            next(bzip2_blocks.blocks(pa.BufferReader(compressed), offset))
            == blocks[index]
        )
        assert (
            next(bzip2_blocks.blocks(pa.BufferReader(compressed), offset + 1))
            == blocks[index + 1]
        )


@pytest.mark.parametrize(
    ("tables", "range_bytes"), [(None, 90_000), ([("second", "hosts")], 23)]
)
def test_split_dump_read_matches_single_task_read(
    spark, settings, tmp_path, tables, range_bytes
):
    content = large_dump()
    compressed = bz2.compress(content, 1)
    files = {
        "plain.sql": content,
        "packed.sql.bz2": compressed,
        "undivided.sql.gz": gzip.compress(content),
        "cut off.sql": content[:-100],
        "cut off.sql.bz2": compressed[:-20],
        "not text.sql": content[:300_000] + b"\xff" + content[300_000:],
        "spoilt.sql.bz2": compressed[:50_000] + b"spoilt" + compressed[50_006:],
    }
    if range_bytes < 100:
        # Range boundaries fall within every line of a table definition.
        small_dump = b"".join(
            line
            for line in content.splitlines(True)
            if len(line) < 200 or b"(30," in line
        )
        files = {"plain.sql": small_dump, "cut off.sql": small_dump[:-100]}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)

    def read_dumps(range_size: int) -> list[list]:
        settings({RANGE_BYTES_SETTING: str(range_size)})
        backups = unpack(list_files_in_folders(spark, [tmp_path]), tables)
        dfs = (backups.definitions(), backups.literals())
        return [df.collect() for df in (backups.catalog, *map(backups.numbered, dfs))]

    unsplit = read_dumps(1 << 30)
    split = read_dumps(range_bytes)
    assert {row.file_name for row in unsplit[0] if row.readable} == files.keys() & {
        "plain.sql",
        "packed.sql.bz2",
        "undivided.sql.gz",
    }
    assert len(unsplit[2]) == (25 if tables else 3 * 4 * 4000)
    for actual, expected in zip(split, unsplit, strict=True):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("name", "in_table"),
    [("dump.sql", False), ("dump.sql.bz2", False), ("dump.sql.bz2", True)],
)
def test_single_dump_is_split_across_tasks(
    spark, settings, monkeypatch, tmp_path, name, in_table
):
    stored_dfs, original_store = [], workspace._store
    content = bz2.compress(large_dump(), 1) if name.endswith(".bz2") else large_dump()
    if in_table:
        # The second name simulates path traversal out of scratch space, so it is read in place.
        dump = {"backup_dir": "a", "modified_at": at(0), "content": content}
        rows = [dump | {"file_name": file_name} for file_name in (name, f"../{name}")]
        files_df = read_files_from_table(spark, write_tables(tmp_path, dump_files=rows))
    else:
        (tmp_path / name).write_bytes(content)
        files_df = list_files_in_folders(spark, [tmp_path])
    settings({RANGE_BYTES_SETTING: "100000"})
    monkeypatch.setattr(
        workspace,
        "_store",
        lambda *args: stored_dfs.append(original_store(*args)) or stored_dfs[-1],
    )
    backups = unpack(files_df, None)
    assert backups.numbered(backups.literals()).count() == files_df.count() * 4 * 4000

    (extracted_df,) = (
        df for df in stored_dfs if {"start", "tuples"} <= set(df.columns)
    )
    by_task = (
        extracted_df.groupBy("_metadata.file_name")
        .agg(F.sum(F.array_size("tuples")))
        .collect()
    )
    counts = [count or 0 for _, count in by_task]
    assert sum(counts) == 4 * 4000 and max(counts) <= 0.6 * sum(counts)


def test_large_range_is_parsed_in_small_batches_without_splitting_records(tmp_path):
    rows = [
        [f"\N{BYTE ORDER MARK}{number}", 'a "b",\r\n' * 20] for number in range(40_000)
    ]
    rows.append(["long", "line\n" * 600_000])
    size = (tmp_path / "large.csv").write_bytes(to_csv_bytes([["A", "B"], *rows]))
    byte_range = {
        "path": f"file:{tmp_path}/large.csv",
        "copy": None,
        "start": 0,
        "end": size,
    }
    byte_range |= {
        "records": len(rows) + 1,
        "opens_file": True,
        "before": 0,
        "labels": 0,
    }
    batches = list(
        range_reader.parse([pa.RecordBatch.from_pylist([byte_range])], ["A", "B"], True)
    )
    actual = pa.Table.from_batches(batches).to_pylist()
    assert [(row["record_no"], [row["A"], row["B"]]) for row in actual] == list(
        enumerate(rows, 1)
    )
    assert max(batch.nbytes for batch in batches) < 5 << 20
