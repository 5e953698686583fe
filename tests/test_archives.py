"""Tests that byte-range reads of compressed files match full reads. All files are synthetic."""

from __future__ import annotations

import gzip
import io
import zipfile
import zlib
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, write_tables
from tests.test_ranges import CELLS, to_csv_bytes, large_dump
from tracekiln.formats import CSV_COLUMNS
from tracekiln.jobs.release_import import import_release
from tracekiln.sources.archives import decompress_gzip_files
from tracekiln.sources.backups import (
    list_files_in_folders,
    read_files_from_table,
    unpack,
)
from tracekiln.sources.deflate_blocks import (
    BLANK_WINDOW,
    Stream,
    partial_crc,
    next_window,
)
from tracekiln.sources.ranges import RANGE_BYTES_SETTING, list_files, read_csv
from tracekiln.storage import workspace
from tracekiln.storage.task_files import ChunkedFile


def packed(content: bytes, level: int = 6, wbits: int = 31, strategy: int = 0) -> bytes:
    """Compress to gzip, or raw DEFLATE if `wbits` is negative, in blocks of a few kilobytes."""
    compressor = zlib.compressobj(level, zlib.DEFLATED, wbits, 4, strategy)
    return compressor.compress(content) + compressor.flush()


def machine_records(count: int) -> list[list]:
    rng = Random(count)
    return [
        [at(0).isoformat(), n, f"{rng.random()}{rng.choice(CELLS)}", "UPDATE", "{}"]
        for n in range(1, count + 1)
    ]


@pytest.fixture
def any_gzip_is_divided(monkeypatch):
    monkeypatch.setattr("tracekiln.sources.archives._MAX_SHARES_IN_ONE", 0)


@given(st.binary(), st.binary(max_size=3000))
def test_partial_crcs_combine_to_full_checksum(prefix, suffix):
    prefix_crc = partial_crc(zlib.crc32(prefix), len(suffix))
    assert prefix_crc ^ zlib.crc32(suffix) == zlib.crc32(prefix + suffix)


@pytest.mark.parametrize("level", [1, 9])
def test_inflates_from_any_bit_offset_including_before_stored_blocks(level):
    content = large_dump() + Random(1).randbytes(70_000) + large_dump()[:90_000]
    deflated = packed(content, level, -15)
    stream = Stream(pa.BufferReader(deflated), len(deflated))
    block_offsets = {
        stream.first_block(start, len(deflated))
        for start in range(0, len(deflated), 3000)
    }
    start_bits = sorted(block_offsets - {None})
    window = BLANK_WINDOW
    chunks = []
    assert {start_bit % 8 for start_bit in start_bits} == set(range(8))
    for start_bit, stop_bit in zip(start_bits, [*start_bits[1:], None], strict=True):
        size, origins = stream.trace(start_bit, stop_bit)
        chunks.append(b"".join(stream.inflate(start_bit, window, stop_bit)))
        window = next_window(window, origins)
        assert len(chunks[-1]) == size
    assert b"".join(chunks) == content


def test_decompresses_only_valid_single_streams_and_preserves_bytes(spark, tmp_path):
    content, named_gzip = large_dump(), io.BytesIO()
    with gzip.GzipFile("a name.sql", "wb", fileobj=named_gzip) as file:
        file.write(content)
    compressed = packed(content)
    valid_files = {
        "small blocks 100%.gz": compressed,
        "named.gz": named_gzip.getvalue(),
        "stored.gz": packed(content, 0),
        "fixed codes.gz": packed(content, strategy=zlib.Z_FIXED),
        "one line again and again.gz": packed(content[:700] * 3000),
        "nothing.gz": packed(b""),
    }
    # These files are intentionally concatenated, nested or corrupt.
    unsupported_files = {
        "joined.gz": compressed * 2,
        "joined equal lines.gz": packed(b"line\n") * 2,
        "nested.gz": gzip.compress(compressed, 0),
        "cut off.gz": compressed[:-30],
        "spoilt.gz": compressed[:60_000] + b"spoilt" + compressed[60_006:],
        "wrong checksum.gz": compressed[:-8] + bytes(4) + compressed[-4:],
        "no gzip.gz": content,
        "short.gz": compressed[:12],
    }
    for name, file in (valid_files | unsupported_files).items():
        (tmp_path / name).write_bytes(file)

    copies = decompress_gzip_files(list_files(spark, [str(tmp_path)]), 25_000).collect()
    actual = {
        path.rpartition("/")[2]: ChunkedFile(*copy).read_at(1 << 30, 0)
        for path, copy in copies
    }
    assert actual.keys() == valid_files.keys()
    assert all(
        actual[name] == gzip.decompress(file) for name, file in valid_files.items()
    )


def test_splits_single_gzip_trace_across_partitions(
    spark, settings, tmp_path, any_gzip_is_divided
):
    settings({RANGE_BYTES_SETTING: "30000"})
    columns = CSV_COLUMNS["machine"]
    records = machine_records(20_000)
    (tmp_path / "trace.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([columns, *records]))
    )
    trace_df = read_csv(list_files(spark, [str(tmp_path)]), columns)
    actual = trace_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:-1] for row in actual) == [
        (record[1], *map(str, record)) for record in records
    ]
    assert len({row.task for row in actual}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


@pytest.mark.parametrize("in_table", [False, True])
def test_gzip_dump_read_in_ranges_matches_uncompressed_dump(
    spark, settings, monkeypatch, tmp_path, any_gzip_is_divided, in_table
):
    content = large_dump()
    stored_dfs = []
    original_store = workspace._store
    dumps = {
        "plain.sql": content,
        "whole.sql.gz": packed(content),
        "joined.sql.gz": packed(content[:300_000]) + packed(content[300_000:]),
        "cut off.sql.gz": packed(content)[:-30],
        "unfinished.sql.gz": packed(content[:-100]),
    }
    if in_table:
        metadata = {"backup_dir": "a", "modified_at": at(0)}
        rows = [
            metadata | {"file_name": name, "content": file}
            for name, file in dumps.items()
        ]
        files = read_files_from_table(spark, write_tables(tmp_path, dump_files=rows))
    else:
        (folder := tmp_path / "db 100%+1").mkdir()
        for name, file in dumps.items():
            (folder / name).write_bytes(file)
        files = list_files_in_folders(spark, [folder])
    settings({RANGE_BYTES_SETTING: "40000"})
    monkeypatch.setattr(
        workspace,
        "_store",
        lambda *args: stored_dfs.append(original_store(*args)) or stored_dfs[-1],
    )
    backups = unpack(files, [("second", "hosts")])

    readable = ["plain.sql", "whole.sql.gz", "joined.sql.gz"]
    assert_same_rows(
        backups.catalog.select("file_name", "size_bytes", "packing", "readable"),
        [
            (
                name,
                len(file),
                "gz" if name.endswith(".gz") else "plain",
                name in readable,
            )
            for name, file in dumps.items()
        ],
    )
    rows = backups.numbered(backups.literals()).collect()
    baseline, *gzip_results = (
        sorted(
            (row.row_position, row.literals) for row in rows if row.file_name == name
        )
        for name in readable
    )
    assert len(baseline) == 4000 and gzip_results == [baseline, baseline]
    (extracted_df,) = (
        df for df in stored_dfs if {"start", "tuples"} <= set(df.columns)
    )
    assert (
        extracted_df.where("file_name = 'whole.sql.gz'")
        .select("start")
        .distinct()
        .count()
        > 3
    )


def test_imports_release_from_zip_archives(spark, settings, tmp_path):
    settings({RANGE_BYTES_SETTING: "30000"})
    counts = {"large": 12_000, "small": 3, "stored": 5, "loose": 2}
    header = CSV_COLUMNS["machine"]
    traces = {
        site: to_csv_bytes([header, *machine_records(count)])
        for site, count in counts.items()
    }
    (release := tmp_path / "release").mkdir()
    (release / "loose_machine_events.csv").write_bytes(traces["loose"])
    with zipfile.ZipFile(release / "traces.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("dated/large_machine_events.csv", traces["large"])
        archive.writestr("dated/large_machine_events.log", "not a trace")
        archive.writestr("__MACOSX/dated/._large_machine_events.csv", "not a trace")
        archive.writestr("small_machine_events.csv", traces["small"])
        archive.writestr(
            "stored_machine_events.csv", traces["stored"], zipfile.ZIP_STORED
        )
        archive.writestr("loose_machine_events.csv", traces["loose"])
        archive.writestr("empty_machine_events.csv", b"")

    imported = import_release(spark, str(release), str(tmp_path / "tables"))
    assert_same_rows(
        imported.machines.select("site", "record_no", "host"),
        [
            (site, *record[1:3])
            for site, count in counts.items()
            for record in machine_records(count)
        ],
    )

    # Intentionally corrupt the large archive member.
    zip_bytes = (release / "traces.zip").read_bytes()
    (release / "traces.zip").write_bytes(
        zip_bytes[:60_000] + b"spoilt" + zip_bytes[60_006:]
    )
    with pytest.raises(Exception, match="large_machine_events.csv is damaged"):
        import_release(spark, str(release), str(tmp_path / "again"))
