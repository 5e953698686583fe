"""Executor-side parsing of SQL dumps.

A task streams a whole file or one byte range of a large file. It only extracts the rows of the
requested tables; Spark splits and casts their values. Memory use is bounded by one line and one
output batch.

The table a line belongs to depends on the preceding lines, so each range is first reduced to an
outline: the few lines that affect how later lines are parsed. Replaying the outlines of the
preceding ranges restores the same parser state as reading those ranges in full.

This module is pickled by value and sent to executors.
"""

from __future__ import annotations

import bz2
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Collection, Generator, Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from tracekiln.sources.bzip2_blocks import InvalidBlockError, blocks
from tracekiln.storage.task_files import open_file

LISTING_SCHEMA = pa.schema(
    {
        "backup_dir": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "folder_uri": pa.string(),
    }
)
# Each dump yields one record per table (first_row 0), one per INSERT line, and a final status record.
RECORD_SCHEMA = pa.schema(
    {
        "backup_dir": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "database_name": pa.string(),
        "table_name": pa.string(),
        "columns": pa.list_(pa.string()),
        "first_row": pa.int64(),
        "tuples": pa.list_(pa.string()),
        "size_bytes": pa.int64(),
        "packing": pa.string(),
        "readable": pa.bool_(),
    }
)
RANGE_RECORD_SCHEMA = RECORD_SCHEMA.append(pa.field("start", pa.int64()))
RECORD_OR_COPY_SCHEMA = RECORD_SCHEMA.append(pa.field("folder_uri", pa.string()))
# Per range: context for later ranges, whether its last line completes the dump, and read error flags.
OUTLINE_SCHEMA = pa.schema(
    {
        "outline": pa.list_(pa.string()),
        "has_wanted": pa.bool_(),
        "complete": pa.bool_(),
        "damaged": pa.bool_(),
        "unsound": pa.bool_(),
    }
)

Tables = Collection[tuple[str, str]] | None

_TUPLE_PATTERN = re.compile(r"\(((?:[^'()]++|'(?:[^'\\]++|\\.)*+')*+)\)")
_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open, "plain": lambda stream: stream}
_COMPLETION_MARKER = "-- Dump completed"
_USE = "USE `"
_DROP = "DROP TABLE IF EXISTS `"
_UNLOCK = "UNLOCK TABLES;"
_IDENTITY_COLUMNS = ("backup_dir", "file_name", "modified_at", "start")
_BATCH_CHARACTERS = 16 << 20
_CHUNK_BYTES = 1 << 20
_RECORD_OVERHEAD = 500


def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the files in each `folder_uri` non-recursively."""
    for batch in batches:
        for folder in batch.to_pylist():
            filesystem, path = fs.FileSystem.from_uri(folder["folder_uri"])
            files = [
                {
                    **folder,
                    "file_name": entry.base_name,
                    "modified_at": entry.mtime_ns // 1000,
                    "size_bytes": entry.size,
                }
                for entry in filesystem.get_file_info(fs.FileSelector(path))
                if entry.is_file
            ]
            yield pa.RecordBatch.from_pylist(files, LISTING_SCHEMA)


def read_dumps(
    batches: Iterable[pa.RecordBatch], tables: Tables
) -> Iterator[pa.RecordBatch]:
    """Parse each file into records for the (database, table) pairs in `tables`, or all if None."""
    return _read_in_batches(
        batches, lambda file: _read_file(file, tables), RECORD_SCHEMA
    )


def read_or_copy(
    batches: Iterable[pa.RecordBatch], tables: Tables, scratch_uri: str
) -> Iterator[pa.RecordBatch]:
    """Like `read_dumps`, but write `is_large` content to a scratch file and emit its listing row."""

    def process_file(file: dict) -> Iterable[dict]:
        if not file["is_large"]:
            return _read_file(file, tables)
        filesystem, folder = fs.FileSystem.from_uri(
            uri := f"{scratch_uri}/{uuid.uuid4().hex}"
        )
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{file['file_name']}", compression=None
        ) as sink:
            return [{"folder_uri": uri, "size_bytes": sink.write(file["content"])}]

    return _read_in_batches(batches, process_file, RECORD_OR_COPY_SCHEMA)


def outline_ranges(
    batches: Iterable[pa.RecordBatch], tables: Tables
) -> Iterator[pa.RecordBatch]:
    """Append `OUTLINE_SCHEMA` columns to each [`start`, `end`) range of a file or its plain copy."""
    for batch in batches:
        outlines = [
            _build_outline(byte_range, tables) for byte_range in batch.to_pylist()
        ]
        columns = (
            batch.columns + pa.RecordBatch.from_pylist(outlines, OUTLINE_SCHEMA).columns
        )
        yield pa.record_batch(columns, batch.column_names + OUTLINE_SCHEMA.names)


def read_ranges(
    batches: Iterable[pa.RecordBatch], tables: Tables
) -> Iterator[pa.RecordBatch]:
    """Parse each range using the preceding outlines in `before`. Row numbers restart at 1.

    Ranges that contain no requested table are skipped.
    """

    def read_range(byte_range: dict) -> Iterable[dict]:
        starts_in_requested_table = any(
            _read_lines([_UNLOCK], tables, byte_range["before"])
        )
        should_read = starts_in_requested_table or byte_range["has_wanted"]
        return (
            _read_lines(_read_range_lines(byte_range), tables, byte_range["before"])
            if should_read
            else ()
        )

    return _read_in_batches(batches, read_range, RANGE_RECORD_SCHEMA)


def _read_in_batches(
    batches: Iterable[pa.RecordBatch],
    read_fn: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    records, buffered_chars = [], 0
    for batch in batches:
        for index in range(batch.num_rows):
            (file,) = batch.slice(index, 1).to_pylist()
            identity = {name: file.get(name) for name in _IDENTITY_COLUMNS}
            for record in read_fn(file):
                records.append(identity | record)
                buffered_chars += _RECORD_OVERHEAD + sum(
                    map(len, record.get("tuples", ()))
                )
                if buffered_chars >= _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _read_file(file: dict, tables: Tables) -> Iterator[dict]:
    suffix = file["file_name"].rpartition(".")[2]
    compression = suffix if suffix in _DECOMPRESSORS else "plain"
    is_readable = False
    with _open(file) as stream:
        try:
            lines = io.TextIOWrapper(
                _DECOMPRESSORS[compression](stream), encoding="utf-8", newline="\n"
            )
            is_readable = yield from _read_lines(lines, tables)
        except (EOFError, UnicodeDecodeError, gzip.BadGzipFile, zlib.error):
            pass
        except OSError as error:
            # bz2 has no dedicated exception class. Storage errors must fail the task so that it
            # is retried, rather than being mistaken for a corrupt dump.
            if str(error) != "Invalid data stream":
                raise
    size = file["size_bytes"] if "size_bytes" in file else len(file["content"])
    yield {"size_bytes": size, "packing": compression, "readable": is_readable}


def _open(file: dict) -> BinaryIO:
    if file.get("content") is not None:
        return io.BytesIO(file["content"])
    filesystem, folder = fs.FileSystem.from_uri(file["folder_uri"])
    return filesystem.open_input_stream(
        f"{folder}/{file['file_name']}", compression=None
    )


def _read_range_lines(byte_range: dict) -> Iterator[str]:
    """Yield the line after each newline in the range. The first range also yields the first line."""
    start = byte_range["start"]
    end = byte_range["end"]
    with open_file(byte_range["path"], byte_range["copy"]) as file:
        is_bzip2 = byte_range["file_name"].endswith(".bz2")
        fragments, owns_line = [], start == 0
        for offset, chunk in (
            blocks(file, start) if is_bzip2 else _read_chunks(file, start, end)
        ):
            if offset >= end and not owns_line:
                return
            *terminated, remainder = chunk.split(b"\n")
            for fragment in terminated:
                if owns_line:
                    yield b"".join([*fragments, fragment, b"\n"]).decode()
                if offset >= end:
                    return
                fragments, owns_line = [], True
            fragments += [remainder] * owns_line
        if any(fragments):
            yield b"".join(fragments).decode()


def _read_chunks(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, chunk) pairs from `start` to EOF, with a chunk boundary at `end`."""
    for segment_start, segment_end in ((start, end), (end, file.size())):
        for offset in range(segment_start, segment_end, _CHUNK_BYTES):
            yield offset, file.read_at(min(_CHUNK_BYTES, segment_end - offset), offset)


def _build_outline(byte_range: dict, tables: Tables) -> dict:
    """Build a range's outline. Each new table discards all earlier lines except the last USE."""
    lines, has_requested_table, is_complete = [], tables is None, None
    table_names = {name for _, name in tables or ()}
    try:
        for line in _read_range_lines(byte_range):
            if line.rstrip("\r\n"):
                is_complete = line.startswith(_COMPLETION_MARKER)
            if line.startswith(_DROP):
                lines = [
                    prev_line for prev_line in lines if prev_line.startswith(_USE)
                ][-1:]
                has_requested_table |= _quoted_name(line) in table_names
            if line.startswith((_USE, _DROP, _UNLOCK)) or _is_column_definition(line):
                lines.append(line)
    except (EOFError, UnicodeDecodeError, InvalidBlockError) as error:
        return {
            "outline": [],
            "damaged": True,
            "unsound": isinstance(error, InvalidBlockError),
        }
    status = {"complete": is_complete, "damaged": False, "unsound": False}
    return {"outline": lines, "has_wanted": has_requested_table} | status


def _read_lines(
    lines: Iterable[str], tables: Tables, outline: Collection[str] = ()
) -> Generator[dict, None, bool]:
    """Yield the records of the requested tables, and return whether the dump is complete."""
    database = None
    table = None
    row_count = 0
    is_complete = False
    for line_index, line in enumerate(chain(outline, lines)):
        if line.rstrip("\r\n"):
            is_complete = line.startswith(_COMPLETION_MARKER)
        if line.startswith(_USE):
            database = _quoted_name(line)
        elif line.startswith(_DROP):
            table = None
            row_count = 0
            table_name = _quoted_name(line)
            if tables is None or (database, table_name) in tables:
                table = {
                    "database_name": database,
                    "table_name": table_name,
                    "columns": [],
                }
        elif table is None:
            continue
        elif line.startswith(("INSERT INTO ", "(")):
            values = line if line.startswith("(") else line.partition(" VALUES")[2]
            tuples = _TUPLE_PATTERN.findall(values)
            yield table | {"first_row": row_count + 1, "tuples": tuples}
            row_count += len(tuples)
        elif _is_column_definition(line):
            table["columns"].append(_quoted_name(line))
        elif line.startswith(_UNLOCK):
            if line_index >= len(outline):
                yield table | {"first_row": 0}
            table = None
    return is_complete


def _is_column_definition(line: str) -> bool:
    return line[0].isspace() and line.lstrip().startswith("`")


def _quoted_name(line: str) -> str:
    return line.split("`")[1]
