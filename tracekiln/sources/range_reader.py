"""Executor-side code for reading CSV files in byte ranges. This module is pickled by value.

Quotes inside a field are escaped by doubling, so a record starts after any line feed preceded by an
even number of quotes in the file. Empty lines are not records.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import csv

from tracekiln.storage.task_files import resolve_uri, open_file

# `counts` and `firsts` are indexed by the parity (even, odd) of the quote count before the range.
# They hold the number of records that start in the range and the byte offset of the first one.
RANGE_STATS_SCHEMA = pa.schema(
    {
        "quotes": pa.int64(),
        "counts": pa.list_(pa.int64()),
        "firsts": pa.list_(pa.int64()),
    }
)
MALFORMED_CSV_MESSAGE = "is not well-formed CSV"
# Read and parse in chunks of this size so that task memory does not grow with the range size.
CHUNK_BYTES = 1 << 20
MAX_RECORD_BYTES = 32 << 20

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
_FIRST_LINE_BYTES = 4096
_GZIP_WBITS = zlib.MAX_WBITS | 16
_FIRST_KEY_PATTERN = re.compile(r'\{\s*("(?:[^"\\]|\\.)*")')


def first_lines(files: Iterable[dict]) -> Iterator[dict]:
    """Yield each non-empty file with `is_json` and `names` (CSV header or first JSON key) added."""
    for file_info in files:
        with open_file(file_info["path"]) as file:
            head = file.read_at(_FIRST_LINE_BYTES, 0)
        if file_info["path"].endswith(".gz"):
            head = zlib.decompressobj(_GZIP_WBITS).decompress(head, _FIRST_LINE_BYTES)
        if head:
            line = head.decode(errors="replace").partition("\n")[0].rstrip("\r")
            key_match = _FIRST_KEY_PATTERN.match(line)
            names = [json.loads(key_match[1])] if key_match else line.split(",")
            yield file_info | {"is_json": bool(key_match), "names": names}


def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the `RANGE_STATS_SCHEMA` columns for each byte range [`start`, `end`) of `path`."""
    for batch in batches:
        byte_ranges = batch.select(["path", "copy", "start", "end"]).to_pylist()
        stats = pa.RecordBatch.from_pylist(
            [_compute_range_stats(**byte_range) for byte_range in byte_ranges],
            RANGE_STATS_SCHEMA,
        )
        yield pa.record_batch(
            batch.columns + stats.columns, batch.column_names + RANGE_STATS_SCHEMA.names
        )


def parse(
    batches: Iterable[pa.RecordBatch], names: Sequence[str], has_header: bool
) -> Iterator[pa.RecordBatch]:
    """Parse each span's records, numbering them from `before` + 1 and attaching its `labels`."""
    for batch in batches:
        for index, span in enumerate(batch.drop_columns("labels").to_pylist()):
            next_record_no = span["before"] + 1
            for records in _parse_csv_range(
                span, names, has_header and span["opens_file"]
            ):
                labels = batch["labels"].take(np.full(len(records), index))
                record_numbers = np.arange(
                    next_record_no, next_record_no := next_record_no + len(records)
                )
                yield pa.record_batch(
                    [labels, record_numbers, *records], ["labels", "record_no", *names]
                )


@contextmanager
def _open_range(
    path: str, copy: dict | None, start: int, end: int
) -> Iterator[pa.NativeFile]:
    """Open a stream over a byte range, including the byte just before it.

    A gzip file without a decompressed copy is streamed in full.
    """
    if path.endswith(".gz") and not copy:
        filesystem, file_path = resolve_uri(path)
        with filesystem.open_input_stream(file_path, compression="gzip") as stream:
            yield stream
    else:
        with open_file(path, copy) as file:
            yield file.get_stream(max(start - 1, 0), end - max(start - 1, 0))


def _compute_range_stats(path: str, copy: dict | None, start: int, end: int) -> dict:
    quote_count = 0
    record_counts = [0, 0]
    first_offsets = [None, None]
    with _open_range(path, copy, start, end) as stream:
        prev_byte = stream.read(1) if start else b"\n"
        while chunk := stream.read(CHUNK_BYTES):
            data = np.frombuffer(prev_byte + chunk, np.uint8)
            line_starts = np.flatnonzero(data[:-1] == _LINE_FEED)
            line_starts = line_starts[
                ~np.isin(data[line_starts + 1], [_LINE_FEED, _RETURN])
            ]
            quote_offsets = np.flatnonzero(data[1:] == _QUOTE)
            parities = (quote_count + np.searchsorted(quote_offsets, line_starts)) % 2
            for parity in np.unique(parities):
                record_counts[parity] += np.count_nonzero(parities == parity)
                if first_offsets[parity] is None:
                    first_offsets[parity] = start + line_starts[parities == parity][0]
            quote_count, start, prev_byte = (
                quote_count + len(quote_offsets),
                start + len(chunk),
                chunk[-1:],
            )
    return {"quotes": quote_count, "counts": record_counts, "firsts": first_offsets}


def _read_record_aligned_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield chunks of the stream that end on record boundaries.

    Chunks after the first start with the preceding line feed, because Arrow strips a leading byte
    order mark.
    """
    buffer = b""
    while chunk := stream.read(CHUNK_BYTES):
        data = np.frombuffer(buffer := buffer + chunk, np.uint8)
        newline_offsets = np.flatnonzero(data == _LINE_FEED)
        quote_offsets = np.flatnonzero(data == _QUOTE)
        if len(
            record_ends := newline_offsets[
                np.searchsorted(quote_offsets, newline_offsets) % 2 == 0
            ]
        ):
            yield buffer[: record_ends[-1] + 1]
            buffer = buffer[record_ends[-1] :]
        if len(buffer) > MAX_RECORD_BYTES:
            raise pa.ArrowInvalid(f"a record is longer than {MAX_RECORD_BYTES} bytes")
    yield buffer


def _parsed(stream: pa.NativeFile, names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Parse CSV one chunk at a time. Arrow's streaming reader would prefetch dozens of chunks."""
    for chunk in _read_record_aligned_chunks(stream):
        if chunk.strip(b"\r\n"):
            yield from csv.read_csv(
                pa.BufferReader(chunk),
                csv.ReadOptions(
                    column_names=names, block_size=len(chunk), use_threads=False
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(
                    column_types=dict.fromkeys(names, "string"), check_utf8=False
                ),
            ).to_batches()


def _parse_csv_range(
    span: dict, names: Sequence[str], has_header: bool
) -> Iterator[pa.RecordBatch]:
    """Parse a span, raising if its record count differs from the one found by counting quotes."""
    path, parsed_count = span["path"], 0
    try:
        with _open_range(path, span["copy"], span["start"], span["end"]) as stream:
            for batch in filter(len, _parsed(stream, names)):
                header_rows = int(has_header and not parsed_count)
                if header_rows and [column[0].as_py() for column in batch] != list(
                    names
                ):
                    raise ValueError(
                        f"{path}: the CSV header does not conform to {','.join(names)}"
                    )
                parsed_count += len(batch)
                yield batch[header_rows:]
    except pa.ArrowInvalid as error:
        raise ValueError(f"{path} {MALFORMED_CSV_MESSAGE}: {error}") from None
    if parsed_count != span["records"]:
        raise ValueError(
            f"{path} {MALFORMED_CSV_MESSAGE}: a quote or line end after byte {span['start']} is astray"
        )
