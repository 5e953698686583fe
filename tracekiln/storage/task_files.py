"""File access for Python tasks through Arrow file systems (local, HDFS, S3, GCS and Azure).

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import io
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark SQL type of a column that holds a `ChunkedFile`.
PLAIN_COPY_TYPE = "struct<folder: string, piece_bytes: long, length: long>"

_ROWS_PER_BATCH = 256


def arrow_uri(uri: str) -> str:
    """Convert a Spark URI to its Arrow equivalent."""
    scheme, _, rest = uri.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(arrow_uri(uri))


def open_file(uri: str, copy: dict | None = None) -> AbstractContextManager:
    """Open a file for random access, using its `ChunkedFile` copy if one is given."""
    if copy:
        return nullcontext(ChunkedFile(**copy))
    fs, path = resolve_uri(uri)
    return fs.open_input_file(path)


def map_file_partitions(
    files_df: DataFrame,
    func: Callable[[Iterable[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition of `files_df`, whose rows describe files or file ranges.

    The result contains only the columns in `schema_ddl`.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return files_df.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class ChunkedFile:
    """Decompressed data stored as numbered, fixed-size chunks so tasks can write it in parallel.

    The read methods mirror Arrow's file interface.
    """

    folder: str
    piece_bytes: int
    length: int

    def size(self) -> int:
        return self.length

    def read_at(self, nbytes: int, offset: int) -> bytes:
        (fs, folder), parts, end = (
            resolve_uri(self.folder),
            [],
            min(offset + nbytes, self.length),
        )
        while offset < end:
            chunk_index, chunk_offset = divmod(offset, self.piece_bytes)
            size = min(end - offset, self.piece_bytes - chunk_offset)
            with fs.open_input_file(f"{folder}/{chunk_index}") as chunk_file:
                parts.append(chunk_file.read_at(size, chunk_offset))
            offset += size
        return b"".join(parts)

    def get_stream(self, offset: int, nbytes: int) -> io.RawIOBase:
        return _ByteRangeReader(self, offset, offset + nbytes)

    def write(self, content: Iterable[bytes], start: int, end: int) -> tuple[int, int]:
        """Write the chunks that begin in `[start, end)`, given the content from `start` onward.

        Returns the CRC-32 and end offset of the written chunks. Each chunk is written to a
        temporary path and renamed when complete, so retries and concurrent task attempts are safe.
        """
        (fs, folder), crc = resolve_uri(self.folder), 0
        start_index, stop_index = (
            -(-offset // self.piece_bytes) for offset in (start, end)
        )
        fs.create_dir(folder)
        for chunk_index, parts in groupby(self._cut(content, start), itemgetter(0)):
            if chunk_index >= stop_index:
                break
            if chunk_index >= start_index:
                temp_path = f"{folder}/{chunk_index}-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as chunk_file:
                    for _, part in parts:
                        chunk_file.write(part)
                        crc = zlib.crc32(part, crc)
                fs.move(temp_path, f"{folder}/{chunk_index}")
        return crc, min(stop_index * self.piece_bytes, self.length)

    def _cut(
        self, content: Iterable[bytes], offset: int
    ) -> Iterator[tuple[int, memoryview]]:
        for remaining in map(memoryview, content):
            while remaining:
                chunk_index, chunk_offset = divmod(offset, self.piece_bytes)
                part = remaining[: self.piece_bytes - chunk_offset]
                yield chunk_index, part
                remaining = remaining[len(part) :]
                offset = offset + len(part)


class _ByteRangeReader(io.RawIOBase):
    def __init__(self, copy: ChunkedFile, offset: int, end: int) -> None:
        self._copy = copy
        self._offset = offset
        self._end = end

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        remaining = self._end - self._offset
        content = self._copy.read_at(
            remaining if size < 0 else min(size, remaining), self._offset
        )
        self._offset += len(content)
        return content
