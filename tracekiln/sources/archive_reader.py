"""Executor-side decompression of gzip files and zip archives. This module is pickled by value.

Each compressed stream is described by a row with its identifying `path`, its containing `archive`,
its byte range [`begin`, `end`), and the recorded `crc` and `length` of its uncompressed content.
"""

from __future__ import annotations

import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from tracekiln.sources.deflate_blocks import (
    BLANK_WINDOW,
    Stream,
    partial_crc,
    next_window,
)
from tracekiln.storage.task_files import ChunkedFile, open_file

Rows = Iterable[dict]

# Layout of the gzip header and trailer (RFC 1952) and of the zip local file header.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_HEADER_BYTES = 10
_GZIP_TRAILER = "<II"
_HAS_CHECK = 2
_HAS_EXTRA = 4
_HAS_NAME = 8
_HAS_COMMENT = 16
_MEMBER_HEADER = "<26xHH"
_MAX_HEADER_BYTES = 1 << 17


def gzip_streams(files: Rows) -> Iterator[dict]:
    """Yield stream metadata for each gzip file, assuming it contains a single stream."""
    for path in map(itemgetter("path"), files):
        with open_file(path) as file:
            header = file.read_at(_MAX_HEADER_BYTES, 0)
            end = file.size() - struct.calcsize(_GZIP_TRAILER)
            if not header.startswith(_GZIP_MAGIC) or end <= _GZIP_HEADER_BYTES:
                continue
            crc, length = struct.unpack(
                _GZIP_TRAILER, file.read_at(file.size() - end, end)
            )
        flags, begin = header[3], _GZIP_HEADER_BYTES
        if flags & _HAS_EXTRA:
            begin += 2 + int.from_bytes(header[begin : begin + 2], "little")
        for field_flag in (_HAS_NAME, _HAS_COMMENT):
            begin = header.find(b"\0", begin) + 1 if flags & field_flag else begin
        begin += 2 * bool(flags & _HAS_CHECK)
        location = {"path": path, "archive": path, "begin": begin, "end": end}
        yield location | {"crc": crc, "length": length}


def zip_streams(files: Rows) -> Iterator[dict]:
    """Yield stream metadata for each zip member. `begin` is null unless the member uses DEFLATE."""
    for path in map(itemgetter("path"), files):
        with open_file(path) as file:
            try:
                members = {
                    info.filename: info for info in zipfile.ZipFile(file).infolist()
                }
            except zipfile.BadZipFile as error:
                raise ValueError(f"{path} is not a whole zip archive") from error
            for name, member in members.items():
                header = file.read_at(
                    struct.calcsize(_MEMBER_HEADER), member.header_offset
                )
                name_and_extra_bytes = sum(struct.unpack(_MEMBER_HEADER, header))
                begin = member.header_offset + len(header) + name_and_extra_bytes
                yield {
                    "path": f"{path}/{name}",
                    "archive": path,
                    "begin": (
                        begin if member.compress_type == zipfile.ZIP_DEFLATED else None
                    ),
                    "end": begin + member.compress_size,
                    "crc": member.CRC,
                    "length": member.file_size,
                }


def trace(ranges: Rows) -> Iterator[dict]:
    """Trace the DEFLATE blocks starting in bytes [`start`, `stop`). `size` is null on failure."""
    for split in ranges:
        with open_file(split["archive"]) as file:
            stream, start, stop = (
                Stream(file, split["end"]),
                split["start"],
                split["stop"],
            )
            first_bit = (
                8 * start
                if start == split["begin"]
                else stream.first_block(start, stop)
            )
            if first_bit is None:
                continue
            try:
                size, origins = stream.trace(
                    first_bit, stream.first_block(stop, stream.end)
                )
            except zlib.error:
                size, origins = None, None
        yield split | {"first": first_bit, "size": size, "origins": origins}


def hand_on_windows(traced: Rows) -> Iterator[dict]:
    """Add the preceding DEFLATE sliding `window` to each range. Ranges must be in stream order."""
    for _, splits in groupby(traced, itemgetter("path")):
        window = BLANK_WINDOW
        for split in splits:
            yield split | {"window": window}
            window = next_window(window, split["origins"])


def save_ranges(scratch: str, piece_bytes: int, ranges: Rows) -> Iterator[dict]:
    """Decompress each range into its chunks of `copy` and yield its partial CRC as `share`."""
    for split in ranges:
        output = _plain_copy_for(split["path"], scratch, piece_bytes, split["total"])
        with open_file(split["archive"]) as file:
            content = Stream(file, split["end"]).inflate(
                split["first"], split["window"]
            )
            try:
                crc, end = output.write(
                    content, split["offset"], split["offset"] + split["size"]
                )
                split_crc = partial_crc(crc, output.length - end)
            except zlib.error:
                split_crc = None
        yield split | {"copy": asdict(output), "share": split_crc}


def save_members(scratch: str, piece_bytes: int, members: Rows) -> Iterator[dict]:
    """Extract each zip member in full to its `copy`, raising an error if it is corrupt."""
    for member in members:
        output = _plain_copy_for(member["path"], scratch, piece_bytes, member["length"])
        name = member["path"].removeprefix(f"{member['archive']}/")
        with open_file(member["archive"]) as file, zipfile.ZipFile(file).open(
            name
        ) as content:
            try:
                output.write(
                    iter(partial(content.read, piece_bytes), b""), 0, output.length
                )
            except (EOFError, zipfile.BadZipFile, zlib.error) as error:
                raise ValueError(f"{member['path']} is damaged") from error
        yield {"path": member["path"], "copy": asdict(output)}


def _plain_copy_for(
    path: str, scratch: str, piece_bytes: int, length: int
) -> ChunkedFile:
    """Return the output file for `path`, hashing it to prevent path traversal out of `scratch`."""
    return ChunkedFile(
        f"{scratch}/{sha256(path.encode()).hexdigest()}", piece_bytes, length
    )
