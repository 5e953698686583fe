"""Decompress a bzip2 file from an arbitrary offset. Runs on executors and is pickled by value.

bzip2 blocks are compressed independently, and each starts with a 48-bit marker that need not be
byte-aligned. The block between two markers is wrapped in a standalone stream, which the standard
library then decompresses and verifies against the block's checksum.
"""

from __future__ import annotations

import bz2
from collections.abc import Iterator
from itertools import chain, pairwise

import pyarrow as pa

# Magic numbers for the start of a block and the end of a stream. Each is followed by a checksum.
_BLOCK, _END = 0x314159265359, 0x177245385090
_MARK_BITS = 48
_CHECKSUM_BITS = 32
_HEADER = b"BZh9"
_SEARCH_BYTES = 1 << 20


class InvalidBlockError(ValueError):
    """The data between two markers is invalid, due to corruption or a false-positive marker."""


def blocks(file: pa.NativeFile, start: int) -> Iterator[tuple[int, bytes]]:
    """Yield (byte offset, decompressed data) for each block starting at or after byte `start`."""
    initial_markers = [] if start else [(-_MARK_BITS - _CHECKSUM_BITS, _END)]
    markers = chain(initial_markers, _find_markers(file, start), [(None, None)])
    for (bit_offset, marker), (next_marker_bit, _) in pairwise(markers):
        if marker == _END:
            _check_next_stream(
                file,
                -(-(bit_offset + _MARK_BITS + _CHECKSUM_BITS) // 8),
                next_marker_bit,
            )
        elif next_marker_bit is None:
            raise EOFError("the last block is cut off")
        else:
            yield bit_offset // 8, _decompress_block(file, bit_offset, next_marker_bit)


def _find_markers(file: pa.NativeFile, start: int) -> Iterator[tuple[int, int]]:
    """Yield the bit offset and value of each marker.

    At any bit alignment a marker covers five whole bytes, which serve as the search pattern.
    """
    for offset in range(start, file.size(), _SEARCH_BYTES):
        chunk = file.read_at(_SEARCH_BYTES + 6, offset)
        matches = []
        for marker in (_BLOCK, _END):
            for shift in range(8):
                pattern = (marker << 8 - shift).to_bytes(7)[1:6]
                pos = 0
                while (pos := chunk.find(pattern, pos + 1, -1)) > 0:
                    candidate = int.from_bytes(chunk[pos - 1 : pos + 6])
                    if (candidate >> 8 - shift) % 2**_MARK_BITS == marker:
                        matches.append((8 * (offset + pos - 1) + shift, marker))
        yield from sorted(matches)


def _check_next_stream(
    file: pa.NativeFile, offset: int, next_marker_bit: int | None
) -> None:
    """Check that a stream is followed by EOF, or by a stream header and then the next marker."""
    has_header = file.read_at(3, min(offset, file.size())) == _HEADER[:3]
    if offset != file.size() and not (
        has_header and next_marker_bit == 8 * (offset + len(_HEADER))
    ):
        raise InvalidBlockError(f"no stream starts at byte {offset}")


def _decompress_block(file: pa.NativeFile, start_bit: int, end_bit: int) -> bytes:
    num_bits = end_bit - start_bit
    compressed = file.read_at(-(-end_bit // 8) - start_bit // 8, start_bit // 8)
    block = int.from_bytes(compressed) >> -end_bit % 8 & (1 << num_bits) - 1
    # A single-block stream has the same checksum as its block.
    checksum = (
        block >> max(num_bits - _MARK_BITS - _CHECKSUM_BITS, 0)
        & (1 << _CHECKSUM_BITS) - 1
    )
    stream = (block << _MARK_BITS | _END) << _CHECKSUM_BITS | checksum
    num_bits += _MARK_BITS + _CHECKSUM_BITS
    try:
        return bz2.decompress(
            _HEADER + (stream << -num_bits % 8).to_bytes(-(-num_bits // 8))
        )
    except (OSError, ValueError):
        raise InvalidBlockError(f"no block starts at bit {start_bit}") from None
