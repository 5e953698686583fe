"""Random access into the deflate stream of a gzip file or zip member. Pickled by value.

Blocks can start at any bit and have no marker, so candidate offsets are found by matching the block
header format (RFC 1951) and checked by trial decompression. A block may also back-reference the
preceding 32 KiB window, which a task does not have yet. The task inflates with placeholder windows,
and the trailing output bytes then reveal which window positions they were copied from (Kerbiriou
and Chikhi, "Parallel decompression of gzip-compressed files", 2019).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 15
BLANK_WINDOW = bytes(WINDOW_BYTES)

_SEARCH_BYTES = 1 << 15
_READ_BYTES = 1 << 20
_CHUNK_BYTES = 8 << 20
# Bit widths of the header fields (BFINAL + BTYPE, HLIT, HDIST, HCLEN) and of one code length.
_FIELDS = (3, 5, 5, 4)
_LENGTH_BITS = 3
_LENGTHS = 19
_INNER_DYNAMIC_BLOCK, _MAX_EXTRA_CODES = 0b100, 29
# An empty non-final block as (value, bit width) pairs. Its bit length is odd, so repeating it can
# pad to any bit offset within a byte.
_EMPTY_BLOCK = [
    *zip((_INNER_DYNAMIC_BLOCK, 0, 0, _LENGTHS - 4), _FIELDS, strict=True),
    *((int(index in (2, 17)), _LENGTH_BITS) for index in range(_LENGTHS)),
    *((1, 1), (127, 7), (1, 1), (107, 7), (0, 3)),
]
_CRC_POLYNOMIAL = 0xEDB88320


@dataclass(frozen=True)
class Stream:
    """A deflate stream that ends before byte `end` of a file. Corrupt data raises `zlib.error`."""

    file: pa.NativeFile
    end: int

    def first_block(self, start: int, stop: int) -> int | None:
        """Return the bit offset of the first plausible block in bytes [`start`, `stop`), or None."""
        for offset in range(start, stop, _SEARCH_BYTES):
            size = min(_SEARCH_BYTES, stop - offset)
            for bit_offset in (
                _find_header_candidates(self.file.read_at(size + 16, offset), size)
                + 8 * offset
            ):
                if self._inflates(int(bit_offset)):
                    return int(bit_offset)
        return None

    def inflate(
        self, first: int, window: bytes, stop_bit: int | None = None
    ) -> Iterator[bytes]:
        """Yield decompressed chunks of the blocks from bit `first` to `stop_bit` (the end if None)."""
        inflater = zlib.decompressobj(-zlib.MAX_WBITS, window)
        end = self.end if stop_bit is None else -(-stop_bit // 8)
        for offset in range(first // 8, end, _READ_BYTES):
            if inflater.eof:
                raise zlib.error("the stream ends too early")
            compressed = self.file.read_at(min(_READ_BYTES, end - offset), offset)
            if offset == first // 8:
                compressed = (
                    _alignment_prefix(compressed[0], first % 8) + compressed[1:]
                )
            while chunk := inflater.decompress(compressed, _CHUNK_BYTES):
                yield chunk
                compressed = inflater.unconsumed_tail
        if inflater.unused_data or inflater.eof != (stop_bit is None):
            raise zlib.error("the stream does not end where it should")

    def trace(self, first: int, stop_bit: int | None) -> tuple[int, bytes]:
        """Return a range's decompressed size and the back-reference map used by `next_window`."""
        positions, tails = np.arange(WINDOW_BYTES), []
        # The two placeholder windows differ at every position, and each byte pair encodes its position.
        for placeholder in (positions, positions + 1 + (positions >> 8)):
            size = 0
            tail = placeholder.astype(np.uint8).tobytes()
            for chunk in self.inflate(first, tail, stop_bit):
                size = size + len(chunk)
                tail = (tail + chunk[-WINDOW_BYTES:])[-WINDOW_BYTES:]
            tails.append(tail)
        return size, zlib.compress(b"".join(tails), 1)

    def _inflates(self, start_bit: int) -> bool:
        stop_bit = start_bit + 8 * _SEARCH_BYTES
        try:
            for _ in self.inflate(
                start_bit,
                BLANK_WINDOW,
                stop_bit if stop_bit < 8 * (self.end - 1) else None,
            ):
                pass
        except zlib.error:
            return False
        return True


def next_window(window: bytes, origins: bytes) -> bytes:
    """Return the window after a traced range by resolving `origins` against the previous one."""
    tail_a, tail_b = np.frombuffer(zlib.decompress(origins), np.uint8).reshape(
        2, WINDOW_BYTES
    )
    positions = ((tail_b - tail_a).astype(np.int64) - 1) << 8 | tail_a
    return np.where(
        tail_a == tail_b, tail_a, np.frombuffer(window, np.uint8)[positions]
    ).tobytes()


def partial_crc(crc: int, trailing_bytes: int) -> int:
    """Return a range's XOR contribution to the combined CRC-32, given the byte count after it."""
    power = 1 << 23
    while trailing_bytes:
        crc = _multiply_crc_polynomials(power, crc) if trailing_bytes & 1 else crc
        power = _multiply_crc_polynomials(power, power)
        trailing_bytes = trailing_bytes >> 1
    return crc


def _multiply_crc_polynomials(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC_POLYNOMIAL * (b & 1)
    return product


def _find_header_candidates(compressed: bytes, size: int) -> np.ndarray:
    """Find bit offsets in the first `size` bytes with valid counts and a complete Huffman code."""
    values = np.frombuffer(compressed.ljust(size + 16, b"\0"), np.uint8).astype(
        np.uint16
    )
    lookahead = (
        (values[:-1] | values[1:] << 8)[:, None] >> np.arange(8, dtype=np.uint16)
    ).ravel()
    candidates = np.flatnonzero(lookahead[: 8 * size] & 7 == _INNER_DYNAMIC_BLOCK)
    _, hlit, hdist, hclen = (
        lookahead[candidates + sum(_FIELDS[:index])] & (1 << width) - 1
        for index, width in enumerate(_FIELDS)
    )
    positions = np.arange(_LENGTHS)
    code_lengths = (
        lookahead[candidates[:, None] + sum(_FIELDS) + _LENGTH_BITS * positions] & 7
    )
    kraft_sum = (
        (128 >> code_lengths) * ((code_lengths > 0) & (positions < hclen[:, None] + 4))
    ).sum(axis=1)
    return candidates[
        (kraft_sum == 128) & (np.maximum(hlit, hdist) <= _MAX_EXTRA_CODES)
    ]


def _alignment_prefix(byte: int, skipped: int) -> bytes:
    """Replace the `skipped` low bits of `byte` with empty blocks, preserving bit alignment."""
    bits, num_bits = 0, 0
    while num_bits % 8 != skipped:
        for value, width in _EMPTY_BLOCK:
            bits = bits | value << num_bits
            num_bits = num_bits + width
    return (bits | byte >> skipped << num_bits).to_bytes(num_bits // 8 + 1, "little")
