"""Corpus-wide counting of hashed keys, to find which keys in each block occur in multiple texts.

Most keys occur in only one text. Finding the few shared ones costs about three bytes of shuffle per
key. Each block deduplicates its keys first, so even a key present in every text is shuffled at most
once per block. Keys are shuffled as sorted, compressed runs, one per hash bucket.

A key is identified by its bucket plus 32 more hash bits. Colliding keys are counted together, so
totals are never underestimated and equal keys always get the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tracekiln.llm.blocks import Blocks
from tracekiln.llm.ragged import changes

# Sentinel result for a key that occurs in only one text.
UNSHARED = 0

_REPORT_SCHEMA = (
    "bucket int, block int, size int, codes binary, counts binary, places binary"
)
_RESPONSE_SCHEMA = "block int, bucket int, size int, codes binary, answers binary"


class BlockKeys(NamedTuple):
    """A block's 64-bit key `hashes`, each with its row index and 32-bit position in the block."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


class SharedKeys(NamedTuple):
    """Total count and first occurrence (block and position) of each key found in multiple texts."""

    totals: np.ndarray
    first_blocks: np.ndarray
    first_places: np.ndarray


@dataclass(frozen=True)
class KeyCounter:
    """Counts keys across `2 ** bucket_bits` hash buckets."""

    bucket_bits: int

    @classmethod
    def sized_for(cls, blocks: Blocks) -> KeyCounter:
        """Create a counter where each bucket holds one to two blocks' worth of keys."""
        return cls(blocks.count.bit_length() - 1)

    def take(
        self,
        blocks: Blocks,
        extract_keys: Callable[[pa.Table], BlockKeys],
        compute_results: Callable[[SharedKeys], np.ndarray],
    ) -> DataFrame:
        """Count keys and return 32-bit results for each block's shared keys, for `look_up`."""
        reports_df = blocks.apply(partial(self._report, extract_keys), _REPORT_SCHEMA)
        buckets = reports_df.repartition(blocks.tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda bucket: _aggregate_reports(bucket, compute_results), _RESPONSE_SCHEMA
        )

    def look_up(self, results: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Return the result for each of a block's key hashes, or `UNSHARED` if there is none."""
        results = results.sort_by("bucket")
        shared_codes = _repeat_per_entry(results, "bucket").astype(
            np.uint64
        ) << 32 | _decode_key_codes(results)
        if not len(shared_codes):
            return np.full(len(hashes), UNSHARED, np.uint32)
        codes = self._shorten(hashes)
        idx = np.searchsorted(shared_codes[:-1], codes)
        return np.where(
            shared_codes[idx] == codes, _unpack(results, "answers")[idx], UNSHARED
        )

    def _shorten(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> 32 - self.bucket_bits

    def _report(
        self, extract_keys: Callable[[pa.Table], BlockKeys], block: pa.Table
    ) -> pa.Table:
        keys = extract_keys(block)
        order = np.argsort(keys.hashes)
        codes = self._shorten(keys.hashes[order])
        row_ids = keys.owners[order]
        run_starts = np.flatnonzero(changes(codes))
        in_one_text = np.add.reduceat(changes(codes, row_ids), run_starts) == 1
        return _runs(
            ("bucket", codes[run_starts] >> 32),
            ("block", block["block"][0]),
            codes[run_starts].astype(np.uint32),
            counts=np.where(in_one_text, 1, np.diff(run_starts, append=len(codes))),
            places=np.minimum.reduceat(keys.places[order], run_starts),
        )


def _aggregate_reports(
    reports: pa.Table, compute_results: Callable[[SharedKeys], np.ndarray]
) -> pa.Table:
    """Sum one bucket's partial counts and emit results for every block that has a shared key."""
    reports = reports.sort_by("block")
    codes = _decode_key_codes(reports)
    block_ids = _repeat_per_entry(reports, "block")
    sort_keys = np.sort(
        codes.astype(np.uint64) << 32 | np.arange(len(codes), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    run_starts = np.flatnonzero(changes(sort_keys >> 32))
    totals = np.add.reduceat(
        _unpack(reports, "counts")[order], run_starts, dtype=np.int64
    )

    is_shared = totals > 1
    key_results = np.full(len(run_starts), UNSHARED, np.uint32)
    first_idx = order[run_starts[is_shared]]
    shared_keys = SharedKeys(
        totals[is_shared], block_ids[first_idx], _unpack(reports, "places")[first_idx]
    )
    key_results[is_shared] = compute_results(shared_keys)
    results = np.empty(len(codes), np.uint32)
    results[order] = np.repeat(key_results, np.diff(run_starts, append=len(codes)))
    has_result = results != UNSHARED
    source = ("bucket", reports["bucket"][0])
    return _runs(
        ("block", block_ids[has_result]),
        source,
        codes[has_result],
        answers=results[has_result],
    )


def _runs(
    destinations: tuple[str, np.ndarray],
    source: tuple[str, pa.Scalar],
    codes: np.ndarray,
    **values: np.ndarray,
) -> pa.Table:
    """Compress entries into one row per destination.

    Each destination's entries must be contiguous and sorted by ascending code.
    """
    (dest_col, dest_ids), (source_col, source_id) = destinations, source
    is_run_start = changes(dest_ids)
    bounds = np.append(np.flatnonzero(is_run_start), len(codes))
    columns = {
        dest_col: dest_ids[is_run_start].astype(np.int32),
        source_col: pa.repeat(source_id, len(bounds) - 1),
        "size": np.diff(bounds).astype(np.int32),
    }
    compressor = zstandard.ZstdCompressor(level=1)
    deltas = np.where(is_run_start, codes, codes - np.roll(codes, 1))
    for name, array in {"codes": deltas, **values}.items():
        # Split into byte planes so the mostly zero high bytes are contiguous and compress well.
        planes = array.astype("<u4").view(np.uint8).reshape(-1, 4).T
        compressed = [
            compressor.compress(planes[:, a:b].tobytes()) for a, b in pairwise(bounds)
        ]
        columns[name] = pa.array(compressed, pa.binary())
    return pa.table(columns)


def _unpack(runs: pa.Table, col_name: str) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    planes = [np.empty((4, 0), np.uint8)]
    for compressed in runs[col_name].to_pylist():
        planes.append(
            np.frombuffer(decompressor.decompress(compressed), np.uint8).reshape(4, -1)
        )
    return np.stack(np.hstack(planes), axis=1).reshape(-1).view("<u4")


def _decode_key_codes(runs: pa.Table) -> np.ndarray:
    deltas = np.split(_unpack(runs, "codes"), np.cumsum(runs["size"].to_numpy()))
    return np.concatenate([np.cumsum(run, dtype=np.uint32) for run in deltas])


def _repeat_per_entry(runs: pa.Table, col_name: str) -> np.ndarray:
    return np.repeat(runs[col_name].to_numpy(), runs["size"].to_numpy())
