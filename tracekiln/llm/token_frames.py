"""Read and write token id shards, with one zstandard frame per document.

Each shard starts with a skippable frame containing the id width and the SHA-256 of the shared
dictionary. This keeps it a valid zstandard stream and prevents decoding with the wrong dictionary.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from tracekiln.llm.batches import CHUNK_BYTES, chunk_slices
from tracekiln.llm.ragged import RaggedArray, changes, lengths_to_offsets
from tracekiln.llm.token_ids import Vocabulary

_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
# Samples must total at least this multiple of the dictionary size for training to generalize.
_SAMPLE_FACTOR = 10
_MIN_DICTIONARY_BYTES, _MIN_SAMPLES = 256, 8


@dataclass(frozen=True)
class IdSerializer:
    """Encodes each text as token ids plus `end_id`, in little-endian integers `id_bytes` wide."""

    vocabulary: Vocabulary
    end_id: int
    id_bytes: int

    def __call__(self, texts: pa.Array) -> RaggedArray:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids = self.vocabulary.encode(RaggedArray.from_binary(texts))
        terminated_ids = np.insert(
            ids.values.astype(f"<u{self.id_bytes}"), ids.ends, self.end_id
        )
        return RaggedArray.from_lengths(terminated_ids, ids.lengths + 1)


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a zstandard dictionary on `samples`. Return empty bytes if there is too little data."""
    size = min(max_bytes, sum(map(len, samples)) // _SAMPLE_FACTOR)
    if size < _MIN_DICTIONARY_BYTES:
        return b""
    if len(samples) < _MIN_SAMPLES:
        samples = [
            part.tobytes()
            for part in np.array_split(bytearray().join(samples), _MIN_SAMPLES)
        ]
    return zstandard.train_dictionary(
        size, samples, k=200, d=6, split_point=1.0
    ).as_bytes()


@dataclass(frozen=True)
class ShardStore:
    """Executor-side reader and writer for the shard directory at `uri`."""

    uri: str
    dictionary: bytes
    id_bytes: int

    def write(
        self, batches: Iterator[pa.RecordBatch], serialize: IdSerializer, level: int
    ) -> Iterator[pa.RecordBatch]:
        """Write a partition to a new shard and yield an index entry for each document.

        Each task attempt uses a unique file name, so a failed attempt only leaves an orphan file
        that the index never references.
        """
        if (first_batch := next(batches, None)) is None:
            return
        fs, folder = FileSystem.from_uri(self.uri)
        shard_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(
            level, self._shared(), write_checksum=True
        )
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{shard_name}", compression=None) as file:
            offset, start = file.write(self._header()), 0
            for batch in chain([first_batch], batches):
                for chunk in chunk_slices(batch["text"], 2 * CHUNK_BYTES):
                    ids = serialize(batch["text"][chunk])
                    frames = [compressor.compress(document) for document in ids]
                    frame_offsets = lengths_to_offsets([len(frame) for frame in frames])
                    entries = {
                        "doc_id": batch["doc_id"][chunk],
                        "start": start + ids.starts,
                        "n_tokens": ids.lengths,
                        "shard": pa.repeat(shard_name, len(ids)),
                        "offset": offset + frame_offsets[:-1],
                        "length": np.diff(frame_offsets),
                    }
                    offset, start = offset + file.write(b"".join(frames)), start + len(
                        ids.values
                    )
                    yield pa.record_batch(entries)

    def read(self, entries: pa.StructArray) -> Iterator[pa.Array]:
        """Yield the ids at each `shard`, `offset` and `length`, coalescing adjacent reads."""
        fs, folder = FileSystem.from_uri(self.uri)
        decompressor = zstandard.ZstdDecompressor(self._shared())
        header = self._header()
        shard_names = entries.field("shard").to_numpy(zero_copy_only=False)
        starts = entries.field("offset").to_numpy()
        ends = starts + entries.field("length").to_numpy()
        for lo, hi in pairwise(
            [*np.flatnonzero(changes(shard_names)), len(shard_names)]
        ):
            with fs.open_input_file(f"{folder}/{shard_names[lo]}") as file:
                if file.read(len(header)) != header:
                    raise ValueError(
                        f"{shard_names[lo]} was not written with this dictionary"
                    )
                for frames in _read_frames(file, starts[lo:hi], ends[lo:hi]):
                    decompressed = pa.array(
                        [decompressor.decompress(frame) for frame in frames]
                    )
                    ids = RaggedArray.from_binary(decompressed, f"<u{self.id_bytes}")
                    yield RaggedArray(
                        ids.values.astype(np.int32), ids.offsets
                    ).to_lists()

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )

    def _header(self) -> bytes:
        payload = bytes([self.id_bytes]) + hashlib.sha256(self.dictionary).digest()
        return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(payload)) + payload


def _read_frames(
    file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray
) -> Iterator[RaggedArray]:
    is_range_start = changes(starts // CHUNK_BYTES) | (starts != np.roll(ends, 1))
    for lo, hi in pairwise([*np.flatnonzero(is_range_start), len(starts)]):
        content = file.read_at(ends[hi - 1] - starts[lo], starts[lo])
        lengths = ends[lo:hi] - starts[lo:hi]
        yield RaggedArray.from_lengths(np.frombuffer(content, np.uint8), lengths)
