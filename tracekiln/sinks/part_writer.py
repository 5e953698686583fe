"""Executor-side code for writing trace part files. This module is pickled by value."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tracekiln.storage.task_files import resolve_uri

# Characters that Spark percent-encodes in partition directory names, plus glob metacharacters.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*,/:=?\\\x7f{}\[\]^]""")


def partition_path(labels: Mapping[str, str]) -> str:
    """Build a Hive-style partition path from `labels`, e.g. `site=a/run_date=2024-07-01`."""
    escaped = (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in labels.values()
    )
    return "/".join(map("=".join, zip(labels, escaped, strict=True)))


@dataclass(frozen=True)
class PartWriter:
    """Streams a task's `text` column to one file per group of consecutive rows with equal `labels`.

    Each file is staged in the `attempts` directory, and the task moves it to its final path once
    it is complete. Retries are idempotent: a retried task gets the same rows and overwrites its
    own files.
    """

    folder: str
    attempts: str
    label_names: tuple[str, ...]
    header: str
    ending: str

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), (_, attempts_dir) = resolve_uri(self.folder), resolve_uri(
            self.attempts
        )
        file_name = f"part-{TaskContext.get().partitionId():08d}{self.ending}"
        for labels, runs in groupby(_runs(batches), itemgetter(0)):
            attempt_path = f"{attempts_dir}/{uuid.uuid4().hex}{self.ending}"
            with fs.open_output_stream(attempt_path, compression="detect") as file:
                file.write(self.header.encode())
                for _, content in runs:
                    file.write(content)
            subdir = partition_path(
                dict(zip(self.label_names, labels.split("\0"), strict=False))
            )
            output_dir = f"{root}/{subdir}".rstrip("/")
            fs.create_dir(output_dir)
            fs.move(attempt_path, f"{output_dir}/{file_name}")
        return iter(())


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["labels"])
        offsets = [0, *runs.run_ends.to_pylist()]
        contents = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), b"")
        yield from zip(
            runs.values.to_pylist(),
            (text.as_buffer() for text in contents),
            strict=True,
        )
