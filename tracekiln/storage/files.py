"""Access paths and small control files using Spark's file systems and credentials."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

from tracekiln.storage.task_files import arrow_uri


def join(folder: str, *names: str) -> str:
    """Append path segments to the path or URI `folder`."""
    return "/".join([str(folder).rstrip("/"), *names])


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def arrow_uri(self) -> str:
        """Return the equivalent URI for the Arrow file systems used by Python tasks."""
        return arrow_uri(self.uri())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def contains(self, other: Location) -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return join(other.uri(), "").startswith(join(self.uri(), ""))

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def head(self, max_bytes: int) -> bytes:
        """Read up to `max_bytes` bytes from the start of this file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def read(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        return self.head(self._system.getFileStatus(self._path).getLen())

    def create(self, content: bytes = b"", overwrite: bool = False) -> None:
        """Write a small file. Fails if it already exists, unless `overwrite` is set."""
        with closing(self._system.create(self._path, overwrite)) as stream:
            stream.write(content)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri()} to {target.uri()}")


class ManagedFolder(Location):
    """A folder created by this object, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


class ScratchFolder(ManagedFolder):
    """A temporary folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._path)
