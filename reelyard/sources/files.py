"""File metadata and small-file I/O for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, independent of how its path was specified."""
        return self._system.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        return self._system.exists(self._as_path(self._path, name))

    def stamp(self, name: str) -> str:
        """Return a fingerprint of a file or folder (name, size and modification time) for change detection."""
        path = self._as_path(self._path, name)
        modified_at = self._system.getFileStatus(path).getModificationTime()
        return (
            f"{name} {self._system.getContentSummary(path).getLength()} {modified_at}"
        )

    def read_head(self, name: str, size: int) -> bytes:
        """Read up to `size` bytes from the start of a file."""
        stream = self._system.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_head(name, 2**31 - 1).decode()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder, yield its path, and delete it recursively on exit."""
        path = self._as_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        try:
            yield path.toString()
        finally:
            self._system.delete(path, True)

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._as_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(
            temp_path, self._as_path(self._path, name)
        ):
            raise FileExistsError(f"{self._path}/{name} was written by another job")
