"""File and directory operations for any file system that Spark supports."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class StagingPath(NamedTuple):
    """A unique staging path and a callback that deletes anything written to it."""

    path: str
    discard: Callable[[], object]


class FileInfo(NamedTuple):
    """File metadata, with `size` in bytes and `modified_at` in epoch seconds."""

    path: str
    size: int
    modified_at: float


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_plain_disk(self) -> bool:
        """Whether this is a mounted file system rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(folder))

    def walk(self, folder: str) -> Iterator[FileInfo]:
        """Recursively yield all files under a folder, including hidden files."""
        for entry in self._entries(folder):
            path = f"{folder}/{entry.getPath().getName()}"
            if entry.isDirectory():
                yield from self.walk(path)
            else:
                yield FileInfo(path, entry.getLen(), entry.getModificationTime() / 1000)

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def new_draft(self, parent: str) -> StagingPath:
        """Return a unique staging path under `parent`. This class can delete only these paths."""
        path = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
        return StagingPath(
            path, discard=lambda: self._system.delete(self._path(path), True)
        )

    def make_session_folder(self, parent: str) -> str:
        """Create a new, uniquely named folder that is removed when the application exits."""
        path = self.new_draft(parent).path
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))
        return path

    def move(self, source: str, target: str) -> bool:
        """Rename in a single operation. Return False and change nothing if the target exists."""
        return not self.exists(target) and self._system.rename(
            self._path(source), self._path(target)
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file, raising an error if the path already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_with_folder(self, path: str, text: str) -> bool:
        """Atomically create a file and its folder. Return False if another writer did so first.

        A rename can silently overwrite a file, but never a non-empty folder.
        """
        folder, name = posixpath.split(path)
        staging_dir = f"{folder}.{uuid.uuid4().hex}.draft"
        self.write_bytes(f"{staging_dir}/{name}", text.encode())
        self.move(staging_dir, folder)
        return self.read_text(path) == text

    def _entries(self, folder: str) -> list:
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return [entries[index] for index in range(len(entries))]
