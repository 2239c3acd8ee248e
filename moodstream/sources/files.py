"""File system helpers for the jobs, backed by the Hadoop FileSystem that a path resolves to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory's root-relative path, modification time (epoch milliseconds) and size in bytes."""

    path: str
    modified: int
    size: int


class DiskUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class RootedFileSystem:
    """Hadoop FileSystem wrapper that resolves all paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def locate(self, path: str = "") -> str:
        """Resolve a relative path against the root."""
        return f"{self.root}/{path}" if path else self.root

    def uri(self, path: str = "") -> str:
        """Return the fully qualified URI, including the scheme, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_local(self) -> bool:
        """Return whether the root is on a local disk or mount."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str = "") -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str = "") -> None:
        self._system.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[FileEntry]:
        """List the files and directories matching a glob pattern such as `points/write=*`."""
        depth = pattern.count("/") + 1
        statuses = (
            self._system.globStatus(
                self._path_class(f"{escape_glob(self.root)}/{pattern}")
            )
            or []
        )
        return [
            FileEntry(
                "/".join(stat.getPath().toString().split("/")[-depth:]),
                stat.getModificationTime(),
                stat.getLen(),
            )
            for stat in statuses
        ]

    def usage(self, path: str = "") -> DiskUsage:
        """Return the recursive file count and size of a path."""
        summary = self._system.getContentSummary(self._path(path))
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. If it already exists, leave it unchanged and return False."""
        with self.draft() as staging_path:
            self.write_text(staging_path, text)
            return self.move(staging_path, path)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique staging path to write to and `move`. It is hidden from Spark readers and deleted on exit."""
        staging_path = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._system.delete(self._path(staging_path), True)

    def move(self, source: str, target: str) -> bool:
        """Rename a file or directory. If the target already exists, leave it unchanged and return False."""
        if self.exists(target):
            return False
        moved = self._system.rename(self._path(source), self._path(target))
        if not moved and not self.exists(target):
            raise OSError(
                f"could not move {self.locate(source)} to {self.locate(target)}"
            )
        # If a concurrent writer creates the target directory first, the rename nests the source inside it.
        is_dir = self._system.getFileStatus(self._path(target)).isDirectory()
        return moved and not (
            is_dir and self.exists(f"{target}/{source.rpartition('/')[2]}")
        )

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named directory that is deleted on application exit, and return its full path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(name)
        self._system.deleteOnExit(self._path(name))
        return self.locate(name)

    def _path(self, path: str):
        return self._path_class(self.locate(path))
