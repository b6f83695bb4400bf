"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession

# File systems with atomic directory renames. Object stores copy each file instead.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


class StorageUsage(NamedTuple):
    """The recursive file count and total size of a path."""

    files: int
    bytes: int


class Folder:
    """A directory on a Hadoop file system. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, for use outside Spark."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def is_posix(self) -> bool:
        """Return whether this is a mounted file system, as opposed to HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def renames_atomically(self) -> bool:
        """Return whether the file system renames directories atomically, without copying."""
        return self._files.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES

    def usage(self) -> StorageUsage:
        """Return the number and total size of the files at or below this path."""
        summary = self._files.getContentSummary(self._to_path(self.path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._to_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """List the relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._to_path(self / pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._to_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raises ``OSError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(
            self._files.create(self._to_path(self / temp_name), False)
        ) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raises ``OSError`` if the target already exists."""
        source = self._to_path(self / name)
        target = self._to_path(self / new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Could not rename {self / name} to {new_name}")

    def remove(self, name: str) -> None:
        """Delete a subdirectory recursively."""
        self._files.delete(self._to_path(self / name), True)
