"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. File names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path(self.path))

    def create(self, name: str = "") -> None:
        """Create the directory, or the subdirectory `name`, along with any missing parents."""
        self._file_system.mkdirs(self._resolve(name))

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._file_system.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._resolve(pattern))
        if not matches:
            return []
        # Fetch all paths in one Py4J call; a call per path would take far longer than the listing.
        jvm_paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        paths = (
            self._jvm.scala.Predef.genericWrapArray(jvm_paths)
            .mkString("\0")
            .split("\0")
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def modified_at(self, name: str) -> float:
        """Return a file's modification time in seconds since the epoch."""
        return (
            self._file_system.getFileStatus(self._resolve(name)).getModificationTime()
            / 1000
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._resolve(name)).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._file_system.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_name = f"{name}.{uuid.uuid4().hex}.tmp"
        with closing(
            self._file_system.create(self._resolve(temp_name), False)
        ) as stream:
            stream.write(content)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str, missing_ok: bool = False) -> None:
        """Rename a file or subdirectory. A missing source is ignored if `missing_ok` is set."""
        if missing_ok and not self.has(name):
            return
        if not self._file_system.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
