"""Hadoop FileSystem helpers for publishing tables on any file system Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a URI. Names passed to its methods are relative paths."""

    _reserved: set[str] = set()

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path refers to a file."""
        return self._system.getFileStatus(self._hadoop_path(self.path)).isFile()

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory."""
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move(self, name: str, target: str) -> None:
        """Rename a subdirectory. The target must not exist."""
        self._system.mkdirs(self._locate(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._locate(name), self._locate(target)
        ):
            raise FileExistsError(f"{self.path}/{target} was written by another job")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name that this run can later `release`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._reserved.add(f"{self.path}/{name}")
        return name

    def claim(self, name: str) -> None:
        """Register a subdirectory that Spark just created for this run so that `release` can delete it."""
        self._reserved.add(f"{self.path}/{name}")

    def release(self, name: str) -> None:
        """Delete a subdirectory reserved by this run, or one nested inside it. Other paths are ignored."""
        if f"{self.path}/{name.partition('/')[0]}" in self._reserved:
            self._system.delete(self._locate(name), True)
            self._reserved.discard(f"{self.path}/{name}")
