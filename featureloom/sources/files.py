"""File utilities for any Spark-accessible storage, built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a path or URI. Use ``location / "name"`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, using Spark's default scheme and host if the path has none."""
        return self._system.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_number(self) -> int | None:
        """Read an integer from a single-line file, or return None if the file is missing or being rewritten."""
        try:
            text = self.read_text() if self.exists() else ""
        except Py4JJavaError:
            return None
        return int(text) if text.endswith("\n") and text.strip().isdigit() else None

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically so that readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        self.publish(temp_file)

    def publish(self, source: Location) -> None:
        """Rename a fully written ``source`` to this path, which must not already exist."""
        if not self._system.rename(source._hadoop_path, self._hadoop_path):
            raise OSError(f"could not publish {self.path}")

    def set_modified(self, epoch_millis: int) -> None:
        """Set the modification time, if the file system supports it."""
        self._system.setTimes(self._hadoop_path, epoch_millis, -1)

    def temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._hadoop_path)
        self._system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def borrowed_child(self, prefix: str) -> Iterator[Location]:
        """Yield a :meth:`temporary_child` directory and delete it when the ``with`` block exits."""
        temp_dir = self.temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._hadoop_path, True)
            self._system.cancelDeleteOnExit(temp_dir._hadoop_path)
