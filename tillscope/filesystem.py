"""Directory listings and marker files on any Hadoop-compatible filesystem the session can access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A listing entry. ``folder`` is set for directories; ``size`` is only meaningful for files."""

    name: str
    uri: str
    size: int
    folder: Location | None


class Location:
    """A file or directory path, such as a plain path, ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        if parent:
            self._filesystem = parent._filesystem
        else:
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            self._filesystem = self._hadoop_path.getFileSystem(hadoop_conf)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def __truediv__(self, name: str) -> Location:
        return Location(
            self.spark, f"{self.path.rstrip('/')}/{name.strip('/')}", parent=self
        )

    def exists(self) -> bool:
        return self._filesystem.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._filesystem.isDirectory(self._hadoop_path)

    def parent(self) -> Location:
        return Location(
            self.spark, unquote(self.uri()).rpartition("/")[0] + "/", parent=self
        )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return (
            self._filesystem.makeQualified(self._hadoop_path)
            .toUri()
            .toString()
            .rstrip("/")
        )

    def overlaps(self, other: Location) -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        left = urlsplit(f"{self.uri()}/")
        right = urlsplit(f"{other.uri()}/")
        is_nested = left.path.startswith(right.path) or right.path.startswith(left.path)
        return is_nested and (left.scheme, left.hostname) == (
            right.scheme,
            right.hostname,
        )

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        statuses = self._filesystem.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self) -> list[DirectoryEntry]:
        """List this directory non-recursively. For a file, return its own entry."""
        return [
            self._entry(status)
            for status in self._filesystem.listStatus(self._hadoop_path)
        ]

    def matches(self) -> list[DirectoryEntry]:
        """Expand this path as a glob pattern and return the matching entries."""
        statuses = self._filesystem.globStatus(self._hadoop_path) or []
        return [self._entry(status) for status in statuses]

    def _entry(self, status: JavaObject) -> DirectoryEntry:
        uri = status.getPath().toUri().toString()
        path = unquote(uri)
        folder = (
            Location(self.spark, path, parent=self) if status.isDirectory() else None
        )
        return DirectoryEntry(path.rpartition("/")[2], uri, status.getLen(), folder)

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._hadoop_path)

    @contextmanager
    def temporary_child(
        self, name: str, keep_on_failure: bool = False
    ) -> Iterator[Location]:
        """Create a temporary subdirectory and delete it on exit. It must not already exist."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.make_folder()
        skip_cleanup = keep_on_failure
        try:
            yield child
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._filesystem.delete(child._hadoop_path, True)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist, creating parent directories as needed."""
        self._filesystem.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._filesystem.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def starts_with(self, signature: bytes) -> bool:
        stream = self._filesystem.open(self._hadoop_path)
        try:
            return bytes(stream.readNBytes(len(signature))) == signature
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a marker file."""
        stream = self._filesystem.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a marker file."""
        stream = self._filesystem.create(self._hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
