"""Helpers for small metadata files on any Hadoop-compatible file system."""

import copy
import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = (
            self._files.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with the given name."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        return [status.getPath().getName() for status in self._sorted_listing()]

    def last_name(self) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        listing = self._sorted_listing()
        return listing[-1].getPath().getName() if listing else None

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Write a new JSON file atomically, without overwriting an existing one."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry to ``new_name`` in ``target``, failing if the destination exists."""
        src_path = self._entry(name)
        dst_path = target._entry(new_name)
        if target.has(new_name) or not self._files.rename(src_path, dst_path):
            raise FileExistsError(f"cannot create {target.path}/{new_name}")

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _sorted_listing(self) -> Sequence:
        return self._files.globStatus(self._entry("[^.]*")) or ()


def matches_any_file(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map URI to byte size for every file at or under a path or glob, even those Spark skips."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    sizes = {}
    pending = list(fs.globStatus(path) or ())
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending.extend(fs.listStatus(status.getPath()))
        else:
            sizes[status.getPath().toUri().toString()] = status.getLen()
    return sizes
