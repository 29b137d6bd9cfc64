"""Directory helpers for any file system Spark is configured to use: local disk, HDFS or an object store."""

import os
import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\[\]{}*?])", r"\\\1", str(path))


def resolve_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory URI to a PyArrow file system and path for use in Python workers."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


class Folder:
    """A directory on a Hadoop-compatible file system. ``location`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.location: str = self._path.toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop.Path(self._path, name))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._hadoop.Path(self._path, name))

    def entries(self, pattern: str = "[!_.]*") -> Iterator[str]:
        """List entry names matching a glob pattern. The default excludes the hidden entries that Spark skips."""
        statuses = self._files.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return (status.getPath().getName() for status in statuses)
