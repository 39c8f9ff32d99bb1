"""File and directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `folder`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified `path`, so that the catalog and all readers resolve it identically."""
        return self._system.makeQualified(self._path(path)).toString()

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to `folder`."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(folder, pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def last(self, folder: str, pattern: str) -> str:
        """Return the lexicographically last name in `folder` matching a glob, or ''. Lists the directory once."""
        matches = self._glob(folder, pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else ""

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._system.open(self._path(path))) as stream:
            return self._streams.toString(stream, "UTF-8")

    def write_text(self, folder: str, filename: str, text: str) -> None:
        """Write a small file to `folder` atomically, by writing a hidden temporary file and renaming it."""
        temp_path = self._path(f"{folder}/_{filename}")
        with closing(self._system.create(temp_path, True)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp_path, self._path(f"{folder}/{filename}")):
            raise OSError(f"{folder}/{filename} could not be written.")

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        path = self._path(folder)
        if self._system.exists(path):
            raise FileExistsError(folder)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)

    def remove_temporary_folder(self, folder: str) -> None:
        """Immediately delete a directory created by `make_temporary_folder`. No-op for any other directory."""
        if self._system.cancelDeleteOnExit(self._path(folder)):
            self.remove_own_folder(folder)

    def remove_own_folder(self, folder: str) -> None:
        """Recursively delete a directory. Use only on directories the caller created during this run."""
        self._system.delete(self._path(folder), True)

    def _glob(self, folder: str, pattern: str) -> Sequence:
        """Return the matching FileStatus entries, which Hadoop sorts by path."""
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
        return self._system.globStatus(self._path(f"{escaped_folder}/{pattern}")) or ()
