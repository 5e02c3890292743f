"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


class StoragePath:
    """A fully qualified path, used to manage small table metadata files."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._text = self._path.toString().rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        child._path = self._new_path(child._text)
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(
            match.getPath().toString()[len(self._text) + 1 :] for match in matches
        )

    def has_subfolder(self) -> bool:
        """Return whether this directory contains a subdirectory."""
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            if entries.next().isDirectory():
                return True
        return False

    def make_folder(self) -> StoragePath:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def make_temporary_child(self, name: str) -> StoragePath:
        """Create a new subdirectory that is deleted on application exit."""
        child = self / name
        if child.exists():
            raise FileExistsError(str(child))
        self._files.deleteOnExit(child.make_folder()._path)
        return child

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
