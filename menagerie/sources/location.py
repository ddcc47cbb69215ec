"""File and directory operations on any file system that Spark is configured to access."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A Hadoop file system path, used for metadata operations around Spark reads and writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, relative_path: str) -> Location:
        child = copy.copy(self)
        child.uri = f"{self.uri}/{relative_path}"
        return child

    def resolve(self, path: str) -> Location:
        """Resolve a path that is either a full URI or relative to this directory."""
        return Location(self.spark, path) if urlsplit(path).scheme else self / path

    def __str__(self) -> str:
        return self.uri

    @property
    def pattern(self) -> str:
        """The glob-escaped URI, safe to pass to a Spark reader."""
        return escape_glob(self.uri)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        matches = self._fs.globStatus(self._new_path(f"{self.pattern}/{pattern}")) or []
        return [match.getPath().toString()[len(self.uri) + 1 :] for match in matches]

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fail if the target already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, creating parent directories as needed."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def temporary_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that Hadoop deletes when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(
        self, prefix: str, keep_on_error: bool = False
    ) -> Iterator[Location]:
        """Create a temporary subdirectory for the duration of a ``with`` block."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        succeeded = False
        temp_dir.make_folder()
        try:
            yield temp_dir
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self._fs.delete(temp_dir._path, True)

    @property
    def _path(self):
        return self._new_path(self.uri)
