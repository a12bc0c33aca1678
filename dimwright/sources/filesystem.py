"""Manage folders and small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, for code unaware of Spark's default file system."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._at(""))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(""))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_number(self, name: str) -> int:
        """Return the highest n for which ``name.format(n)`` exists, or 0 if there is none.

        Entries must be numbered from 1 without gaps. Exponential search needs only a few existence
        checks, whereas listing the folder gets slower with every entry.
        """

        def is_missing(number: int) -> bool:
            return not self._fs.exists(self._at(name.format(number)))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, or raise ``FileExistsError`` if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def new_subfolder(self) -> Iterator[str]:
        """Yield a unique subfolder path to write to, and delete it if the block fails."""
        name = uuid.uuid4().hex
        try:
            yield f"{self.path}/{name}"
        except Exception:
            self._fs.delete(self._at(name), True)
            raise

    @contextmanager
    def subfolder_until_done(self) -> Iterator[str]:
        """Yield a unique subfolder path, deleted on success and kept for a retry on failure."""
        name = uuid.uuid4().hex
        yield f"{self.path}/{name}"
        self._fs.delete(self._at(name), True)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a unique subfolder path and always delete it on exit."""
        name = uuid.uuid4().hex
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)

    def application_subfolder(self) -> str:
        """Create a new subfolder that is removed when the Spark application exits."""
        name = uuid.uuid4().hex
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"
