"""Sequentially numbered commit markers for atomic writes.

Spark writes data to a new directory, then a small JSON marker pointing to that directory commits the write.
Readers locate data through the markers, so they never see partial writes and nothing has to be overwritten or deleted.
"""

from __future__ import annotations

import bisect
import json
import threading
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession

_MARKER_NAME = "{:010d}.json"
_CLAIM_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. The failed write is not visible and is safe to retry."""


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._to_path = self._hadoop.Path
        self.hadoop_path = self._to_path(self.path)
        self.files = self.hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form Spark uses to report file paths."""
        return self.files.makeQualified(self.hadoop_path).toString().rstrip("/")

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self.files.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self.files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file."""
        pending_dirs = [""]
        while pending_dirs:
            parent = pending_dirs.pop()
            for status in self.files.listStatus(self._child(parent)):
                name = parent + status.getPath().getName()
                if status.isDirectory():
                    pending_dirs.append(f"{name}/")
                else:
                    yield name, status.getLen()

    def copy_file(self, name: str, target: Folder, new_name: str) -> None:
        """Copy a file, failing if the destination exists."""
        src_path = self._child(name)
        dst_path = target._child(new_name)
        self._hadoop.FileUtil.copy(
            self.files,
            src_path,
            target.files,
            dst_path,
            False,
            False,
            self.files.getConf(),
        )

    def put_in_place(self, temp_name: str, name: str) -> None:
        """Atomically rename ``temp_name`` to ``name``, overwriting any existing file."""
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self.files.getUri(), self.files.getConf()
        )
        context.rename(self._child(temp_name), self._child(name), options)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        self.files.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self.files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot rename {self.path}/{name} to {new_name}")

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self.files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self.files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        with _CLAIM_LOCK:
            if self.files.exists(target_path) or not self.files.rename(
                temp_path, target_path
            ):
                raise ConcurrentWriteError(
                    f"another writer has added {self.path}/{name}"
                )


class MarkerLog:
    """The commit log of one table, extract or export, with markers numbered from 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def __iter__(self) -> Iterator[dict[str, Any]]:
        return map(self.read, self.numbers())

    def numbers(self) -> range:
        """Return all marker numbers. They are contiguous, so binary search keeps this cheap for long streaming logs."""

        def is_missing(number: int) -> bool:
            return not self.folder.has(_MARKER_NAME.format(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return range(bisect.bisect_left(range(upper_bound), True, key=is_missing))

    def read(self, number: int) -> dict[str, Any]:
        """Read and parse the marker with the given number."""
        return json.loads(self.folder.read_text(_MARKER_NAME.format(number)))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest marker's content, or None if the log is empty."""
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else None

    def add(self, content: dict[str, Any], number: int | None = None) -> None:
        """Append a marker. Pass the expected ``number`` to fail if another writer has already committed it."""
        if number is None:
            number = len(self.numbers())
        self.folder.create_text(
            _MARKER_NAME.format(number), json.dumps(content, default=str)
        )
