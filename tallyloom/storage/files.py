"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def unique_path(parent_dir: str) -> str:
    return f"{parent_dir.rstrip('/')}/tallyloom-{uuid.uuid4().hex}"


class Files:
    """Wrapper around the Hadoop FileSystem for `root`, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(root).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the absolute paths matching a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern))
        ]

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so it resolves identically in every session."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        parent_dir, name = path.rsplit("/", 1)
        temp_path = self._path(f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def make_folder(self, path: str) -> None:
        """Create a new directory and track it so this instance can delete it later."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._made.add(path)

    def remove_if_own(self, path: str) -> None:
        """Recursively delete `path` only if it is, or is inside, a directory this instance created."""
        if any(f"{path}/".startswith(f"{created_dir}/") for created_dir in self._made):
            self._fs.delete(self._path(path), True)

    @contextmanager
    def own_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a temporary directory under `parent_dir` and delete only that directory on exit."""
        path = unique_path(parent_dir)
        self.make_folder(path)
        try:
            yield path
        finally:
            self.remove_if_own(path)
