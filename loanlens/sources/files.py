"""Small-file operations on any file system available via the cluster's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark import SparkContext


class FileSystem:
    """Hadoop file system wrapper for ``location``. Intended for metadata; use Spark for data."""

    def __init__(self, context: SparkContext, location: str) -> None:
        self._path = context._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(directory, pattern)]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        statuses = self._glob(directory, pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read the entire contents of a small file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a UTF-8 text file. See ``create_bytes``."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a file. Raises ``FileExistsError`` if it already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            if self._fs.exists(target):
                raise FileExistsError(path)
            raise OSError(f"cannot create {path}")

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = self._new_folder(parent)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the block exits."""
        directory = self._new_folder(parent)
        try:
            yield directory
        finally:
            self._fs.delete(self._path(directory), True)

    def _new_folder(self, parent: str) -> str:
        directory = self.qualified(f"{parent}/loanlens-{uuid4().hex}")
        self._fs.mkdirs(self._path(directory))
        return directory

    def _glob(self, directory: str, pattern: str) -> Any:
        return self._fs.globStatus(self._path(f"{directory}/{pattern}")) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
