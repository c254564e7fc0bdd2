"""Hadoop FileSystem utilities for file operations not covered by Spark's readers and writers."""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import SparkSession

_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_CONCURRENT_RENAMES = 8

# Paths created by this process. Only these paths are ever deleted.
_made_in_this_run: set[str] = set()


def validate_folder_name(name: str, label: str) -> str:
    """Return `name` if it is a valid name for a single directory, otherwise raise ValueError."""
    if not _FOLDER_NAME_PATTERN.fullmatch(name or ""):
        raise ValueError(
            f"a {label} name is required, of letters, digits, '_', '.' and '-'; got {name!r}"
        )
    return name


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of `name`."""
        return f"{self.root}/{name}".rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether `name` exists. Checks the root directory by default."""
        return self._system.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        if not (matches := self._system.globStatus(self._locate(pattern))):
            return []
        # Fetch the paths from the JVM as one string, since a Py4J call per path would be slower than the listing.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        lines = (
            self._java("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\r\n")
            .split("\r\n")
        )
        return sorted("/".join(line.split("/")[-depth:]) for line in lines)

    def reserve(self, name: str) -> str:
        """Register `name` as created by this process and return its full path for writing. It must not exist yet."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        _made_in_this_run.add(self.path(name))
        return self.path(name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> bool:
        """Create `name` atomically by writing `text` to `temp_name` and renaming it. Return False if `name` exists."""
        self.reserve(temp_name)
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists(name) and self._system.rename(
            self._locate(temp_name), self._locate(name)
        )
        if created:
            _made_in_this_run.add(self.path(name))
        self.remove_if_made_here(temp_name)
        return created

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Rename each directory to its target. Idempotent: missing sources and existing targets are skipped."""
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            list(pool.map(self._move, targets.keys(), targets.values()))

    def _move(self, name: str, target: str) -> None:
        source = self._locate(name)
        destination = self._locate(target)
        if self._system.exists(destination) or not self._system.exists(source):
            return
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(source, destination) and self._system.exists(source):
            raise OSError(f"could not rename {self.path(name)} to {self.path(target)}")
        segments = name.split("/")
        if any(
            self.path("/".join(segments[: depth + 1])) in _made_in_this_run
            for depth in range(len(segments))
        ):
            _made_in_this_run.add(self.path(target))

    def remove_if_made_here(self, name: str) -> bool:
        """Delete `name` only if this process created it, and return True in that case."""
        if self.path(name) not in _made_in_this_run:
            return False
        self._system.delete(self._locate(name), True)
        _made_in_this_run.discard(self.path(name))
        return True

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
