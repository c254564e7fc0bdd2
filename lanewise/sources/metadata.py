"""Versioned JSON metadata, such as an installation's lanes or a table's columns, and atomically replaced outputs."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from lanewise.sources.files import Folder

_RETAINED_VERSIONS = 4
_lock = threading.Lock()


class MetadataStore:
    """A directory's metadata document. Each update writes a new version file, so readers never see a partial write."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def read(self) -> dict:
        """Return the current document, or an empty dict if none has been written."""
        return self._latest()[1]

    def update(self, update_fn: Callable[[dict], dict]) -> tuple[dict, dict]:
        """Commit `update_fn(document)`, retrying on write conflicts. Return the old and new documents."""
        with _lock:
            while True:
                version, old = self._latest()
                new = update_fn(old)
                if new == old:
                    return old, new
                if self._folder.create_text(
                    _file(version + 1),
                    json.dumps(new),
                    f"_meta/{uuid.uuid4().hex}.draft",
                ):
                    self._folder.remove_if_made_here(
                        _file(version + 1 - _RETAINED_VERSIONS)
                    )
                    return old, new
                if not self._folder.exists(_file(version + 1)):
                    raise OSError(
                        f"could not write {self._folder.path(_file(version + 1))}"
                    )

    def obsolete(self) -> list[str]:
        """Return the paths of expired versions left by previous runs."""
        return [
            self._folder.path(name)
            for name in self._folder.glob("_meta/*.json")[:-_RETAINED_VERSIONS]
        ]

    def _latest(self) -> tuple[int, dict]:
        files = self._folder.glob("_meta/*.json")
        if not files:
            return 0, {}
        version = int(files[-1].removeprefix("_meta/").removesuffix(".json"))
        return version, json.loads(self._folder.read_text(files[-1]))


class AtomicOutput:
    """An output that is replaced atomically, such as a snapshot, a panel or a model.

    The previous output remains readable until the new one is committed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = Folder(spark, root)
        self._meta = MetadataStore(self._folder)

    def replace(
        self, write_fn: Callable[[str], None], metadata_fn: Callable[[], dict] = dict
    ) -> str:
        """Write to a new directory with `write_fn`, commit it as the current output, and return its path.

        `metadata_fn` is called after the write, and its result is stored until the output is next replaced.
        """
        name = f"load={uuid.uuid4().hex}"
        write_fn(self._folder.reserve(name))
        document = metadata_fn() | {"current": name}
        old, _ = self._meta.update(lambda _: document)
        if old:
            self._folder.remove_if_made_here(old["current"])
        return self._folder.path(name)

    def path(self) -> str:
        """Return the directory of the current output."""
        document = self._meta.read()
        if not document:
            raise FileNotFoundError(f"nothing has been saved in {self._folder.root}")
        return self._folder.path(document["current"])

    def detail(self, key: str) -> object:
        """Return the current output's metadata value for `key`, or None if it is missing."""
        return self._meta.read().get(key)

    def obsolete(self) -> list[str]:
        """Return the paths of superseded or uncommitted outputs and expired metadata left by previous runs."""
        current = self._meta.read().get("current")
        stale_paths = [
            self._folder.path(name)
            for name in self._folder.glob("load=*")
            if name != current
        ]
        return stale_paths + self._meta.obsolete()


def _file(version: int) -> str:
    return f"_meta/{version:012d}.json"
