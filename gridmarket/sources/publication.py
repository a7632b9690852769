"""Atomic publishing of versioned export folders.

Multiple files cannot be replaced atomically, and on an object store every rename is a copy. Each
version is therefore written directly to its own folder and never moved. A small commit file then
publishes it:

    <path>/v000002-<id>/...             the data files of one version
    <path>/published/000000000002.json  the latest commit points to the current ``folder``
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gridmarket.sources.commits import CommitLog
from gridmarket.sources.filesystem import FileSystem

log = logging.getLogger(__name__)


class Publication:
    """A versioned export at ``path``. Older versions are retained for readers still using them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._commits = CommitLog(
            self._files, f"{self.path}/published", {"folder": None}
        )

    def exists(self) -> bool:
        return self._commits.latest()["version"] > 0

    def current(self) -> str:
        """Return the folder of the latest published version."""
        if not (folder := self._commits.latest()["folder"]):
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return f"{self.path}/{folder}"

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new output folder and publish it if the block exits without an error."""
        state = self._commits.latest()
        folder = f"v{state['version'] + 1:06d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{folder}"
        self._commits.add({**state, "folder": folder})
        log.info("published %s/%s", self.path, folder)

    def superseded_folders(self) -> list[str]:
        """List older versions and superseded uncommitted folders for a retention job to delete."""
        state = self._commits.latest()
        first_prefix = "v000001"
        next_prefix = f"v{state['version'] + 1:06d}"
        names = (
            name
            for name in self._files.names(self.path)
            if first_prefix < name < next_prefix
        )
        return [f"{self.path}/{name}" for name in names if name != state["folder"]]
