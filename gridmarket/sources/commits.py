"""Commit log of numbered JSON files. The latest one holds the state of a table or export."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from gridmarket.sources.filesystem import FileSystem


class CommitLog:
    """Versioned commits stored in ``folder``. The state is ``initial`` until the first commit.

    Commit files are never overwritten, and creating one is atomic on every storage backend.
    """

    def __init__(
        self, files: FileSystem, folder: str, initial: Mapping[str, Any]
    ) -> None:
        self._files = files
        self._folder = folder
        self._known = 0, json.dumps({**initial, "version": 0})

    def latest(self) -> dict[str, Any]:
        """Return the latest state. Versions are contiguous, so a galloping search finds it."""
        (cached_version, state), step = self._known, 1
        version = cached_version
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > cached_version:
            state = self._files.read(self._path(version))
            self._known = version, state
        return json.loads(state)

    def add(self, state: Mapping[str, Any]) -> None:
        """Commit an updated ``latest`` state. Fails if another writer committed in the meantime."""
        version = state["version"] + 1
        self._files.create(
            self._path(version), json.dumps({**state, "version": version}).encode()
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
