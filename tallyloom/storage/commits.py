"""Commit log of versioned JSON manifests listing the data directories of a layer's tables."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from tallyloom.schemas import Table
from tallyloom.storage.files import Files


class ConcurrentCommit(RuntimeError):
    """Raised when another job commits to the layer first. Nothing was published; rerun the job."""


@dataclass
class Manifest:
    """Metadata for one commit. Mappings are keyed by table or view name, and `folders` also by month."""

    definitions: dict[str, Table] = field(default_factory=dict)
    folders: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    patch_rows: dict[str, int] = field(default_factory=dict)
    views: dict[str, Table] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    initial: str | None = None

    def all_folders(self) -> set[str]:
        """Return all data directories referenced by this commit."""
        partitions = (
            partition for table in self.folders.values() for partition in table.values()
        )
        return {directory for partition in partitions for directory in partition}


class Commits:
    """The commit log under a layer's root. Versions are consecutive from 1; version 0 is empty."""

    def __init__(self, files: Files, root: str):
        self._files = files
        self._root = root

    def latest_version(self) -> int:
        """Binary-search for the latest version; streams create too many commits to list each time."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(self, version: int) -> Manifest:
        """Read the manifest for the given version."""
        if version == 0:
            return Manifest()
        payload = json.loads(self._files.read_text(self._path(version)))
        for key in ("definitions", "views"):
            payload[key] = {
                name: Table(**table) for name, table in payload.get(key, {}).items()
            }
        return Manifest(**payload)

    def write(self, version: int, manifest: Manifest) -> None:
        """Commit the manifest, raising `ConcurrentCommit` if the version already exists."""
        try:
            self._files.create_text(
                self._path(version), json.dumps(asdict(manifest), default=str)
            )
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"{self._root} changed while this job ran"
            ) from error

    def _path(self, version: int) -> str:
        return f"{self._root}/_commits/{version:010d}.json"
