"""Versioned manifests that track the data directories of each table."""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass, field

from starflow.storage.filesystem import FileSystem


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``declaration`` is None if the table was never created or was dropped."""

    version: int = 0
    declaration: dict | None = None
    folders: list[str] = field(default_factory=list)
    quarantine: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    next_id: int = 0

    @property
    def in_use(self) -> set[str]:
        return {*self.folders, *self.quarantine}


class ManifestStore:
    """Reads and publishes the manifests of the tables under one root directory."""

    FOLDER = "manifests"

    def __init__(self, filesystem: FileSystem, location: str):
        self._files, self._location = filesystem, location
        self._known: dict[str, Manifest] = {}

    def latest(self, name: str) -> Manifest:
        cached = self._known.get(name, Manifest())
        version = cached.version
        if name not in self._known:
            filenames = self._files.children(f"{self._location}/{name}/{self.FOLDER}")
            version = max(
                (
                    int(file.removesuffix(".json"))
                    for file in filenames
                    if file.endswith(".json")
                ),
                default=0,
            )
        while self._files.exists(self._path(name, version + 1)):
            version += 1
        self._known[name] = (
            cached if version == cached.version else self.at(name, version)
        )
        return self._known[name]

    def at(self, name: str, version: int) -> Manifest:
        return Manifest(**json.loads(self._files.read_text(self._path(name, version))))

    def publish(self, name: str, manifest: Manifest) -> None:
        """Fails if another writer has published that version."""
        self._files.publish_text(
            self._path(name, manifest.version), json.dumps(dataclasses.asdict(manifest))
        )
        self._known[name] = manifest

    def _path(self, name: str, version: int) -> str:
        return f"{self._location}/{name}/{self.FOLDER}/{version:012d}.json"
