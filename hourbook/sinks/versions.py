"""Atomic, versioned commits on plain file storage.

Spark's overwrite mode empties its target before it writes, so a failed job loses the old data.
Here every write goes to a new folder, and a small numbered manifest, created last, commits it as
the current version::

    <destination>/_versions/00000/002.json
    <destination>/version=2/attempt=<random>/...

Readers use the latest manifest, so they always see a consistent snapshot. Earlier versions are
never removed: a reader may still be using one, and retention is left to the table's owner.
"""

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from hourbook.files import Folder

Manifest = dict[str, Any]
_MANIFEST_DIR = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Another job published to the destination after this one opened it."""


class VersionedDestination:
    """A versioned folder, pinned to the version that this instance opened or last published.

    Each manifest lists the data folders of its version under ``folders``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self.version = _latest_version(self.folder)
        self._manifest = None
        if self.version:
            self._manifest = json.loads(
                self.folder.read_text(_manifest_name(self.version))
            )

    @property
    def manifest(self) -> Manifest:
        if self._manifest is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder.path}")
        return self._manifest

    def publish(self, write_version: Callable[[str], Manifest]) -> None:
        """Call ``write_version`` with a new subfolder, then commit the manifest that it returns."""
        version = self.version + 1
        manifest = write_version(f"version={version}/attempt=a{uuid4().hex[:12]}")
        try:
            self.folder.create_text(
                _manifest_name(version), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder.path} has a newer version"
            ) from error
        self.version, self._manifest = version, manifest

    def current_folders(self) -> list[str]:
        return [self.folder.path_of(name) for name in self.manifest["folders"]]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders of old versions and failed attempts, for retention cleanup."""
        referenced = {
            "/".join(name.split("/")[:2]) for name in self.manifest["folders"]
        }
        attempts = (
            f"version={version}/{attempt}"
            for version in range(1, self.version + 1)
            for attempt in self.folder.names_in(f"version={version}")
        )
        return [
            self.folder.path_of(name) for name in attempts if name not in referenced
        ]


def parse_folder_version(folder: str) -> int:
    """Parse the version number from a folder path listed in a manifest."""
    return int(folder.partition("/")[0].removeprefix("version="))


def _manifest_name(version: int) -> str:
    """Return the relative path of a version's manifest.

    Manifests are sharded 1,000 per folder so that a table with years of batches opens quickly.
    """
    return f"{_MANIFEST_DIR}/{version // 1000:05d}/{version % 1000:03d}.json"


def _latest_version(folder: Folder) -> int:
    for shard in reversed(folder.names_in(_MANIFEST_DIR)):
        for name in reversed(folder.names_in(f"{_MANIFEST_DIR}/{shard}")):
            if name.endswith(".json"):
                return int(shard + name.removesuffix(".json"))
    return 0
