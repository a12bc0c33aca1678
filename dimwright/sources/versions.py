"""Atomic publishing on a plain file system.

Overwriting a folder in place exposes partial writes, and loses data if the job also reads from it.
Instead, every write goes to a new folder under ``data/``, and a small manifest under ``versions/``
then lists the folders that readers should use. Published folders are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from dimwright.sources.filesystem import HadoopFolder

_VERSION_FILE_FORMAT = "{:012d}.json"


class ConcurrentPublishError(RuntimeError):
    """Another writer published while this one was working from an older version."""


@dataclass(frozen=True)
class Version:
    """A snapshot visible to readers. Version 0 is the empty state before the first publish.

    ``marks`` record a writer's progress, such as a stream's last batch ID. They are committed
    atomically with the data, so a stopped job can resume without reprocessing.
    """

    number: int = 0
    folders: tuple[str, ...] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A versioned dataset with a stable root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._data = HadoopFolder(spark, f"{self.root}/data")
        self._versions = HadoopFolder(spark, f"{self.root}/versions")

    def current(self) -> Version:
        """Return the latest published version."""
        number = self._versions.last_number(_VERSION_FILE_FORMAT)
        if not number:
            return Version()
        manifest = json.loads(
            self._versions.read_text(_VERSION_FILE_FORMAT.format(number))
        )
        return Version(
            number, tuple(map(self.path_of, manifest["folders"])), manifest["marks"]
        )

    def name_of(self, folder: str) -> str:
        """Return a folder's manifest entry, relative if under ``data/`` so the root can move."""
        if folder.startswith(f"{self._data.path}/"):
            return folder.removeprefix(f"{self._data.path}/")
        return HadoopFolder(self.spark, folder).qualified()

    def path_of(self, name: str) -> str:
        """Resolve a manifest entry produced by ``name_of`` to its folder path."""
        return name if "/" in name else f"{self._data.path}/{name}"

    def draft(self) -> AbstractContextManager[str]:
        """Provide a new staging folder, invisible to readers and deleted if the block fails."""
        return self._data.new_subfolder()

    def publish(self, after: Version, folders: Sequence[str], **marks: Any) -> Version:
        """Commit ``folders`` as the version following ``after``. Unspecified marks carry over."""
        version = Version(
            after.number + 1, tuple(map(str, folders)), {**after.marks, **marks}
        )
        names = [self.name_of(folder) for folder in version.folders]
        manifest_json = json.dumps({"folders": names, "marks": version.marks})
        try:
            self._versions.create_text(
                _VERSION_FILE_FORMAT.format(version.number), manifest_json
            )
        except FileExistsError as exc:
            raise ConcurrentPublishError(
                f"{self.root} changed during the write"
            ) from exc
        return version

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a new folder that replaces the current data if the block succeeds."""
        base_version = self.current()
        with self.draft() as folder:
            yield folder
        self.publish(base_version, [folder])

    def unused_folders(self) -> list[str]:
        """List data folders the current version does not reference, for use by a retention job."""
        referenced = set(self.current().folders)
        folders = (f"{self._data.path}/{name}" for name in self._data.names())
        return [folder for folder in folders if folder not in referenced]
