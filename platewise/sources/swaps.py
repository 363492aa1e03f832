"""Replace folders atomically, so readers never see a partial write and no stale files remain.

New contents are staged in `<folder>.swap` and committed by writing a manifest of their files. From then on,
readers use the staging folder while the target is overwritten with a copy. The staging folder and its
manifest are then deleted. If a swap is interrupted, the next one completes it first.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from platewise.sources.folders import StagingFolder, Folder

_MANIFEST_FILE = "_CONTENTS"


class SwappableFolder:
    """A folder whose contents are replaced atomically. Supports only one writer at a time."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._draft = folder.with_suffix(".swap")

    def current(self) -> Folder:
        """Return the folder to read: staging while a committed swap is unfinished, otherwise the target."""
        return self._draft if self.is_unfinished() else self._folder

    def is_unfinished(self) -> bool:
        manifest = _read_manifest(self._draft)
        return manifest is not None and manifest["files"] == self._draft.file_sizes()

    def notes(self) -> dict | None:
        """Return the metadata stored with the current contents, or None if no swap has published any."""
        manifest = _read_manifest(self.current())
        return manifest and manifest["notes"]

    def lost_files(self) -> list[str]:
        """Return the files listed in the current manifest that no longer exist."""
        current = self.current()
        manifest = _read_manifest(current)
        return (
            sorted(manifest["files"].keys() - current.file_sizes().keys())
            if manifest
            else []
        )

    def replace(
        self,
        write: Callable[[Folder], object],
        copy: Callable[[Folder, Folder], object],
        **notes: object,
    ) -> None:
        """Publish the output of `write`, with `notes` as metadata.

        `write` writes to a folder and `copy` copies one folder to another, both in Spark's overwrite mode.
        `write` may read from the target folder, but not from the staging folder.
        """
        self._finish(copy)
        staging = StagingFolder(
            self._draft, lambda folder: _write_with_manifest(folder, write, notes)
        )
        if self._folder.exists():
            self._finish(copy)
            staging.remove(first=_MANIFEST_FILE)
        else:
            staging.move_to(self._folder)

    def _finish(self, copy: Callable[[Folder, Folder], object]) -> None:
        """Copy the staged contents to the target folder if a swap is unfinished."""
        if self.is_unfinished():
            _write_with_manifest(
                self._folder, lambda folder: copy(self._draft, folder), self.notes()
            )


def publish_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Atomically replace a Parquet table with `df` and read it back. `df` must not read from that table."""
    SwappableFolder(folder).replace(
        lambda staging: staging.write(df),
        lambda staging, target: target.write(staging.read(df.schema)),
    )
    return read_published(folder)


def read_published(folder: Folder) -> DataFrame:
    """Read a table written by `publish_table`. The result is complete even while a swap is unfinished."""
    return folder.spark.read.parquet(SwappableFolder(folder).current().path)


def _write_with_manifest(
    folder: Folder, write: Callable[[Folder], object], notes: dict
) -> None:
    write(folder)
    folder.put_text(
        _MANIFEST_FILE, json.dumps({"files": folder.file_sizes(), "notes": notes})
    )


def _read_manifest(folder: Folder) -> dict | None:
    return (
        json.loads(folder.get_text(_MANIFEST_FILE))
        if folder.is_folder() and (folder / _MANIFEST_FILE).exists()
        else None
    )
