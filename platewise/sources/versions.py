"""Versioned tables on plain Parquet, with an atomic commit per batch.

Each batch is written to its own numbered directory, which becomes visible once it contains a commit
marker. On retry, an incomplete batch is rewritten and a committed batch is skipped. Nothing is
deleted: cleanup of superseded directories is left to the storage retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from platewise.operators.picks import last_by
from platewise.sources.folders import Folder
from platewise.sources.local import empty_frame

DELETED = "is_deleted"
CHANGED_IN = "changed_in"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PREFIX = "version="
_SEED_VERSION = -1


class Versions:
    """Manages the numbered version directories under one folder."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def __getitem__(self, version: int) -> Folder:
        return self.folder / f"{_VERSION_PREFIX}{version}"

    def committed(self, before: int | None = None) -> list[int]:
        versions = sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self.folder.children_holding(_COMMIT_MARKER)
        )
        return [version for version in versions if before is None or version < before]

    def has(self, version: int) -> bool:
        return (self[version] / _COMMIT_MARKER).exists()

    def commit(
        self, version: int, write_fn: Callable[[Folder], object], **notes: object
    ) -> None:
        """Write a version with `write_fn` and commit it with `notes` as metadata. No-op if already committed."""
        if not self.has(version):
            write_fn(self[version])
            self[version].put_text(_COMMIT_MARKER, json.dumps(notes))

    def notes(self, version: int) -> dict:
        return json.loads(self[version].get_text(_COMMIT_MARKER))


class AppendTable:
    """A versioned, append-only table."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.versions = Versions(folder)
        self.schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, version: int, **notes: object) -> DataFrame:
        """Commit `df` as the given version and return the stored rows."""
        projected = df.select(*self.schema.names)
        self.versions.commit(
            version,
            lambda folder: projected.write.mode("overwrite").parquet(folder.path),
            **notes,
        )
        return self.read_versions([version])

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_versions(self.versions.committed(before))

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        spark = self.versions.folder.spark
        if not versions:
            return empty_frame(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *[self.versions[version].path for version in versions]
        )


class UpsertTable:
    """A merge-on-read table with one row per key. Each batch appends only its changed rows to `changes`.

    Batches are numbered from 0. To limit the directories a reader opens, every `merge_every` batches are compacted
    into one, every `merge_every` of those into one, and so on. Tables never read in full can disable compaction.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        merge_every: int | None = 8,
    ) -> None:
        self.changes = AppendTable(
            folder / "changes", f"{schema}, {DELETED} boolean, {CHANGED_IN} bigint"
        )
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._merged = AppendTable(
            folder / "merged", f"{schema}, {DELETED} boolean, {CHANGED_IN} bigint"
        )
        self._merge_every = merge_every

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows that precede batch 0. No-op if the table is already seeded."""
        self.upsert(df, _SEED_VERSION)

    def has(self, version: int) -> bool:
        return self.changes.versions.has(version)

    def next_version(self) -> int:
        return max(self.changes.versions.committed(), default=_SEED_VERSION) + 1

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert `df`, treating rows flagged `is_deleted` as deletes, and return the stored changes."""
        is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
        metadata_cols = {DELETED: is_deleted, CHANGED_IN: lit(version).cast("bigint")}
        stored = self.changes.append(df.withColumns(metadata_cols), version)
        span = 1
        while (
            self._merge_every
            and version != _SEED_VERSION
            and (version + 1) % (span * self._merge_every) == 0
        ):
            span *= self._merge_every
        if span > 1:
            self._merged.append(
                self._newest(version - span + 1, version),
                version,
                since=version - span + 1,
            )
        return stored.drop(CHANGED_IN)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        skip: Sequence[str] = (),
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch `before`, excluding the columns in `skip`.

        If `matching` is given, return only the rows that match its key columns. This still scans the
        table; streams should look up keys through `streaming.state`.
        """
        df = self._newest(
            _SEED_VERSION,
            (self.next_version() if before is None else before) - 1,
            matching,
            skip,
        )
        return df.filter(~col(DELETED)).drop(DELETED, CHANGED_IN)

    def _newest(
        self,
        start_version: int,
        end_version: int,
        matching: DataFrame | None = None,
        skip: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest change per key in an inclusive version range, reading the fewest directories possible."""
        delta_versions, compacted_versions = [], []
        while end_version >= start_version:
            if self._merged.versions.has(end_version):
                compacted_versions.append(end_version)
                end_version = self._merged.versions.notes(end_version)["since"]
            elif self.has(end_version):
                delta_versions.append(end_version)
            end_version -= 1
        df = (
            self.changes.read_versions(delta_versions)
            .union(self._merged.read_versions(compacted_versions))
            .drop(*skip)
        )
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "semi").select(
                df.columns
            )
        return (
            last_by(df, self.keys, [CHANGED_IN])
            if len(delta_versions) + len(compacted_versions) > 1
            else df
        )
