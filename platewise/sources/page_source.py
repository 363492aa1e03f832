"""The `page_files` data source, which reads the folder layout described in `sources.page_files`.

Spark's built-in file sources list every file on the driver, and streams also track each one. Here, batch reads
are partitioned by shard folder and listed in the tasks, and the streaming offset is the number of deliveries read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

DELIVERIES_DIR = "_deliveries"

_PAGE_PATH = re.compile(r"site=([^/]*)/(?:shard=[^/]*/)?(-?[0-9]+)_(-?[0-9]+)\.html")
_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "site": pa.string(),
        "run_id": pa.int64(),
        "snapshot_seq": pa.int32(),
        "content": pa.binary(),
    }
)
_BATCH_BYTES = 32 << 20
_BATCH_FILES = 10_000
_PAGES_PER_GROUP = 64


class PageFiles(DataSource):
    """Data source for archived HTML pages.

    Options: `uri` (the folder's `pyarrow.fs` URI), `site` (read only this site), `min_tasks`,
    and `names_only` (list files without opening them).
    """

    @classmethod
    def name(cls) -> str:
        return "page_files"

    def schema(self) -> str:
        return (
            "file string, site string, run_id bigint, snapshot_seq int, content binary"
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ShardReader(
            _PageArchive(self.options), int(self.options.get("min_tasks", 1))
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _DeliveryReader(_PageArchive(self.options))


class _PageArchive:
    """File system access to a page archive. All paths are relative to its root."""

    def __init__(self, options: dict[str, str]) -> None:
        self._system, self._root = FileSystem.from_uri(options["uri"])
        self._names_only = options.get("names_only") == "true"
        self.site_folder = (
            f"site={quote(options['site'], safe='')}" if "site" in options else None
        )

    def list(self, folder: str, kind: FileType, prefix: str = "") -> list[str]:
        entries = self._system.get_file_info(
            FileSelector(f"{self._root}/{folder}", allow_not_found=True)
        )
        names = [
            entry.base_name
            for entry in entries
            if entry.type == kind and entry.base_name.startswith(prefix)
        ]
        return sorted(f"{folder}/{name}".lstrip("/") for name in names)

    def has(self, file: str) -> bool:
        return self._system.get_file_info(f"{self._root}/{file}").is_file

    def open(self, file: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._root}/{file}")

    def pages_among(self, files: Iterable[str]) -> list[tuple[str, str, int, int]]:
        """Return (path, site, run_id, snapshot_seq) for page files matching the site filter, sorted by the last three."""
        matches = filter(None, map(_PAGE_PATH.fullmatch, files))
        site_matches = (
            match for match in matches if self.site_folder in (None, f"site={match[1]}")
        )
        pages = [
            (match[0], unquote(match[1]), int(match[2]), int(match[3]))
            for match in site_matches
        ]
        return sorted(pages, key=lambda page: page[1:])

    def read(self, pages: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for page in pages:
            rows.append(dict(zip(_ARROW_SCHEMA.names, (*page, self._content(page[0])))))
            n_bytes += len(rows[-1]["content"])
            if n_bytes >= _BATCH_BYTES or len(rows) == _BATCH_FILES:
                yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

    def _content(self, file: str) -> bytes:
        if self._names_only:
            return b""
        with self.open(file) as stream:
            return stream.read()


class _ShardReader(DataSourceReader):
    """Batch reader in which each task lists one folder. With few folders, pages are hash-partitioned across tasks."""

    def __init__(self, archive: _PageArchive, min_tasks: int) -> None:
        self._archive = archive
        self._min_tasks = min_tasks

    def partitions(self) -> list[InputPartition]:
        archive = self._archive
        sites = (
            [archive.site_folder]
            if archive.site_folder
            else archive.list("", FileType.Directory, "site=")
        )
        shards = [
            shard
            for site in sites
            for shard in archive.list(site, FileType.Directory, "shard=")
        ]
        folders = sites + shards or [""]
        n_buckets = -(-self._min_tasks // len(folders))
        return [
            InputPartition((folder, bucket, n_buckets))
            for folder in folders
            for bucket in range(n_buckets)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        folder, bucket, n_buckets = partition.value
        pages = self._archive.pages_among(self._archive.list(folder, FileType.File))
        bucket_pages = (
            page
            for page in pages
            if hash((page[2], page[3] // _PAGES_PER_GROUP)) % n_buckets == bucket
        )
        return self._archive.read(bucket_pages)


class _DeliveryReader(DataSourceStreamReader):
    """Streaming reader with one task per manifest file of a committed delivery. File timestamps are ignored."""

    def __init__(self, archive: _PageArchive) -> None:
        self._archive, self._n_known = archive, 0

    def initialOffset(self) -> dict:
        return {"deliveries": 0}

    def latestOffset(self) -> dict:
        while self._archive.has(f"{DELIVERIES_DIR}/version={self._n_known}/_COMMITTED"):
            self._n_known += 1
        return {"deliveries": self._n_known}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        folders = [
            f"{DELIVERIES_DIR}/version={version}"
            for version in range(start["deliveries"], end["deliveries"])
        ]
        manifests = [
            manifest
            for folder in folders
            for manifest in self._archive.list(folder, FileType.File, "part-")
        ]
        return list(map(InputPartition, manifests))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with self._archive.open(partition.value) as manifest:
            files = pq.ParquetFile(manifest).read()["file"].to_pylist()
        return self._archive.read(self._archive.pages_among(files))
