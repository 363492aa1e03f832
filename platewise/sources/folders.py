"""Folder operations on any Hadoop file system accessible to the cluster."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.sources.local import empty_frame

# Hadoop URI schemes that PyArrow supports, mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        object.__setattr__(self, "path", os.fspath(self.path))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def partition(self, column: str, value: str) -> Folder:
        """Return the subfolder for a partition value, following Spark's naming convention."""
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        return self / catalog_utils.getPartitionPathString(column, value)

    def with_suffix(self, suffix: str) -> Folder:
        """Return the sibling folder with `suffix` appended to this folder's name."""
        return Folder(self.spark, self.path.rstrip("/") + suffix)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the folder as a Parquet table, or return an empty DataFrame if it doesn't exist."""
        if not self.exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def write(
        self, df: DataFrame, *partition_by: str, mode: str = "overwrite"
    ) -> DataFrame:
        """Write `df` as a Parquet table and return a DataFrame that reads it back."""
        df.write.mode(mode).partitionBy(*partition_by).parquet(self.path)
        return self.read(df.schema).select(
            *[f"`{name.replace('`', '``')}`" for name in df.columns]
        )

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def holds(self, other: Folder) -> bool:
        """Return whether `other` is this folder or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri()}/")

    def uri(self) -> str:
        """Return the fully qualified Hadoop URI."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def task_uri(self) -> str:
        """Return the `pyarrow.fs` URI that Python tasks use to access this folder, which must exist.

        Hadoop resolves the default file system and any mount table first, so this is the location Spark reads.
        """
        fs, path = self._resolve()
        uri = fs.resolvePath(path).toUri()
        if uri.getScheme() not in _ARROW_SCHEMES:
            raise ValueError(
                f"Python tasks can't open {uri.toString()}. Use one of: {', '.join(_ARROW_SCHEMES)}."
            )
        return f"{_ARROW_SCHEMES[uri.getScheme()]}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def file_sizes(self) -> dict[str, int]:
        """Map file names to sizes in bytes, skipping marker and hidden files as Spark does."""
        fs, path = self._resolve()
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in fs.listStatus(path)
            if status.isFile()
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def children(self) -> list[str]:
        """Return the sorted subfolder names, or an empty list if the folder doesn't exist."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def children_holding(self, file_name: str) -> list[str]:
        """Return the names of the subfolders that contain `file_name`."""
        fs, pattern = (self / "*" / file_name)._resolve()
        return [
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or []
        ]

    def move_to(self, target: Folder) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not move {self} to {target}")

    def put_text(self, file_name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self / f".{file_name}.{uuid.uuid4().hex}"
        fs, path = temp_file._resolve()
        stream = fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / file_name)

    def get_text(self, file_name: str) -> str:
        fs, path = (self / file_name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


class ScratchFolder(Folder):
    """A randomly named temporary folder, created by this run and therefore safe to delete."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, (parent / f"scratch-{uuid.uuid4().hex}").path)
        self.create()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


class StagingFolder(Folder):
    """A folder populated from scratch by `write_fn`. Only the files it wrote can be deleted."""

    def __init__(self, place: Folder, write_fn: Callable[[Folder], object]) -> None:
        super().__init__(place.spark, place.path)
        write_fn(place)
        fs, path = self._resolve()
        self._written = [
            status.getPath() for status in fs.listStatus(path) if status.isFile()
        ]

    def remove(self, first: str) -> None:
        """Delete the staged files, starting with `first`, then delete the folder if it is empty."""
        fs, path = self._resolve()
        for file in sorted(self._written, key=lambda file: file.getName() != first):
            fs.delete(file, False)
        if not fs.listStatus(path):
            fs.delete(path, False)


def escape_name(text: str) -> str:
    """Escape text for use in a folder name, with the %XX encoding Spark uses for partition values."""
    return re.sub(
        r"[^A-Za-z0-9_\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", text
    )
