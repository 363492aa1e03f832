"""Read and write snapshots as HTML files: `site=<site>/shard=<n>/<run_id>_<snapshot_seq>.html`, shards optional.

The `_deliveries` subfolder holds versioned manifests listing each delivery's files, for use by streaming readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, make_valid_utf8, pmod

from platewise.operators.skew import ensure_parallelism
from platewise.sources import page_source
from platewise.sources.folders import Folder
from platewise.sources.versions import AppendTable
from platewise.workspace import materialize, scratch_scope

cloudpickle.register_pickle_by_value(page_source)

_FILES_VERIFIED = 100
_FILES_PER_MANIFEST = 10_000


def scan_page_files(
    folder: Folder, site: str | None = None, streaming: bool = False
) -> DataFrame:
    """Read one snapshot per file, with its full text as `html`. If `site` is set, other sites are not listed.

    Batch reads scan the existing files. Streaming reads follow deliveries, so a page delivered twice is read twice.
    """
    return _load_page_source(
        folder, streaming, **({} if site is None else {"site": site})
    ).select(
        *("site", "run_id", "snapshot_seq"),
        lit(None).cast("bigint").alias("place_id"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )


def register_page_files(folder: Folder) -> DataFrame:
    """Commit pages not yet in a manifest, such as collector output, as a delivery and return their `file` paths."""
    listed_files = _load_page_source(folder, streaming=False, names_only=True).select(
        "file"
    )
    return _commit_delivery(
        listed_files.join(_manifest_table(folder).read(), "file", "anti"), folder
    )


def write_page_files(snapshots: DataFrame, folder: Folder, n_shards: int = 16) -> None:
    """Write each non-empty page verbatim to its own file and commit the files as a delivery.

    Spark's text writer would append a newline, so tasks write the files directly. Each file is renamed
    into place when complete, so duplicate rows and task retries are idempotent. Increase `n_shards` for
    large archives. Fails if the tasks can't access the folder or their output isn't visible to Spark.
    """
    folder.create()
    uri = folder.task_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_name = f".{uuid.uuid4().hex}"
        created_dirs = set()
        for batch in batches:
            written = []
            for site, shard, name, page in zip(*batch.columns):
                parent = f"site={quote(site.as_py(), safe='')}/shard={shard.as_py()}"
                if parent not in created_dirs:
                    fs.create_dir(f"{root}/{parent}")
                    created_dirs.add(parent)
                with fs.open_output_stream(f"{root}/{parent}/{temp_name}") as file:
                    file.write(page.as_buffer())
                written.append(f"{parent}/{name.as_py()}")
                fs.move(f"{root}/{parent}/{temp_name}", f"{root}/{written[-1]}")
            yield pa.record_batch({"file": pa.array(written, pa.string())})

    pages = ensure_parallelism(
        snapshots.filter(col("html") != ""), "run_id", "snapshot_seq"
    ).select(
        "site",
        pmod(F.hash("run_id"), n_shards).alias("shard"),
        format_string("%d_%d.html", "run_id", "snapshot_seq").alias("name"),
        "html",
    )
    with scratch_scope(folder.spark, within=folder):
        files = materialize(pages.mapInArrow(write_partition, "file string"))
        for (file,) in files.orderBy(F.hash("file")).take(_FILES_VERIFIED):
            if not (folder / file).exists():
                raise OSError(
                    f"A task wrote {file}, but not in {folder}. Choose a folder that all executors share."
                )
        _commit_delivery(files.distinct(), folder)


def _load_page_source(
    folder: Folder, streaming: bool, **options: str | bool
) -> DataFrame:
    spark = folder.spark
    spark.dataSource.register(page_source.PageFiles)
    reader = (spark.readStream if streaming else spark.read).format(
        page_source.PageFiles.name()
    )
    return reader.load(
        uri=folder.task_uri(),
        min_tasks=spark.sparkContext.defaultParallelism,
        **options,
    )


def _manifest_table(folder: Folder) -> AppendTable:
    return AppendTable(folder / page_source.DELIVERIES_DIR, "file string")


def _commit_delivery(files: DataFrame, folder: Folder) -> DataFrame:
    manifests = _manifest_table(folder)
    version = len(manifests.versions.committed())
    writer = (
        files.sortWithinPartitions("file")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", _FILES_PER_MANIFEST)
    )
    manifests.versions.commit(
        version, lambda version_folder: writer.parquet(version_folder.path)
    )
    return manifests.read_versions([version])
