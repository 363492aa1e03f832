"""A delta-encoded snapshot archive that stores each page as a diff against the previous one.

A page's *base* is the nearest earlier non-empty page in its run, so pages must be decoded sequentially.
For parallelism, long runs are split into *chains* of a few hundred pages. The `key_pages` table stores the full
base page of every chain after the first, and `pages` stores each snapshot's diff and checksum instead of its HTML.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    format_string,
    lit,
    min_by,
    raise_error,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.collection import page_diffs
from platewise.sources.folders import Folder
from platewise.sources.tables import SCHEMAS
from platewise.workspace import materialize, scratch_scope

cloudpickle.register_pickle_by_value(page_diffs)

_PAGES_SCHEMA = """run_id bigint, snapshot_seq int, site string, place_id bigint, url string, captured_at timestamp_ntz,
    chain bigint, base_seq int, pieces array<struct<new_text: string, copy_start: int, copy_length: int>>,
    html_sha256 string"""
_KEY_PAGES_SCHEMA = "run_id bigint, chain bigint, snapshot_seq int, html string"
_PAGE_KEY = ["run_id", "snapshot_seq"]
_PAGES_PER_BATCH = 64


class DiffArchive:
    def __init__(self, folder: Folder) -> None:
        self._pages = folder / "pages"
        self._key_pages = folder / "key_pages"

    def write(self, snapshots: DataFrame, chain_pages: int = 256) -> None:
        """Overwrite the archive with the deduplicated snapshots. Each chain has fewer than `2 * chain_pages` pages."""

        def encode(page: dict, base: dict) -> None:
            page["base_seq"] = base["snapshot_seq"]
            page["pieces"] = (
                None
                if page["html"] is None
                else page_diffs.difference(base["html"], page["html"])
            )

        with scratch_scope(snapshots.sparkSession):
            binned_pages = snapshots.withColumn(
                "cell", floor(col("snapshot_seq") / chain_pages)
            )
            cells = materialize(_assign_overflow_chains(binned_pages, chain_pages))
            chain_bases = cells.groupBy("run_id", "chain").agg(
                min_by("base_seq", "cell").alias("snapshot_seq")
            )
            key_pages = snapshots.join(
                materialize(chain_bases), _PAGE_KEY
            ).dropDuplicates(["run_id", "chain"])
            key_pages = self._key_pages.write(
                key_pages.select(StructType.fromDDL(_KEY_PAGES_SCHEMA).names)
            )
            pages = binned_pages.join(
                cells.drop("base_seq"), ["run_id", "cell"], "left"
            ).fillna(0, ["chain"])
            pages = pages.withColumn("html_sha256", sha2("html", 256))
            self._pages.write(_map_page_chains(pages, key_pages, encode, _PAGES_SCHEMA))

    def pages(self) -> DataFrame:
        """Read the encoded rows: the snapshot columns except `html`, plus `base_seq`, `pieces` and `html_sha256`."""
        return self._pages.read(_PAGES_SCHEMA)

    def restore(self, run_id: int | None = None) -> DataFrame:
        """Reconstruct all snapshots, or those of one run, from the archive alone. A checksum mismatch fails the job."""

        def decode(page: dict, base: dict) -> None:
            if page["pieces"] is not None:
                page["html"] = page_diffs.apply_diff(
                    base["html"], (piece.values() for piece in page["pieces"])
                )

        run_filter = lit(True) if run_id is None else col("run_id") == run_id
        tables = [
            table.where(run_filter)
            for table in (self.pages(), self._key_pages.read(_KEY_PAGES_SCHEMA))
        ]
        restored = _map_page_chains(
            *tables, decode, f"{SCHEMAS['snapshots']}, html_sha256 string"
        )
        checksum_error = raise_error(
            format_string(
                "Page %d of run %d is damaged in the archive", "snapshot_seq", "run_id"
            )
        )
        html = when(
            sha2("html", 256).eqNullSafe(col("html_sha256")), col("html")
        ).otherwise(checksum_error)
        return restored.withColumn("html", html).drop("html_sha256")

    def verify(self, snapshots: DataFrame) -> None:
        """Raise ValueError unless the archive restores exactly these snapshots. HTML is compared by hash."""

        def hash_pages(pages: DataFrame, side: int) -> DataFrame:
            return pages.withColumns({"html": sha2("html", 256), "side": lit(side)})

        combined = hash_pages(snapshots, 0).unionByName(hash_pages(self.restore(), 1))
        comparison = combined.groupBy(*snapshots.columns).agg(
            (F.min("side") == F.max("side")).alias("is_unmatched")
        )
        for page in comparison.where("is_unmatched").take(1):
            raise ValueError(
                f"The archive doesn't restore page {page.snapshot_seq} of run {page.run_id} as it was"
            )


def _assign_overflow_chains(binned_pages: DataFrame, chain_pages: int) -> DataFrame:
    """Return the `chain` and the last preceding base page for each cell (page range) beyond a run's first chain."""
    cells = binned_pages.groupBy("run_id", "cell").agg(
        count_distinct("snapshot_seq").alias("n_pages"),
        F.max(when(col("html") != "", col("snapshot_seq"))).alias("last_base"),
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chain = floor(F.sum("n_pages").over(preceding_window) / chain_pages).alias("chain")
    return cells.select(
        "run_id",
        "cell",
        chain,
        F.max("last_base").over(preceding_window).alias("base_seq"),
    ).where("chain > 0")


def _map_page_chains(
    pages: DataFrame,
    key_pages: DataFrame,
    update_page: Callable[[dict, dict], None],
    schema: str,
) -> DataFrame:
    """Apply `update_page(page, base)` in place to each distinct page, in order. Small batches limit task memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_updated_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        previous_key = base = None
        slices = (
            batch.slice(offset, _PAGES_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _PAGES_PER_BATCH)
        )
        for page in (
            page for batch_slice in slices for page in batch_slice.to_pylist()
        ):
            key = page["run_id"], page["chain"], page["snapshot_seq"]
            if key == previous_key:
                continue
            if previous_key is None or key[:2] != previous_key[:2]:
                base = {"snapshot_seq": None, "html": ""}
            if not page["is_key_page"]:
                update_page(page, base)
                yield page
            previous_key = key
            base = page if page["html"] else base

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page_batch in batched(iter_updated_pages(batches), _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

    rows = pages.unionByName(
        key_pages.withColumn("is_key_page", lit(True)), allowMissingColumns=True
    )
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = rows.repartition(
        n_partitions, "run_id", "chain"
    ).sortWithinPartitions("run_id", "chain", "snapshot_seq")
    return sorted_rows.mapInArrow(process_partition, schema)
