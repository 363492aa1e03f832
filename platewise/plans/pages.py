"""Jobs that archive and inspect page snapshots without collecting reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, octet_length, sha2

from platewise.collection import induction, ingest
from platewise.collection.diff_archive import DiffArchive
from platewise.collection.pages import (
    check_buttons,
    check_pages,
    extract_raw_items,
    split_duplicate_snapshots,
    repartition_pages,
)
from platewise.collection.sites import BUILT_IN_SITES, DININGCODE, filter_by_sites
from platewise.sources.folders import Folder
from platewise.sources.page_files import (
    register_page_files,
    scan_page_files,
    write_page_files,
)
from platewise.sources.tables import read_table, read_tables
from platewise.workspace import output_folder, scratch_scope, without_write_sorts


def ingest_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming snapshots, add them to the `snapshots` archive and list its contents.

    Invalid snapshots are quarantined. The load is idempotent: reloading a batch adds nothing.
    """
    archive = output_folder(spark, out_dir) / "snapshots"
    # Otherwise Spark sorts all of a task's HTML just to write a few area and site partitions.
    spark = without_write_sorts(spark, max_files=16)
    snapshots = read_table(spark, data_dir, "snapshots", verify=True)
    ingest.archive_snapshots(
        snapshots, *read_tables(spark, data_dir, "crawl_runs", "site_specs"), archive
    )
    return ingest.read_archive(archive).select(
        *("run_id", "snapshot_seq", "site", "status", "n_copies"),
        octet_length("html").cast("bigint").alias("n_bytes"),
        sha2("html", 256).alias("html_sha256"),
    )


def archive_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `page_archive`, storing each page as a diff against the previous one, and list its contents.

    Before returning, every page is restored from the archive and verified against the original.
    """
    archive = DiffArchive(output_folder(spark, out_dir) / "page_archive")
    snapshots = read_table(spark, data_dir, "snapshots")
    archive.write(snapshots)
    archive.verify(snapshots)
    return archive.pages().select(
        "run_id", "snapshot_seq", "site", "base_seq", "pieces", "html_sha256"
    )


def restore_snapshots(
    spark: SparkSession, out_dir: str, run_id: str | int | None = None
) -> DataFrame:
    """Restore the snapshots of one or all runs from the archive that archive_snapshots wrote to `out_dir`."""
    return DiffArchive(Folder(spark, out_dir) / "page_archive").restore(
        None if run_id is None else int(run_id)
    )


def scan_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Export the built-in sites' pages as HTML files to `pages`, and list that directory's files with checksums."""
    folder = output_folder(spark, out_dir) / "pages"
    write_page_files(
        filter_by_sites(read_table(spark, data_dir, "snapshots")), folder, n_shards
    )
    return scan_page_files(folder, site).select(
        *("site", "run_id", "snapshot_seq"),
        length("html").cast("bigint").alias("n_chars"),
        sha2("html", 256).alias("html_sha256"),
    )


def announce_snapshot_files(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Register the HTML files that crawlers have added to a directory as a new batch for streaming jobs."""
    return register_page_files(Folder(spark, pages_dir))


def infer_site_selectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each site's review selectors from its pages, and write the proposed specs to `draft_site_specs`."""
    snapshots = repartition_pages(read_table(spark, data_dir, "snapshots"))
    with scratch_scope(spark):
        specs = induction.to_site_specs(induction.propose_selectors(snapshots))
        draft_specs = (output_folder(spark, out_dir) / "draft_site_specs").write(specs)
    return induction.count_matches(
        snapshots, draft_specs.select("site", "item_selector", "content_selector")
    )


def extract_review_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the review elements and their raw text from every page, so that cleaning can be rerun."""
    unique, duplicates = split_duplicate_snapshots(
        repartition_pages(read_table(spark, data_dir, "snapshots")), BUILT_IN_SITES
    )
    return extract_raw_items(unique, BUILT_IN_SITES, may_repeat=False).unionByName(
        extract_raw_items(duplicates, BUILT_IN_SITES)
    )


def check_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the pages that lack their site's review markup, such as blocked or redesigned ones."""
    pages = check_pages(
        repartition_pages(read_table(spark, data_dir, "snapshots")), BUILT_IN_SITES
    )
    return pages.select(
        "site", "run_id", "snapshot_seq", "has_marker", "n_items", "more_visible"
    )


def check_more_buttons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag expand-all pages whose visible "more" block has no button, which causes the crawl run to fail."""
    return check_buttons(
        repartition_pages(read_table(spark, data_dir, "snapshots")), DININGCODE
    )
