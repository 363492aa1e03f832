"""Collect reviews and write them partitioned by site, so that a job doesn't overwrite other sites' outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from platewise.collection.collect import Collection, OnError
from platewise.collection.items import ITEM_ORDER, get_review_columns
from platewise.collection.sites import ALL_COLUMNS, Site
from platewise.functions.text import null_to_empty
from platewise.operators.parallel import run_concurrently
from platewise.sources.folders import Folder
from platewise.sources.local import empty_frame
from platewise.sources.review_csv import csv_folder, write_site_csv, write_sites_csv
from platewise.workspace import output_folder, scratch_scope

log = logging.getLogger(__name__)

_CSV_ORDER = ["run_id", *ITEM_ORDER]


def collect_reviews(
    snapshots: DataFrame,
    sites: Sequence[Site],
    out_dir: str | None = None,
    on_error: OnError = "drop_run",
    last_only: bool = False,
) -> DataFrame:
    """Collect the reviews of `sites`, write them under `out_dir` and return the saved rows.

    For each site this overwrites the CSV folder `reviews_<site>` and its partition of three tables:
    `reviews` (the same rows with their position in the run), `runs` (each run's outcome) and `lost_runs`.
    """
    spark = snapshots.sparkSession
    out = output_folder(spark, out_dir)
    with scratch_scope(spark):
        collection = Collection(snapshots, sites, on_error, last_only)
        reviews = collection.reviews()
        # Keep the schema consistent across partitions, regardless of which sites are collected together.
        reviews = reviews.withColumns(
            {name: lit("") for name in ALL_COLUMNS if name not in reviews.columns}
        )
        saved_reviews = _overwrite_site_partitions(out / "reviews", reviews, sites)
        run_concurrently(
            spark,
            lambda: _save_runs(collection.runs(saved_reviews), sites, out),
            *_build_export_tasks(saved_reviews, sites, out),
        )
    return saved_reviews.select(
        "site", "run_id", *ITEM_ORDER, "place_id", *get_review_columns(sites)
    )


def _overwrite_site_partitions(
    table: Folder, df: DataFrame, sites: Sequence[Site]
) -> DataFrame:
    """Overwrite the table's partitions for `sites` in a single write, and read them back."""
    partitions = [table.partition("site", site.name) for site in sites]
    old_files = {
        partition: partition.file_sizes()
        for partition in partitions
        if partition.exists()
    }
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "site"
    ).parquet(table.path)
    # Dynamic partition overwrite skips sites that no longer have any rows, so clear those partitions explicitly.
    for partition, files in old_files.items():
        if partition.file_sizes() == files:
            partition.write(empty_frame(table.spark, df.drop("site").schema))
    stored_df = table.read(df.schema).withColumn("site", null_to_empty("site"))
    return stored_df.filter(col("site").isin([site.name for site in sites]))


def _build_export_tasks(
    kept: DataFrame, sites: Sequence[Site], out: Folder
) -> list[Callable[[], None]]:
    """Build one CSV export task if multiple sites all share a header, as registered ones do; otherwise one per site."""
    if len(sites) > 1 and len({site.columns for site in sites}) == 1:
        return [
            partial(
                write_sites_csv,
                kept,
                out,
                [site.name for site in sites],
                sites[0].columns,
                _CSV_ORDER,
            )
        ]
    return [partial(_export_site_csv, kept, site, out) for site in sites]


def _export_site_csv(kept: DataFrame, site: Site, out: Folder) -> None:
    site_reviews = (
        (out / "reviews").partition("site", site.name).read(kept.drop("site").schema)
    )
    write_site_csv(
        site_reviews.withColumn("site", lit(site.name)),
        out,
        site.name,
        site.columns,
        _CSV_ORDER,
    )


def _save_runs(runs: DataFrame, sites: Sequence[Site], out: Folder) -> None:
    runs = _overwrite_site_partitions(out / "runs", runs, sites)
    lost_runs = runs.filter("lost").select("site", "run_id", "stop_seq", "error")
    run_concurrently(
        out.spark,
        lambda: _overwrite_site_partitions(out / "lost_runs", lost_runs, sites),
        lambda: _log_run_summary(runs, sites, out),
    )


def _log_run_summary(runs: DataFrame, sites: Sequence[Site], out: Folder) -> None:
    totals = runs.groupBy("site").agg(
        F.sum("n_reviews"), count_if("lost"), count_if(~col("first_page_ok"))
    )
    totals_by_site = {name: counts for name, *counts in totals.collect()}
    for site in sites:
        n_reviews, n_lost, n_missing_markup = totals_by_site.get(site.name, (0, 0, 0))
        if n_missing_markup:
            message = "%s: %d runs start on a page without the review markup; see first_page_ok in %s"
            log.warning(message, site.name, n_missing_markup, out / "runs")
        if n_lost:
            log.warning(
                "%s: %d runs are lost; see %s", site.name, n_lost, out / "lost_runs"
            )
        log.info(
            "%s: saved %d reviews to %s",
            site.name,
            n_reviews,
            csv_folder(out, site.name),
        )
