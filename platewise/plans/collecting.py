"""Jobs that extract reviews from page snapshots and write each site's CSV output.

Under `out_dir` they overwrite, for the selected sites only, `reviews_<site>` (the CSV) and that site's
partition of the tables `reviews` (the same rows with their position in the run), `runs` and `lost_runs`.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from platewise.collection.collect import Collection, OnError
from platewise.collection.outputs import collect_reviews
from platewise.collection.pages import repartition_pages
from platewise.collection.sites import (
    BUILT_IN_SITES,
    DININGCODE,
    KAKAOMAP,
    NAVERMAP,
    choose_sites,
    register_sites,
)
from platewise.collection.stop_rules import (
    ButtonExhaustedRule,
    TargetReviewsRule,
    MinItemsRule,
)
from platewise.sources.folders import Folder
from platewise.sources.local import empty_frame, local_frame
from platewise.sources.page_files import scan_page_files
from platewise.sources.tables import read_table
from platewise.workspace import output_folder

log = logging.getLogger(__name__)

_REJECTIONS_SCHEMA = "site string, problem string"


def kakaomap_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: int = 500,
    patience: int = 8,
) -> DataFrame:
    """Save each infinite-scroll run's deduplicated, non-empty reviews, up to the page that meets its stop rule."""
    site = replace(KAKAOMAP, stop_rule=TargetReviewsRule(target, patience))
    return collect_reviews(_read_snapshots(spark, data_dir), [site], out_dir).drop(
        "site"
    )


def navermap_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_count: int = 570,
    patience: int = 3,
) -> DataFrame:
    """Save the non-empty reviews and their visit tags from the page where each click-for-more run stops."""
    site = replace(NAVERMAP, stop_rule=MinItemsRule(min_count, patience))
    return collect_reviews(_read_snapshots(spark, data_dir), [site], out_dir).drop(
        "site"
    )


def diningcode_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_clicks: int = 1000,
    on_error: OnError = "drop_run",
    needs_button: bool = False,
) -> DataFrame:
    """Save every review on each expand-all run's final page, with a numeric rating, and record failed runs.

    With `needs_button`, a run also fails on a page whose "more" block is visible but has no button.
    """
    site = replace(DININGCODE, stop_rule=ButtonExhaustedRule(max_clicks, needs_button))
    reviews = collect_reviews(
        _read_snapshots(spark, data_dir), [site], out_dir, on_error
    )
    return reviews.withColumn("rating", col("rating").cast("double")).drop("site")


def collect_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str | None = None,
    all_sites: bool = False,
) -> DataFrame:
    """Save the reviews of one or all built-in sites. `all_sites` takes precedence over `site`."""
    sites = choose_sites(site, all_sites)
    return collect_reviews(_read_snapshots(spark, data_dir), sites, out_dir)


def collect_all_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the reviews of all three built-in sites in a single pass over the pages."""
    return collect_sites(spark, data_dir, out_dir, all_sites=True)


def collect_page_files(
    spark: SparkSession, pages_dir: str, out_dir: str, site: str | None = None
) -> DataFrame:
    """Extract and save reviews from a directory of HTML files in the layout written by scan_snapshot_files."""
    sites = choose_sites(site, all_sites=site is None)
    return collect_reviews(
        scan_page_files(Folder(spark, pages_dir), site), sites, out_dir
    )


def registered_site_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    specs_per_pass: int = 5000,
) -> DataFrame:
    """Save the reviews on the last page of each run for the sites defined in site_specs.

    Also writes rejected specs to `refused_specs`, and sites with pages but no spec to `unknown_sites`.
    Every task needs the specs, so they are processed in batches of `specs_per_pass`.
    """
    out = output_folder(spark, out_dir)
    snapshots = read_table(spark, data_dir, "snapshots")
    specs = read_table(spark, data_dir, "site_specs")
    pages_by_custom_site = snapshots.filter(
        ~col("site").isin([site.name for site in BUILT_IN_SITES])
    ).groupBy("site")
    unknown_sites = pages_by_custom_site.agg(
        count_distinct("run_id", "snapshot_seq").alias("n_pages")
    ).join(specs, "site", "anti")
    if not (out / "unknown_sites").write(unknown_sites).isEmpty():
        log.warning(
            "Some sites have pages but are neither built in nor registered; see %s",
            out / "unknown_sites",
        )

    (out / "refused_specs").write(empty_frame(spark, _REJECTIONS_SCHEMA))
    review_batches = []
    for spec_batch in batched(specs.toLocalIterator(), specs_per_pass):
        sites, rejections = register_sites(spec_batch)
        for name, reason in rejections.items():
            log.warning("The spec of site %r is refused: %s", name, reason)
        if rejections:
            (out / "refused_specs").write(
                local_frame(spark, rejections.items(), _REJECTIONS_SCHEMA),
                mode="append",
            )
        review_batches.append(
            collect_reviews(snapshots, sites, out.path, last_only=True)
        )
    return (
        reduce(DataFrame.union, review_batches)
        if review_batches
        else collect_reviews(snapshots, [], out.path)
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl run's stopping point, stop reason and number of retained reviews."""
    collection = Collection(_read_snapshots(spark, data_dir), BUILT_IN_SITES)
    return collection.runs(collection.reviews()).drop("error", "first_page_ok")


def snapshot_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, new review count and per-run running total for each infinite-scroll page."""
    progress = Collection(_read_snapshots(spark, data_dir), [KAKAOMAP]).progress()
    return progress.select("run_id", "snapshot_seq", "n_items", "n_new", "n_collected")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_pages(read_table(spark, data_dir, "snapshots"))
