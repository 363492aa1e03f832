"""Jobs that keep review tables up to date as listings are recrawled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.collection.items import clean_stored_items
from platewise.collection.pages import repartition_pages
from platewise.collection.sites import KAKAOMAP, filter_by_sites
from platewise.functions.dates import epoch_micros, from_epoch_micros
from platewise.operators.batches import batch_limits
from platewise.operators.skew import ensure_parallelism
from platewise.reviews import recrawls, repairs
from platewise.reviews.consolidation import consolidate
from platewise.reviews.current import parse_saved_reviews
from platewise.sources.tables import read_table, read_tables
from platewise.workspace import output_folder


def append_new_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append collected infinite-scroll reviews to `new_reviews`, skipping any already in it or in `saved_reviews`."""
    table = output_folder(spark, out_dir) / "new_reviews"
    collected, saved_keys = _read_collected_and_saved(spark, data_dir)
    return table.write(
        recrawls.find_new_reviews(
            collected, [saved_keys, table.read(saved_keys.schema)]
        ),
        mode="append",
    )


def approx_seen_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the saved reviews to `seen_reviews`, and check the collected reviews against it."""
    collected, saved_keys = _read_collected_and_saved(spark, data_dir)
    bloom_filter = (output_folder(spark, out_dir) / "seen_reviews").write(
        recrawls.build_bloom_filter(saved_keys)
    )
    return recrawls.flag_maybe_seen(collected, bloom_filter)


def merge_recrawled_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the saved rows in incremental batches into `master_reviews`, which has one row per review."""
    master = recrawls.MasterTable(output_folder(spark, out_dir) / "master_reviews")
    pending = read_table(spark, data_dir, "saved_reviews")
    for cutoff_micros in batch_limits(pending, epoch_micros(col("saved_at")), n_loads):
        is_in_batch = col("saved_at") <= from_epoch_micros(cutoff_micros)
        master.merge(pending.filter(is_in_batch))
        pending = pending.filter(~is_in_batch)
    return master.read()


def consolidate_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consolidate reviews from pages, CSV exports and saved records into one table with source lineage.

    Overwrites `published_reviews` and `quarantine`, which holds the invalid files and failed runs.
    """
    snapshots, files, saved = read_tables(
        spark, data_dir, "snapshots", "export_files", "saved_reviews"
    )
    return consolidate(
        repartition_pages(snapshots),
        ensure_parallelism(files, "run_id"),
        saved,
        output_folder(spark, out_dir),
    )


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reviews that were added, removed or re-rated in each crawl of a listing."""
    return recrawls.changes_between_crawls(read_table(spark, data_dir, "saved_reviews"))


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct review count across crawls, per listing and per restaurant."""
    return recrawls.estimate_review_counts(
        filter_by_sites(read_table(spark, data_dir, "saved_reviews"))
    )


def typed_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the saved rows to `typed_reviews`, partitioned by site, with numeric ratings and parsed dates."""
    parsed = parse_saved_reviews(read_table(spark, data_dir, "saved_reviews"))
    return (
        (output_folder(spark, out_dir) / "typed_reviews")
        .write(parsed, "site")
        .fillna({"site": ""})
    )


def unreadable_review_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable saved ratings and dates by format, to show which formats cause the most failures."""
    return repairs.summarize_unparsed_formats(
        read_table(spark, data_dir, "saved_reviews")
    )


def resolve_review_dates(
    spark: SparkSession, data_dir: str, site_zone: str = "Asia/Seoul"
) -> DataFrame:
    """Resolve each saved row's calendar date, including relative dates ("3 days ago") and dates without a year."""
    return repairs.resolve_dates(
        read_table(spark, data_dir, "saved_reviews"), site_zone
    )


def _read_collected_and_saved(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    collected = clean_stored_items(
        read_table(spark, data_dir, "review_items"), KAKAOMAP
    )
    return collected, recrawls.saved_review_keys(
        filter_by_sites(read_table(spark, data_dir, "saved_reviews"), [KAKAOMAP])
    )
