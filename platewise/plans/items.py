"""Jobs that process review_items, the raw text fields from runs that stored no page snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.collection import items, monitoring
from platewise.collection.sites import DININGCODE, KAKAOMAP, NAVERMAP, filter_by_sites
from platewise.sources.tables import read_table
from platewise.workspace import output_folder

_POSITION_COLUMNS = ["run_id", *items.ITEM_ORDER]


def dedup_kakaomap_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean infinite-scroll items and deduplicate by run, date and text, keeping the first and counting occurrences."""
    reviews = items.clean_stored_items(
        read_table(spark, data_dir, "review_items"), KAKAOMAP
    )
    return items.dedup_reviews_with_counts(
        reviews.select(*items.ITEM_KEY, *KAKAOMAP.columns), KAKAOMAP.dedup_keys
    ).drop("site")


def unstable_kakaomap_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviews that changed rating or disappeared between snapshots of the same run."""
    raw_items = filter_by_sites(read_table(spark, data_dir, "review_items"), [KAKAOMAP])
    return monitoring.find_unstable_reviews(
        items.clean_stored_items(raw_items, KAKAOMAP), raw_items
    )


def clean_navermap_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean click-for-more items, map their visit tags to columns and drop items without text."""
    reviews = items.clean_stored_items(
        read_table(spark, data_dir, "review_items"), NAVERMAP
    )
    return reviews.select(*_POSITION_COLUMNS, *NAVERMAP.columns).distinct()


def clean_diningcode_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Clean valid expand-all items, and write invalid ones to `malformed_items` with their error.

    If `strict`, a malformed item fails the job before it writes anything.
    """
    checked_items = _read_checked_diningcode_items(spark, data_dir)
    if strict:
        items.fail_on_error(checked_items)
    malformed = checked_items.filter(col("error").isNotNull()).select(
        *_POSITION_COLUMNS, "error", "item.*"
    )
    (output_folder(spark, out_dir) / "malformed_items").write(malformed.distinct())
    reviews = items.clean_items(
        checked_items.filter(col("error").isNull()), [DININGCODE]
    )
    return reviews.select(
        *_POSITION_COLUMNS, col("rating").cast("double"), "date", "content"
    ).distinct()


def reject_malformed_runs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List expand-all runs that would be rejected for a malformed item. If `strict`, raise on the first instead."""
    runs = items.find_malformed_runs(_read_checked_diningcode_items(spark, data_dir))
    if strict:
        items.fail_on_error(runs)
    return runs


def selector_drift_alerts(
    spark: SparkSession, data_dir: str, baseline_days: int = 7
) -> DataFrame:
    """Flag days with a spike in a site's missing ratings, dates or texts, which indicates a markup change."""
    return monitoring.detect_field_drift(
        read_table(spark, data_dir, "review_items"), baseline_days
    )


def visit_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every visit tag with its target column, to find tags that keyword matching misses or misclassifies."""
    return monitoring.tag_vocabulary(
        filter_by_sites(read_table(spark, data_dir, "review_items"), [NAVERMAP])
    )


def _read_checked_diningcode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.validate_items(
        items.select_stored_items(
            read_table(spark, data_dir, "review_items"), DININGCODE
        ),
        DININGCODE,
    )
