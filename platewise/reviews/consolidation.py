"""Consolidate reviews from page snapshots, CSV exports and saved records into one published table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    lit,
    struct,
    when,
)

from platewise.collection.collect import Collection
from platewise.collection.pages import PAGE_KEY
from platewise.collection.sites import ALL_COLUMNS, BUILT_IN_SITES
from platewise.functions.dates import review_day
from platewise.functions.numbers import parse_star_rating
from platewise.functions.review_fields import VISIT_COLUMNS
from platewise.operators.parallel import run_concurrently
from platewise.operators.picks import last_by
from platewise.reviews.current import REVIEW_KEY, fill_null_text
from platewise.sources.export_files import extract_export_records, validate_exports
from platewise.sources.folders import Folder
from platewise.sources.swaps import publish_table
from platewise.workspace import materialize, scratch_scope

SOURCES = EXPORT, PAGES, SAVED = "export", "pages", "saved"

_HEADERS = {site.name: site.columns for site in BUILT_IN_SITES}


def consolidate(
    snapshots: DataFrame, export_files: DataFrame, saved_reviews: DataFrame, out: Folder
) -> DataFrame:
    """Overwrite `published_reviews` with the merged reviews, then read it back and return it.

    Corrupt files and lost runs are excluded and listed in `quarantine` with their `source` and `reason`.
    """
    with scratch_scope(out.spark):
        page_results, export_results = run_concurrently(
            out.spark,
            lambda: _read_pages(snapshots),
            lambda: _read_exports(export_files),
        )
        saved_observations = _as_observations(
            saved_reviews, SAVED, "saved_at", "row_no"
        )
        observations = reduce(
            DataFrame.unionByName,
            [page_results[0], export_results[0], saved_observations],
        )
        published, _ = run_concurrently(
            out.spark,
            lambda: publish_table(
                merge_observations(observations), out / "published_reviews"
            ),
            lambda: (out / "quarantine").write(
                page_results[1].unionByName(export_results[1])
            ),
        )
    return published


def merge_observations(observations: DataFrame) -> DataFrame:
    """Return each review's latest observation, with its first and last seen times, run count and sources.

    Observations are deduplicated per run first, so a plain row count gives the number of distinct runs.
    """
    source_flags = {
        f"in_{source}": col("recency.source") == source for source in SOURCES
    }
    aggregations = {
        "first_seen": F.min("first_seen"),
        **{flag: bool_or(flag) for flag in source_flags},
    }
    flagged = observations.withColumns(
        {"first_seen": col("recency.time"), **source_flags}
    )
    latest_per_run = last_by(
        flagged, [*REVIEW_KEY, "run_id"], ["recency"], **aggregations
    )
    return last_by(
        latest_per_run, REVIEW_KEY, ["recency"], **aggregations, n_runs=count("*")
    ).select(
        *("site", "place_id", "date_text", "content", "rating"),
        parse_star_rating(col("rating")).alias("stars"),
        review_day("date_text").alias("review_day"),
        *VISIT_COLUMNS,
        col("run_id").alias("last_run_id"),
        "first_seen",
        col("recency.time").alias("last_seen"),
        "n_runs",
        array_compact(
            array(*[when(col(f"in_{source}"), source) for source in SOURCES])
        ).alias("sources"),
    )


def _read_pages(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return observations from page snapshots and quarantine records for lost runs."""
    collection = Collection(snapshots, BUILT_IN_SITES)
    reviews = materialize(collection.reviews())
    timestamped = reviews.join(
        snapshots.select(*PAGE_KEY, "captured_at").distinct(), PAGE_KEY
    )
    lost_runs = collection.runs(reviews).filter("lost")
    return _as_observations(
        timestamped, PAGES, "captured_at", "snapshot_seq", "item_pos"
    ), _as_rejects(lost_runs, PAGES, "error")


def _read_exports(export_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return observations from CSV exports and quarantine records for corrupt files."""
    files = materialize(validate_exports(export_files, _HEADERS).drop("body"))
    records = extract_export_records(files, _HEADERS, ALL_COLUMNS, keep=["written_at"])
    corrupt_files = files.filter(col("status") != "ok")
    return _as_observations(records, EXPORT, "written_at", "row_no"), _as_rejects(
        corrupt_files, EXPORT, "status"
    )


def _as_observations(
    df: DataFrame, source: str, time_col: str, *position_cols: str
) -> DataFrame:
    """Convert rows to the observation schema. A review's current observation has the greatest `recency`."""
    position_desc = array(*[-col(name).cast("bigint") for name in position_cols]).alias(
        "earliness"
    )
    recency = struct(
        col(time_col).alias("time"),
        "run_id",
        lit(source).alias("source"),
        position_desc,
    )
    normalized = fill_null_text(df.withColumnRenamed("date", "date_text"))
    return normalized.select(
        *REVIEW_KEY, "run_id", "rating", *VISIT_COLUMNS, recency.alias("recency")
    )


def _as_rejects(df: DataFrame, source: str, reason_col: str) -> DataFrame:
    return df.select(
        lit(source).alias("source"), "site", "run_id", col(reason_col).alias("reason")
    )
