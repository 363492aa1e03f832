"""Streaming jobs for reviews and pages whose results don't depend on arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    to_date,
    try_divide,
    unix_micros,
    zeroifnull,
)

from platewise.collection.items import clean_stored_items
from platewise.collection.page_batches import SMALL_BATCH_CONF
from platewise.collection.pages import parse_pages
from platewise.collection.sites import BUILT_IN_SITES, KAKAOMAP, Site
from platewise.functions.core import fingerprint
from platewise.functions.numbers import parse_star_rating
from platewise.functions.text import null_to_empty
from platewise.operators.picks import last_by
from platewise.reviews.current import LISTING_KEY, recency_order, fill_null_text
from platewise.sources.folders import Folder
from platewise.sources.versions import AppendTable, UpsertTable
from platewise.streaming.jobs import (
    StreamJob,
    deduplicate_within_batches,
    for_each_batch,
    upsert_updates,
)
from platewise.streaming.state import StateLookup, with_state
from platewise.workspace import materialize

# Ratings are added and subtracted incrementally, so doubles would accumulate rounding error.
_EXACT_DECIMAL_TYPE = "decimal(28, 14)"
_RUN_REVIEW_KEY = ["run_id", "digest"]


def dedup_items(review_items: DataFrame, out: Folder) -> StreamJob:
    """Append non-empty infinite-scroll reviews to `reviews`, deduplicated per run. State retains every digest."""
    reviews = (
        _keyed_reviews(review_items).dropDuplicates(_RUN_REVIEW_KEY).drop("digest")
    )
    reviews_dir = out / "reviews"
    writer = reviews.writeStream.format("parquet").option("path", reviews_dir.path)
    return StreamJob(writer, out, lambda: reviews_dir.read(reviews.schema))


def dedup_items_in_tiers(
    review_items: DataFrame, out: Folder, horizon: timedelta
) -> StreamJob:
    """Deduplicate like `dedup_items`, but keep state only for digests first seen within twice the `horizon`.

    The watermark uses processing time, so no item is dropped as late. An item that passes may still duplicate
    a review evicted from state. `batches_of_runs` identifies the batches older than the horizon that emitted
    reviews for its run (usually none), and an anti join against only those removes the remaining duplicates.
    """
    reviews = AppendTable(
        out / "reviews",
        "run_id bigint, date string, content string, rating string, digest binary",
    )
    run_batches = AppendTable(
        out / "batches_of_runs", "run_id bigint, seen_at timestamp, batch_no bigint"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = materialize(batch)
        min_run_id, max_run_id, now_micros = candidates.agg(
            F.min("run_id"), F.max("run_id"), unix_micros(F.max("seen_at"))
        ).first()
        if now_micros is None:
            return
        is_old = col("seen_at") <= timestamp_micros(
            lit(now_micros - horizon // timedelta(microseconds=1))
        )
        old_batches = run_batches.read(before=batch_id).filter(
            is_old & col("run_id").between(min_run_id, max_run_id)
        )
        old_batch_ids = (
            old_batches.join(candidates.select("run_id").distinct(), "run_id")
            .agg(collect_set("batch_no"))
            .first()[0]
        )
        emitted = reviews.append(
            candidates.join(
                reviews.read_versions(old_batch_ids), _RUN_REVIEW_KEY, "anti"
            ),
            batch_id,
        )
        metadata_cols = {
            "seen_at": timestamp_micros(lit(now_micros)),
            "batch_no": lit(batch_id).cast("bigint"),
        }
        run_batches.append(
            emitted.select("run_id").distinct().withColumns(metadata_cols), batch_id
        )

    timestamped = _keyed_reviews(review_items).withColumn(
        "seen_at", current_timestamp()
    )
    delay = f"{horizon // timedelta(milliseconds=1)} milliseconds"
    deduplicated = timestamped.withWatermark(
        "seen_at", delay
    ).dropDuplicatesWithinWatermark(_RUN_REVIEW_KEY)
    return for_each_batch(
        deduplicated, out, process_batch, lambda: reviews.read().drop("digest")
    )


def watch_pages(
    snapshots: DataFrame, out: Folder, sites: Sequence[Site] = BUILT_IN_SITES
) -> StreamJob:
    """Maintain `page_health`: counts per site and day of pages that are blank or lack the review markup."""
    schema = "site string, capture_day date, n_pages bigint, n_blank bigint, n_no_marker bigint, alert boolean"
    table = UpsertTable(out / "page_health", schema, ["site", "capture_day"])
    flagged = snapshots.withColumn("is_blank", null_to_empty("html") == "")
    pages = parse_pages(
        flagged, sites, keep=["captured_at", "is_blank"], with_items=False
    )
    daily_stats = (
        pages.dropDuplicates(["run_id", "snapshot_seq"])
        .groupBy("site", to_date("captured_at").alias("capture_day"))
        .agg(
            count("*").alias("n_pages"),
            count_if("is_blank").alias("n_blank"),
            count_if(~col("has_marker")).alias("n_no_marker"),
        )
        .withColumn("alert", 2 * col("n_no_marker") > col("n_pages"))
    )
    return replace(upsert_updates(daily_stats, out, table), settings=SMALL_BATCH_CONF)


def rate_listings(saved_reviews: DataFrame, out: Folder) -> StreamJob:
    """Maintain each listing's review count and average star rating as crawls are saved.

    Spark's state store holds the `listings` totals and the latest row of each review, keyed by digest. Each batch
    applies only its deltas to the totals, so a popular listing's unchanged reviews aren't re-aggregated.
    """
    review_key = [*LISTING_KEY, "digest"]
    reviews = UpsertTable(
        out / "reviews",
        f"""place_id bigint, site string, digest binary, stars {_EXACT_DECIMAL_TYPE}, old_stars {_EXACT_DECIMAL_TYPE}, is_new boolean,
            recency struct<saved_at: timestamp_ntz, run_id: bigint, earliness: bigint>""",
        review_key,
        merge_every=None,
    )
    listings = UpsertTable(
        out / "listings",
        f"""site string, place_id bigint, n_reviews bigint, n_rated bigint, avg_stars double,
            last_saved_at timestamp_ntz, all_stars {_EXACT_DECIMAL_TYPE}""",
        LISTING_KEY,
    )

    def process_batch(
        batch: DataFrame, batch_id: int, review_state: DataFrame, totals: DataFrame
    ) -> None:
        previous = review_state.select(
            *review_key,
            col("recency").alias("old_recency"),
            col("stars").alias("old_stars"),
        )
        updates = (
            last_by(batch, review_key, ["recency"])
            .join(previous, review_key, "left")
            .withColumn("is_new", col("old_recency").isNull())
            .filter(col("is_new") | (col("recency") > col("old_recency")))
        )
        changed = reviews.upsert(updates, batch_id)
        affected_totals = totals.join(
            changed.select(*LISTING_KEY).distinct(), LISTING_KEY, "semi"
        )
        listings.upsert(_update_totals(affected_totals, changed), batch_id)

    ratings = fill_null_text(saved_reviews).select(
        *LISTING_KEY,
        fingerprint("date_text", "content").alias("digest"),
        struct(*recency_order()).alias("recency"),
        parse_star_rating(col("rating")).cast(_EXACT_DECIMAL_TYPE).alias("stars"),
    )
    lookups = [StateLookup(reviews, ratings), StateLookup(listings, ratings)]
    return with_state(
        ratings, lookups, out, process_batch, lambda: listings.read().drop("all_stars")
    )


def _keyed_reviews(review_items: DataFrame) -> DataFrame:
    items = clean_stored_items(review_items, KAKAOMAP).select(
        "run_id", "date", "content", "rating"
    )
    return deduplicate_within_batches(
        items.withColumn("digest", fingerprint("date", "content")), _RUN_REVIEW_KEY
    )


def _update_totals(totals: DataFrame, changed_reviews: DataFrame) -> DataFrame:
    def is_rated(column: str) -> Column:
        return col(column).isNotNull().cast("bigint")

    deltas = changed_reviews.select(
        *LISTING_KEY,
        col("is_new").cast("bigint").alias("n_reviews"),
        (is_rated("stars") - is_rated("old_stars")).alias("n_rated"),
        (zeroifnull("stars") - zeroifnull("old_stars")).alias("all_stars"),
        col("recency.saved_at").alias("last_saved_at"),
    )
    return (
        deltas.unionByName(totals.drop("avg_stars"))
        .groupBy(*LISTING_KEY)
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_rated").alias("n_rated"),
            F.sum("all_stars").cast(_EXACT_DECIMAL_TYPE).alias("all_stars"),
            F.max("last_saved_at").alias("last_saved_at"),
        )
        .withColumn("avg_stars", try_divide(col("all_stars").cast("double"), "n_rated"))
    )
