"""Track reviews across repeated crawls of the same listings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from platewise.functions.core import fingerprint
from platewise.functions.dates import epoch_micros
from platewise.functions.sketches import distinct_estimate, distinct_sketch
from platewise.operators.bloom import build_filter, probe_filter
from platewise.operators.picks import first_by, last_by
from platewise.operators.skew import HotKeys
from platewise.operators.timeline import Timeline, max_fold, min_fold
from platewise.reviews.current import (
    LISTING_KEY,
    REVIEW_KEY,
    recency_order,
    fill_null_text,
)
from platewise.sources.folders import Folder
from platewise.sources.versions import UpsertTable

_MASTER_SCHEMA = """
    site string, place_id bigint, date_text string, content string, rating string,
    run_id bigint, row_no int, saved_at timestamp_ntz, first_seen timestamp_ntz, digest binary"""
_MASTER_KEY = [*LISTING_KEY, "digest"]


class MasterTable:
    """A persistent table with one row per review. Merges are idempotent and order-independent.

    A merge writes only changed rows and commits atomically, so an interrupted merge leaves the table unchanged.
    """

    def __init__(self, folder: Folder) -> None:
        self._table = UpsertTable(folder, _MASTER_SCHEMA, _MASTER_KEY)

    def merge(self, saved_reviews: DataFrame) -> None:
        """Upsert a batch of reviews without reading the stored text of existing rows."""
        incoming = fill_null_text(saved_reviews).select(
            *REVIEW_KEY, "rating", "run_id", "row_no", "saved_at"
        )
        incoming = incoming.withColumn("digest", fingerprint("date_text", "content"))
        row_version = struct(
            struct(*recency_order()), "rating", "run_id", "row_no", "saved_at"
        )
        existing = self._table.read(
            matching=incoming.select(*_MASTER_KEY), skip=["date_text", "content"]
        )
        existing = existing.select(
            *_MASTER_KEY, row_version.alias("old"), col("first_seen").alias("since")
        )
        changed = (
            last_by(
                incoming, _MASTER_KEY, recency_order(), first_seen=F.min("saved_at")
            )
            .join(existing, _MASTER_KEY, "left")
            .withColumns(
                {
                    "new": greatest(row_version, "old"),
                    "first_seen": least("first_seen", "since"),
                }
            )
            .filter("NOT (new <=> old AND first_seen <=> since)")
        )
        upserts = changed.withColumns(
            {
                name: col("new")[name]
                for name in ("rating", "run_id", "row_no", "saved_at")
            }
        )
        self._table.upsert(upserts, self._table.next_version())

    def read(self) -> DataFrame:
        """Return each review with its latest rating, that rating's run ID, and its first and last seen timestamps."""
        return self._table.read().select(
            *("site", "place_id", "date_text", "content", "rating"),
            col("run_id").alias("last_run_id"),
            "first_seen",
            col("saved_at").alias("last_seen"),
        )


def saved_review_keys(saved_reviews: DataFrame) -> DataFrame:
    """Select `place_id`, `date` and `content` from one site's saved rows, named to match collected reviews."""
    return fill_null_text(saved_reviews).select(
        "place_id", col("date_text").alias("date"), "content"
    )


def find_new_reviews(
    collected: DataFrame, existing_tables: Iterable[DataFrame]
) -> DataFrame:
    """Return the first occurrence of each collected review that is not in any of `existing_tables`.

    All inputs must be from one site. Existing reviews are far more numerous, so only their digests are shuffled.
    """
    digest = fingerprint("date", "content").alias("digest")
    new_reviews = first_by(
        collected.select("*", digest),
        ["place_id", "digest"],
        ["captured_at", "run_id", "snapshot_seq", "item_pos"],
    )
    for table in existing_tables:
        new_reviews = new_reviews.join(
            table.select("place_id", digest).distinct(), ["place_id", "digest"], "anti"
        )
    return new_reviews.select(
        "place_id", "date", "content", "rating", "run_id", "captured_at"
    )


def build_bloom_filter(existing_reviews: DataFrame) -> DataFrame:
    """Build a Bloom filter of one site's existing reviews. It uses about two bytes per review and stores no text."""
    return build_filter(existing_reviews, _review_hash())


def flag_maybe_seen(collected: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each distinct collected review with `maybe_seen`. False positives are possible, false negatives are not."""
    reviews = collected.select("place_id", "date", "content").distinct()
    return probe_filter(reviews, _review_hash(), bloom_filter, "maybe_seen")


def changes_between_crawls(saved_reviews: DataFrame) -> DataFrame:
    """Return the reviews added, removed or re-rated in each run, compared with the listing's previous run.

    Each review is exploded into two rows: the new side of its own run's diff and the old side of
    the next run's diff. A single aggregation then matches the two sides.
    """
    crawl_key = [*LISTING_KEY, "run_id"]
    saved_rows = fill_null_text(saved_reviews).select(
        *REVIEW_KEY, "run_id", "row_no", "rating"
    )
    reviews = first_by(saved_rows, ["run_id", *REVIEW_KEY], ["row_no"])
    joined = HotKeys.find(saved_rows, crawl_key).join(
        reviews, _adjacent_runs(saved_reviews), spread_by=["row_no"]
    )

    def diff_side(run_column: str, prev_run_column: str, is_new: bool) -> Column:
        run_ids = col(run_column).alias("run_id"), col(prev_run_column).alias(
            "prev_run_id"
        )
        return struct(*run_ids, lit(is_new).alias("is_new"))

    diff_sides = array(
        diff_side("run_id", "prev_run_id", True),
        diff_side("next_run_id", "run_id", False),
    )
    old = col("old_rating")
    new = col("new_rating")
    return (
        joined.select(*REVIEW_KEY, "rating", inline(diff_sides))
        .dropna(subset=["run_id", "prev_run_id"])
        .groupBy("run_id", *REVIEW_KEY, "prev_run_id")
        .agg(
            F.max(when(~col("is_new"), col("rating"))).alias("old_rating"),
            F.max(when(col("is_new"), col("rating"))).alias("new_rating"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumn(
            "change",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("rerated"),
        )
        .select(
            "site",
            "place_id",
            "run_id",
            "date_text",
            "content",
            "prev_run_id",
            "change",
            old,
            new,
        )
    )


def estimate_review_counts(saved_reviews: DataFrame) -> DataFrame:
    """Estimate distinct review counts per listing and per place (as site 'all') without shuffling review text."""
    listing_sketches = (
        fill_null_text(saved_reviews)
        .select(
            *LISTING_KEY,
            xxhash64("site", "date_text", "content").alias("review"),
            "saved_at",
        )
        .groupBy(*LISTING_KEY)
        .agg(
            distinct_sketch("review").alias("sketch"),
            F.max("saved_at").alias("saved_at"),
        )
    )
    return (
        listing_sketches.withColumn("site", explode(array("site", lit("all"))))
        .groupBy(*LISTING_KEY)
        .agg(
            distinct_estimate(hll_union_agg("sketch")).alias("approx_reviews"),
            F.max("saved_at").alias("last_saved_at"),
        )
    )


def _review_hash() -> Column:
    return xxhash64("place_id", "date", "content")


def _adjacent_runs(saved_reviews: DataFrame) -> DataFrame:
    """Return the previous and next run IDs for each listing and run, ordering runs by their latest `saved_at`."""
    runs = saved_reviews.groupBy(*LISTING_KEY, "run_id").agg(
        epoch_micros(F.max("saved_at")).alias("ended")
    )
    timeline = Timeline.plan(runs, LISTING_KEY, ["ended", "run_id"])
    run = struct("ended", "run_id")
    linked_runs = timeline.after(
        timeline.before(runs, previous=max_fold(run)), following=min_fold(run)
    )
    return linked_runs.select(
        *LISTING_KEY,
        "run_id",
        col("previous.run_id").alias("prev_run_id"),
        col("following.run_id").alias("next_run_id"),
    )
