"""Data quality reports for monitoring collection and prioritizing recrawls."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    reverse,
    size,
    sort_array,
    to_date,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from platewise.collection.items import ITEM_KEY
from platewise.collection.stop_rules import RUN_KEY
from platewise.functions.core import fingerprint
from platewise.functions.dates import seconds_between, week_start
from platewise.functions.review_fields import VISIT_COLUMNS, visit_tag_target
from platewise.functions.text import null_to_empty, strip
from platewise.operators.picks import last_by
from platewise.operators.timeline import Timeline, sum_fold
from platewise.workspace import materialize

_SOURCE_OF_FIELD = {
    "rating": "rating_texts",
    "date": "date_texts",
    "content": "content_nodes",
}


def count_reviews_by_run(crawl_runs: DataFrame, saved_reviews: DataFrame) -> DataFrame:
    """Count the saved and rated reviews of each started run, including runs with no reviews."""
    counts = (
        saved_reviews.select(
            "run_id", "row_no", (null_to_empty("rating") != "").alias("is_rated")
        )
        .distinct()
        .groupBy("run_id")
        .agg(count("*").alias("n_reviews"), count_if("is_rated").alias("n_rated"))
    )
    runs = crawl_runs.select("run_id", "site", "place_id")
    return runs.join(counts, "run_id", "left").fillna(0, ["n_reviews", "n_rated"])


def reconcile_runs(crawl_runs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the reconciliation status of each run in `crawl_runs` or `tables`, and the tables that contain it."""
    run_references = crawl_runs.select(
        *RUN_KEY, lit(None).cast("string").alias("table")
    )
    for name, table in tables.items():
        run_references = run_references.union(table.select(*RUN_KEY, lit(name)))
    runs = run_references.groupBy(*RUN_KEY).agg(
        sort_array(collect_set("table")).alias("found_in"),
        bool_or(col("table").isNull()).alias("is_started"),
    )
    status = (
        when(~col("is_started"), "not_started")
        .when(size("found_in") == 0, "no_rows")
        .otherwise("ok")
    )
    return runs.select("site", "run_id", status.alias("status"), "found_in")


def find_unstable_reviews(observations: DataFrame, items: DataFrame) -> DataFrame:
    """Find reviews whose rating changed within a run (`rerated`) or that are missing from a later page (`vanished`).

    `observations` are the cleaned `items` of a cumulative site. Collection keeps the first observation, which
    masks both cases. As in collection, duplicates within a page are reduced to the first occurrence.
    """
    review_key = ["run_id", "date", "content"]
    page_ratings = observations.groupBy(*review_key, "snapshot_seq").agg(
        min_by("rating", "item_pos").alias("rating")
    )
    reviews = page_ratings.groupBy(*review_key).agg(
        F.min("snapshot_seq").alias("first_seq"),
        F.max("snapshot_seq").alias("last_seq"),
        min_by("rating", "snapshot_seq").alias("first_rating"),
        max_by("rating", "snapshot_seq").alias("last_rating"),
        (F.min("rating") != F.max("rating")).alias("rerated"),
        count("*").alias("n_pages"),
    )
    pages = items.select("run_id", col("snapshot_seq").alias("first_seq"))
    pages = Timeline.plan(pages, ["run_id"], ["first_seq"]).after(
        pages.distinct(), n_later=sum_fold(lit(1))
    )
    return (
        reviews.join(pages, ["run_id", "first_seq"])
        .select(
            *reviews.drop("n_pages").columns,
            (col("n_pages") <= zeroifnull("n_later")).alias("vanished"),
        )
        .filter("rerated OR vanished")
    )


def detect_field_drift(
    review_items: DataFrame,
    baseline_days: int = 7,
    min_items: int = 10,
    drift_threshold: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Compare each field's missing rate per site and day with a baseline over the preceding `baseline_days`.

    `alert` flags an increase of more than `drift_threshold` on a day with at least `min_items` items.
    """
    missing_flags = [
        (coalesce(array_size(source), lit(0)) == 0).alias(name)
        for name, source in _SOURCE_OF_FIELD.items()
    ]
    daily_counts = (
        review_items.select(
            *ITEM_KEY, to_date("captured_at").alias("capture_day"), *missing_flags
        )
        .distinct()
        .groupBy("site", "capture_day")
        .agg(
            count("*").alias("n_items"),
            *[count_if(name).alias(name) for name in _SOURCE_OF_FIELD],
        )
        .unpivot(
            ["site", "capture_day", "n_items"],
            list(_SOURCE_OF_FIELD),
            "field",
            "n_missing",
        )
    )
    baseline_window = (
        Window.partitionBy("site", "field")
        .orderBy(unix_date("capture_day"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "past_items": F.sum("n_items").over(baseline_window),
            "past_missing": F.sum("n_missing").over(baseline_window),
        }
    )
    # Cross-multiply to avoid floating-point error when the increase is exactly `drift_threshold`.
    items, missing, past_items, past_missing = (
        col(name).cast("decimal(16, 0)")
        for name in ("n_items", "n_missing", "past_items", "past_missing")
    )
    scaled_increase = missing * past_items - past_missing * items
    exceeds_threshold = (
        scaled_increase * drift_threshold.denominator
        > items * past_items * drift_threshold.numerator
    )
    return with_baseline.select(
        "site",
        "capture_day",
        "field",
        "n_items",
        "n_missing",
        (col("n_missing") / col("n_items")).alias("missing_share"),
        (col("past_missing") / col("past_items")).alias("baseline_share"),
        ((col("n_items") >= min_items) & exceeds_threshold)
        .eqNullSafe(True)
        .alias("alert"),
    )


def tag_vocabulary(review_items: DataFrame) -> DataFrame:
    """Return each distinct visit tag's target column, usage counts, and how often a later tag overrides it."""
    last_positions = [
        (size("targets") - array_position(reverse("targets"), column)).alias(column)
        for column in VISIT_COLUMNS
    ]
    tags = (
        review_items.select(*ITEM_KEY, "place_id", "visit_tags")
        .filter(array_size("visit_tags") > 0)
        .distinct()
        .withColumn("targets", transform("visit_tags", visit_tag_target))
        .select("place_id", "visit_tags", *last_positions)
        .select(
            "place_id",
            *VISIT_COLUMNS,
            posexplode("visit_tags").alias("position", "tag"),
        )
        .filter(col("tag").isNotNull())
    )
    target = visit_tag_target(col("tag"))
    is_overridden = target.isNotNull() & ~col("position").isin(*map(col, VISIT_COLUMNS))
    text_columns = [
        null_to_empty(strip(col("tag")[name])).alias(name)
        for name in ("span_text", "em_text")
    ]
    return tags.groupBy(
        *text_columns, coalesce(target, lit("none")).alias("target")
    ).agg(
        count("*").alias("n_tags"),
        count_distinct("place_id").alias("n_places"),
        count_if(is_overridden).alias("n_overridden"),
    )


def build_recrawl_queue(
    crawl_runs: DataFrame, saved_reviews: DataFrame, max_age_days: int = 30
) -> DataFrame:
    """Rank each site's listings last crawled over `max_age_days` before the latest run, most reviewed first.

    One site holds a large share of all listings, so queue positions are computed in slices to avoid skew.
    """
    as_of_date = crawl_runs.agg(to_date(F.max("started_at"))).scalar()
    stale_listings = (
        last_by(crawl_runs, ["place_id", "site"], ["started_at", "run_id"])
        .withColumn("days_since", datediff(as_of_date, to_date("started_at")))
        .filter(col("days_since") > max_age_days)
    )
    review_hash = fingerprint(null_to_empty("date_text"), null_to_empty("content"))
    counts = saved_reviews.groupBy("place_id", "site").agg(
        count_distinct(review_hash).alias("n_reviews")
    )
    listings = materialize(
        stale_listings.join(counts, ["place_id", "site"], "left")
        .fillna(0, ["n_reviews"])
        .withColumns({"by_reviews": -col("n_reviews"), "by_age": -col("days_since")})
    )
    queue = Timeline.plan(listings, ["site"], ["by_reviews", "by_age", "place_id"])
    return queue.through(listings, queue_pos=sum_fold(lit(1))).select(
        "site",
        "place_id",
        col("run_id").alias("last_run_id"),
        "url",
        "days_since",
        "n_reviews",
        "queue_pos",
    )


def wait_quantiles(load_rounds: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of the seconds between consecutive rounds, per site and week.

    Each round ends one wait and starts the next. Grouping by wait pairs the two timestamps and
    deduplicates rows in a single shuffle, without skew from long runs.
    """
    round_no = col("snapshot_seq").cast("bigint")
    logged_at = col("logged_at")
    waits = (
        load_rounds.withColumn("wait_no", explode(array(round_no, round_no + 1)))
        .groupBy("run_id", "site", "wait_no")
        .agg(
            F.max(when(col("wait_no") != round_no, logged_at)).alias("began"),
            F.max(when(col("wait_no") == round_no, logged_at)).alias("ended"),
        )
        .filter(col("ended") >= col("began"))
        .withColumn(
            "seconds", seconds_between(col("began"), col("ended")).cast("double")
        )
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "seconds", list(probabilities.values()), round(1 / rank_error)
    )
    return waits.groupBy("site", week_start("ended").alias("week_start")).agg(
        count("*").alias("n_waits"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )
