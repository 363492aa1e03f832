"""Extract the reviews of each crawl run from its page snapshots.

A collector processes a run page by page until a stop rule fires. Each page's contribution depends
only on earlier pages, so this module parses all pages in parallel, derives each run's stop page
from running counts, and discards everything after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    transform,
    when,
)

from platewise.collection.items import (
    ITEM_KEY,
    fail_on_error,
    clean_and_filter_reviews,
    union_reviews,
)
from platewise.collection.page_batches import SMALL_BATCH_CONF
from platewise.collection.pages import PAGE_KEY, explode_items, parse_pages
from platewise.collection.sites import Site, filter_by_sites, get_stop_rules
from platewise.collection.stop_rules import (
    RUN_KEY,
    find_run_ends,
    plan_run_timeline,
    track_progress,
    with_may_stop,
)
from platewise.functions.core import first_non_null, switch
from platewise.operators.picks import last_by
from platewise.operators.timeline import Timeline
from platewise.workspace import materialize, with_settings

OnError = Literal["drop_run", "drop_row", "fail"]


class Collection:
    """Extracts reviews and run summaries from the given sites' snapshots, parsing each page once.

    `on_error` controls how a malformed item on a run's final page is handled: drop the run, drop the
    item, or fail the job. A run with stop reason `failed` is lost in every mode. With `last_only`, only
    the last page of each run is considered.
    """

    def __init__(
        self,
        snapshots: DataFrame,
        sites: Sequence[Site],
        on_error: OnError = "drop_run",
        last_only: bool = False,
    ) -> None:
        if on_error not in get_args(OnError):
            raise ValueError(f"on_error must be one of {get_args(OnError)}")
        self._on_error = on_error
        self._rules = get_stop_rules(sites)
        self._cumulative = [site for site in sites if site.cumulative]
        self._final_page = [site for site in sites if not site.cumulative]
        with with_settings(snapshots.sparkSession, SMALL_BATCH_CONF):
            self._pages = materialize(
                (read_last_pages if last_only else read_pages)(snapshots, sites)
            )

    def progress(self) -> DataFrame:
        """Return `n_items`, `n_new` and running counts per page, including pages after the stop page."""
        first_seen_reviews = self._first_sightings if self._cumulative else None
        return track_progress(
            build_page_rounds(self._pages, first_seen_reviews),
            self._rules,
            self._timeline,
        )

    def reviews(self) -> DataFrame:
        """Return each run's retained reviews, with their position in the run and their fields as strings."""
        review_dfs = []
        if self._cumulative:
            review_dfs.append(
                truncate_at_run_end(self._first_sightings, self._ends, self._timeline)
            )
        if self._final_page or not review_dfs:
            review_dfs.append(
                extract_final_page_reviews(self._final_pages, self._final_page)
            )
        return union_reviews(review_dfs)

    def runs(self, reviews: DataFrame) -> DataFrame:
        """Summarize each run: its stop page and reason, its row count in `reviews`, and any fatal `error`."""
        review_counts = reviews.groupBy(*RUN_KEY).agg(count("*").alias("n_reviews"))
        runs = self._ends.join(review_counts, RUN_KEY, "left")
        if self._final_page:
            runs = runs.join(
                self._final_pages.select(*RUN_KEY, "error"), RUN_KEY, "left"
            )
        else:
            runs = runs.withColumn("error", lit(None).cast("string"))
        return runs.select(
            "site",
            "run_id",
            "stop_seq",
            "reason",
            coalesce("n_reviews", lit(0)).alias("n_reviews"),
            col("error").isNotNull().alias("lost"),
            "n_snapshots",
            (col("n_snapshots") - col("n_rounds")).alias("n_after_stop"),
            "error",
            "first_page_ok",
        )

    @cached_property
    def _timeline(self) -> Timeline:
        return plan_run_timeline(self._pages)

    @cached_property
    def _first_sightings(self) -> DataFrame:
        return materialize(extract_first_seen_reviews(self._pages, self._cumulative))

    @cached_property
    def _ends(self) -> DataFrame:
        aggregations = {
            "n_snapshots": count("*"),
            "first_page_ok": min_by("has_marker", "snapshot_seq"),
        }
        return materialize(find_run_ends(self.progress(), self._rules, **aggregations))

    @cached_property
    def _final_pages(self) -> DataFrame:
        pages = materialize(
            select_final_pages(
                self._pages, self._ends, self._final_page, self._on_error
            )
        )
        if self._on_error == "fail":
            fail_on_error(pages)
        return pages


def read_pages(snapshots: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Parse pages, keeping only the `items` that could become reviews.

    Each page repeats the previous page's items, so keeping them all would be quadratic in run length.
    For runs that keep first-seen reviews, each page is stored as a diff against earlier pages. For runs
    that keep only the final page, `items` is null on pages that cannot be the final one.
    """
    first_seen_sites = [site for site in sites if site.cumulative and site.dedup_keys]
    parsed = parse_pages(
        snapshots, sites, keep=["place_id"], as_differences=first_seen_sites
    )
    pages = with_may_stop(parsed, get_stop_rules(sites))
    needs_items = col("site").isin(
        [site.name for site in sites if site.cumulative]
    ) | expr("may_stop OR !has_later")
    return pages.withColumn("items", when(needs_items, col("items"))).drop(
        "may_stop", "has_later"
    )


def read_last_pages(snapshots: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Parse the last page of each run. Most other pages are dropped in the scan stage, and no HTML is shuffled."""
    pages = parse_pages(snapshots, sites, keep=["place_id"], skip_superseded=True).drop(
        "has_later"
    )
    return last_by(pages, RUN_KEY, ["snapshot_seq"])


def extract_first_seen_reviews(pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return the first occurrence of each review per run, across all pages of cumulative sites."""
    site_pages = filter_by_sites(pages, sites).select(
        *PAGE_KEY, "place_id", "items", "item_places"
    )
    if not all(site.dedup_keys for site in sites):
        # Only needed without dedup keys: review deduplication already handles duplicate pages, with far less shuffle.
        site_pages = site_pages.dropDuplicates(PAGE_KEY)
    return clean_and_filter_reviews(explode_items(site_pages), sites)


def build_page_rounds(
    pages: DataFrame, first_seen_reviews: DataFrame | None = None
) -> DataFrame:
    """Build one round per distinct page, with `n_new` counting the reviews first seen on that page."""
    metric_columns = [
        name
        for name in pages.columns
        if name not in (*PAGE_KEY, "place_id", "items", "item_places")
    ]
    rows = pages.select(*PAGE_KEY, *metric_columns, lit(0).alias("n_new"))
    if first_seen_reviews is not None:
        rows = rows.unionByName(
            first_seen_reviews.select(*PAGE_KEY, lit(1).alias("n_new")),
            allowMissingColumns=True,
        )
    return rows.groupBy(*PAGE_KEY).agg(
        *[F.max(name).alias(name) for name in metric_columns],
        F.sum("n_new").alias("n_new"),
    )


def truncate_at_run_end(
    reviews: DataFrame, run_ends: DataFrame, timeline: Timeline
) -> DataFrame:
    """Keep the reviews up to each run's end, including all those on the stop page."""
    joined = timeline.hot.join(
        reviews, run_ends.select(*RUN_KEY, "stop_seq"), spread_by=ITEM_KEY
    )
    return joined.filter(col("snapshot_seq") <= col("stop_seq")).drop("stop_seq")


def select_final_pages(
    pages: DataFrame,
    run_ends: DataFrame,
    sites: Sequence[Site],
    on_error: OnError = "drop_run",
) -> DataFrame:
    """Return each run's stop page, with its `items` and any `error` that invalidates the run."""
    validators = {site.name: site.item_error for site in sites}

    def get_item_error(item: Column) -> Column:
        return switch(col("site"), validators, lambda validator: validator(item)).cast(
            "string"
        )

    stops = filter_by_sites(run_ends, sites).select(
        *RUN_KEY, col("stop_seq").alias("snapshot_seq"), "reason"
    )
    final_pages = (
        filter_by_sites(pages, sites)
        .select(*PAGE_KEY, "place_id", "items")
        .filter(isnotnull("items"))
    )
    final_pages = final_pages.join(stops, PAGE_KEY).dropDuplicates(PAGE_KEY)
    error = when(col("reason") == "failed", "failed")
    if on_error == "drop_row":
        # Set malformed items to null rather than removing them, to preserve the other items' positions.
        final_pages = final_pages.withColumn(
            "items",
            transform("items", lambda item: when(get_item_error(item).isNull(), item)),
        )
    else:
        error = error.otherwise(first_non_null(transform("items", get_item_error)))
    return final_pages.withColumn("error", error).drop("reason")


def extract_final_page_reviews(pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Extract reviews from the output of `select_final_pages`, skipping runs with an error."""
    items = explode_items(pages.filter(col("error").isNull()).drop("error"))
    return clean_and_filter_reviews(items.filter(col("item").isNotNull()), sites)
