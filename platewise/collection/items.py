"""Clean, filter and validate review items.

An item row holds its position in a run (`ITEM_KEY`) and its raw text fields in the `item` struct. Rows
come from parsed pages or, for runs with no stored pages, from `select_stored_items`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, transform, when

from platewise.collection.sites import BASIC_COLUMNS, Site, filter_by_sites
from platewise.collection.stop_rules import RUN_KEY
from platewise.functions import review_fields as fields
from platewise.functions.core import switch
from platewise.functions.text import collapse_white_space
from platewise.operators.picks import first_by

ITEM_ORDER = ["snapshot_seq", "item_pos"]
ITEM_KEY = [*RUN_KEY, *ITEM_ORDER]

_CONTENT_EXTRACTORS = {
    "raw": fields.raw_content,
    "stripped": fields.content_without_button,
    "rendered": fields.rendered_text,
}


class MalformedItemError(ValueError):
    """Raised in strict mode, before anything is written."""


def select_stored_items(review_items: DataFrame, site: Site) -> DataFrame:
    """Select a site's rows from review_items, extracting text the same way as when parsing its pages."""
    text_mode = site.layout.reading
    dates = (
        transform("date_texts", collapse_white_space)
        if text_mode == "rendered"
        else col("date_texts")
    )
    content = _CONTENT_EXTRACTORS[text_mode](col("content_nodes"))
    item = struct(
        "rating_texts",
        dates.alias("date_texts"),
        content.alias("content_text"),
        "visit_tags",
    )
    return filter_by_sites(review_items, [site]).select(
        *ITEM_KEY, "place_id", "captured_at", item.alias("item")
    )


def get_review_columns(sites: Sequence[Site]) -> list[str]:
    """Return the union of the sites' review columns."""
    return list(
        dict.fromkeys(
            [*BASIC_COLUMNS, *(column for site in sites for column in site.columns)]
        )
    )


def clean_items(items: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Replace `item` with the review fields of the row's site, filling other sites' fields with ''."""
    extractors = {site.name: site.fields for site in sites}
    extract_fields = cache(lambda extractor: extractor(col("item")))
    cleaned_columns = {
        column: switch(
            col("site"),
            extractors,
            lambda extractor: extract_fields(extractor).get(column, lit("")),
        )
        for column in get_review_columns(sites)
    }
    return items.withColumns(cleaned_columns).drop("item")


def drop_empty_reviews(reviews: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Drop reviews with empty content, even if they have a rating, for sites with `drop_empty` set."""
    allows_empty = col("site").isin(
        [site.name for site in sites if not site.drop_empty]
    )
    return reviews.filter(allows_empty | (col("content") != ""))


def dedup_reviews(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate reviews on `keys` within each run, keeping the entire row of the first occurrence."""
    return first_by(reviews, [*RUN_KEY, *keys], ITEM_ORDER)


def clean_and_filter_reviews(items: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Clean items, then apply each site's empty-review filter and dedup keys. Assumes no duplicate input rows."""
    reviews = drop_empty_reviews(clean_items(items, sites), sites)
    branches = [
        filter_by_sites(reviews, [site for site in sites if not site.dedup_keys])
    ]
    for keys in sorted({site.dedup_keys for site in sites if site.dedup_keys}):
        branches.append(
            dedup_reviews(
                filter_by_sites(
                    reviews, [site for site in sites if site.dedup_keys == keys]
                ),
                keys,
            )
        )
    return union_reviews(branches)


def union_reviews(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by name, filling missing columns with ''. Does not deduplicate."""
    columns = list(dict.fromkeys(name for df in dfs for name in df.columns))
    aligned_dfs = [
        df.withColumns({name: lit("") for name in columns if name not in df.columns})
        for df in dfs
    ]
    return reduce(DataFrame.unionByName, aligned_dfs)


def clean_stored_items(review_items: DataFrame, site: Site) -> DataFrame:
    """Clean and filter a site's stored items row by row. Supports batch and streaming input."""
    return drop_empty_reviews(
        clean_items(select_stored_items(review_items, site), [site]), [site]
    )


def dedup_reviews_with_counts(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `dedup_reviews` and add `n_seen`, the number of distinct item rows per review."""
    return first_by(
        reviews.distinct(), [*RUN_KEY, *keys], ITEM_ORDER, n_seen=count("*")
    )


def validate_items(items: DataFrame, site: Site) -> DataFrame:
    """Add an `error` column, which is null for well-formed items."""
    return items.withColumn("error", site.item_error(col("item")))


def find_malformed_runs(validated_items: DataFrame) -> DataFrame:
    """Return the first malformed item, malformed item count and total item count for each affected run."""
    malformed_item = when(col("error").isNotNull(), struct(*ITEM_ORDER, "error"))
    return (
        validated_items.select("run_id", *ITEM_ORDER, "error")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.min(malformed_item).alias("first_bad"),
            count("error").alias("n_bad"),
            count("*").alias("n_items"),
        )
        .filter(col("n_bad") > 0)
        .select("run_id", "first_bad.*", "n_bad", "n_items")
    )


def fail_on_error(runs: DataFrame) -> None:
    """Raise `MalformedItemError` for the first run that has an `error`."""
    for run in (
        runs.filter(col("error").isNotNull())
        .select("run_id", "error")
        .orderBy("run_id")
        .take(1)
    ):
        raise MalformedItemError(f"Run {run.run_id} is malformed: {run.error}")
