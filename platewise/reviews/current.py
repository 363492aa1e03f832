"""Deduplicate saved reviews and parse their ratings and dates into typed columns.

Sites provide no review ID, so the natural key is site, place, date text and content, with nulls treated as ''.
Repeated crawls save duplicates. The current record for a review is its first row in the latest crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from platewise.functions.core import fingerprint
from platewise.functions.dates import review_day
from platewise.functions.numbers import parse_star_rating
from platewise.functions.review_fields import VISIT_COLUMNS
from platewise.operators.picks import last_by

LISTING_KEY = ["place_id", "site"]
REVIEW_KEY = [*LISTING_KEY, "date_text", "content"]

LOW_STARS = 2
HIGH_STARS = 4


def fill_null_text(saved_reviews: DataFrame) -> DataFrame:
    """Replace nulls in the text columns with empty strings."""
    return saved_reviews.fillna("", ["rating", "date_text", "content", *VISIT_COLUMNS])


def recency_order() -> list[Column]:
    """Return the ordering columns that sort a review's current record last."""
    return [
        col("saved_at"),
        col("run_id"),
        (-col("row_no").cast("bigint")).alias("earliness"),
    ]


def current_reviews(
    saved_reviews: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the current record for each review, with its key, `review_day`, `stars` and `extra_columns`."""
    reviews = fill_null_text(saved_reviews).select(
        *REVIEW_KEY, "saved_at", "run_id", "row_no", "rating", *extra_columns
    )
    return last_by(reviews, REVIEW_KEY, recency_order()).select(
        *REVIEW_KEY,
        review_day("date_text").alias("review_day"),
        parse_star_rating(col("rating")).alias("stars"),
        *extra_columns,
    )


def current_ratings(
    saved_reviews: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return `current_reviews` without `content`, which is hashed first to avoid shuffling the full text."""
    hashed = fill_null_text(saved_reviews).withColumn("content", fingerprint("content"))
    return current_reviews(hashed, extra_columns).drop("content")


def parse_saved_reviews(saved_reviews: DataFrame) -> DataFrame:
    """Return the distinct saved rows with parsed `stars` and `review_day` and a parse status for each."""

    def parse_status(raw_column: str, parsed_column: str) -> Column:
        return (
            when(col(raw_column) == "", "missing")
            .when(col(parsed_column).isNull(), "unreadable")
            .otherwise("ok")
        )

    id_columns = ["run_id", "row_no", "site", "place_id"]
    return (
        fill_null_text(saved_reviews)
        .select(*id_columns, "rating", "date_text", "content")
        .distinct()
        .withColumns(
            {
                "stars": parse_star_rating(col("rating")),
                "review_day": review_day("date_text"),
            }
        )
        .select(
            *id_columns,
            "stars",
            "review_day",
            parse_status("rating", "stars").alias("rating_status"),
            parse_status("date_text", "review_day").alias("date_status"),
            "content",
        )
    )
