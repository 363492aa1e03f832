"""Rating reports. All expect the deduplicated output of `current_reviews` to avoid double counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    desc,
    explode,
    grouping,
    lit,
    month,
    percentile,
    row_number,
    trunc,
    try_divide,
    when,
    year,
)

from platewise.functions.review_fields import VISIT_COLUMNS
from platewise.reviews.current import HIGH_STARS, LISTING_KEY, LOW_STARS


def summarize_places(reviews: DataFrame) -> DataFrame:
    """Compute review counts and mean and median stars per listing, with a rollup per place as site 'all'.

    Reviews are pre-aggregated by rating, so the exact median needs only one count per distinct
    rating, regardless of how many reviews a place has.
    """
    stars, frequency = col("stars"), col("n")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    return (
        reviews.groupBy(*LISTING_KEY, "stars")
        .agg(count("*").alias("n"))
        .withColumn("site", explode(array("site", lit("all"))))
        .groupBy(*LISTING_KEY)
        .agg(
            F.sum(frequency).alias("n_reviews"),
            count_where(stars.isNotNull()).alias("n_rated"),
            try_divide(F.sum(stars * frequency), count_where(stars.isNotNull())).alias(
                "avg_stars"
            ),
            percentile(stars, 0.5, frequency).alias("median_stars"),
            count_where(stars <= LOW_STARS).alias("n_low"),
            count_where(stars >= HIGH_STARS).alias("n_high"),
        )
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Aggregate dated reviews by place and month: counts, mean stars, three-month rolling mean and cumulative count."""
    monthly = (
        reviews.groupBy("place_id", trunc("review_day", "month").alias("review_month"))
        .agg(
            count("review_day").alias("n_reviews"),
            count("stars").alias("n_rated"),
            F.sum("stars").alias("stars"),
        )
        .filter(col("n_reviews") > 0)
    )
    place_window = Window.partitionBy("place_id").orderBy(
        12 * year("review_month") + month("review_month")
    )
    rolling_window = place_window.rangeBetween(-2, 0)
    return monthly.select(
        "place_id",
        "review_month",
        "n_reviews",
        "n_rated",
        try_divide("stars", "n_rated").alias("avg_stars"),
        try_divide(
            F.sum("stars").over(rolling_window), F.sum("n_rated").over(rolling_window)
        ).alias("avg_stars_3m"),
        F.sum("n_reviews").over(place_window).alias("n_reviews_total"),
    )


def ratings_by_visit_tags(reviews: DataFrame) -> DataFrame:
    """Compute counts and mean stars over a cube of the visit columns. Rolled-up columns are set to '*'."""
    cube = reviews.cube(*VISIT_COLUMNS).agg(
        concat_ws(
            ",", *[when(grouping(name) == 0, name) for name in VISIT_COLUMNS]
        ).alias("grouped_by"),
        count("*").alias("n_reviews"),
        count("stars").alias("n_rated"),
        avg("stars").alias("avg_stars"),
    )
    return cube.fillna("*", VISIT_COLUMNS).select(
        "grouped_by", *VISIT_COLUMNS, "n_reviews", "n_rated", "avg_stars"
    )


def latest_reviews(reviews: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each place's `top_k` most recent reviews that have both text and a date.

    Spark applies the limit in each task before the shuffle, so even a place with many reviews shuffles few rows.
    """
    recency_window = Window.partitionBy("place_id").orderBy(
        desc("review_day"), "site", "content", "date_text"
    )
    return (
        reviews.filter((col("content") != "") & col("review_day").isNotNull())
        .withColumn("review_rank", row_number().over(recency_window))
        .filter(col("review_rank") <= top_k)
        .select("place_id", "review_rank", "site", "review_day", "stars", "content")
    )
