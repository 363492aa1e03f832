"""Review text analysis: duplicates across sites and places, and keywords associated with ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    length,
    size,
    sort_array,
    when,
)

from platewise.functions.core import fingerprint
from platewise.functions.text import without_white_space, words
from platewise.operators.components import connected_components
from platewise.operators.skew import salted_join
from platewise.reviews.current import HIGH_STARS, LOW_STARS
from platewise.workspace import materialize

# Shorter texts, such as "tasty!", match by chance.
MIN_COPY_LENGTH = 20


def find_cross_site_duplicates(
    reviews: DataFrame, min_length: int = MIN_COPY_LENGTH
) -> DataFrame:
    """Find texts that appear in a place's current reviews on multiple sites, ignoring whitespace."""
    return (
        reviews.groupBy("place_id", without_white_space("content").alias("text_key"))
        .agg(
            sort_array(collect_set("site")).alias("sites"),
            count("*").alias("n_reviews"),
            F.min("review_day").alias("first_day"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
        )
        .filter((length("text_key") >= min_length) & (size("sites") > 1))
    )


def link_places(
    saved_reviews: DataFrame, min_length: int = MIN_COPY_LENGTH
) -> DataFrame:
    """Group places into connected components by shared review text. The group ID is the minimum place ID.

    Places that share a text are linked to the one with the minimum ID rather than pairwise, so the
    edge count is linear: a text duplicated across a million places produces a million edges.
    """
    text = col("text")
    place_texts = materialize(
        saved_reviews.select("place_id", without_white_space("content").alias("text"))
        .select(
            "place_id",
            when(length(text) >= min_length, fingerprint(text)).alias("text"),
        )
        .distinct()
    )
    long_texts = place_texts.filter(text.isNotNull())
    text_stats = long_texts.groupBy("text").agg(
        F.min("place_id").alias("hub"), count("*").alias("n_places")
    )
    edges = materialize(
        salted_join(
            long_texts,
            text_stats.filter(col("n_places") > 1),
            ["text"],
            spread_by=["place_id"],
        )
        .groupBy("place_id", "hub")
        .agg(count("*").alias("n_texts"))
    )
    members = connected_components(edges.select("place_id", "hub")).toDF(
        "place_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    place_groups = salted_join(
        members, group_sizes, ["group_id"], spread_by=["place_id"]
    ).unionByName(group_sizes.withColumn("place_id", col("group_id")))
    shared_text_counts = edges.groupBy("place_id").agg(
        F.sum("n_texts").alias("n_shared_texts")
    )
    return (
        place_texts.select("place_id")
        .distinct()
        .join(place_groups, "place_id", "left")
        .join(shared_text_counts, "place_id", "left")
        .withColumn("group_id", coalesce("group_id", "place_id"))
        .fillna({"group_size": 1, "n_shared_texts": 0})
    )


def keyword_lifts(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Count high- and low-rated reviews per site and word, and compute lift as the smoothed ratio of their shares."""
    is_high = col("stars") >= HIGH_STARS
    is_low = col("stars") <= LOW_STARS
    # Append an empty-string sentinel to every review, so its counts give the site totals.
    terms = array_append(array_distinct(words("content")), "")
    counts = materialize(
        reviews.filter(is_high | is_low)
        .select("site", is_high.alias("is_high"), "content")
        .select("site", "is_high", explode(terms).alias("word"))
        .groupBy("site", "word")
        .agg(
            count_if("is_high").alias("n_high"),
            count_if(~col("is_high")).alias("n_low"),
        )
        .filter(col("n_high") + col("n_low") >= min_reviews)
    )
    site_totals = (
        counts.filter(col("word") == "")
        .drop("word")
        .toDF("site", "all_high", "all_low")
    )
    high_share = (col("n_high") + 1) / (col("all_high") + 2)
    low_share = (col("n_low") + 1) / (col("all_low") + 2)
    return salted_join(
        counts.filter(col("word") != ""), site_totals, ["site"], spread_by=["word"]
    ).select("site", "word", "n_high", "n_low", (high_share / low_share).alias("lift"))
