"""Reports and models built on the saved reviews, deduplicated to keep each review's latest rating."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from platewise.collection.sites import NAVERMAP, filter_by_sites
from platewise.functions.review_fields import VISIT_COLUMNS
from platewise.reviews import rating_model, ratings, texts, topics
from platewise.reviews.current import current_ratings, current_reviews
from platewise.reviews.similar_places import most_similar_places
from platewise.reviews.site_effects import fit_effects
from platewise.sources.tables import read_table
from platewise.workspace import materialize, output_folder, scratch_scope

log = logging.getLogger(__name__)


def place_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each restaurant's review counts and ratings per built-in site and overall."""
    return ratings.summarize_places(filter_by_sites(_read_ratings(spark, data_dir)))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each restaurant's review volume and ratings by month."""
    return ratings.monthly_trend(_read_ratings(spark, data_dir))


def visit_tag_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by visit time, reservation and wait time, individually and in combination."""
    return ratings.ratings_by_visit_tags(
        filter_by_sites(_read_ratings(spark, data_dir, *VISIT_COLUMNS), [NAVERMAP])
    )


def latest_reviews_per_place(
    spark: SparkSession, data_dir: str, per_place: int = 10
) -> DataFrame:
    """Return each restaurant's most recent reviews across all sites."""
    return ratings.latest_reviews(_read_reviews(spark, data_dir), per_place)


def site_adjusted_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, penalty: float = 5.0
) -> DataFrame:
    """Adjust restaurant ratings for each site's rating bias. Writes `adjusted_ratings` and `site_effects`."""
    out = output_folder(spark, out_dir)
    with scratch_scope(spark):
        effects = fit_effects(_read_ratings(spark, data_dir), penalty)
        (out / "site_effects").write(effects.sites)
        return (out / "adjusted_ratings").write(effects.places)


def similar_places(
    spark: SparkSession, data_dir: str, per_place: int = 5, min_quality: float = 0.95
) -> DataFrame:
    """Find each restaurant's nearest neighbors by review text similarity.

    All pairs of places are compared, so the search is exact and meets any `min_quality`.
    """
    return most_similar_places(_read_reviews(spark, data_dir), per_place, min_quality)


def cross_site_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews of the same restaurant that are duplicated across sites."""
    return texts.find_cross_site_duplicates(_read_reviews(spark, data_dir))


def linked_place_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restaurants linked by identical long reviews, to detect duplicate listings and review spam."""
    return texts.link_places(read_table(spark, data_dir, "saved_reviews"))


def rating_keywords(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Compute keyword lift between high-rated and low-rated reviews for each site."""
    return texts.keyword_lifts(_read_reviews(spark, data_dir), min_reviews)


def predict_review_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: str = "2025-01-01",
    n_weights: int = 2**18,
) -> DataFrame:
    """Train a text model on reviews before `train_before`, then predict ratings for later and unrated reviews.

    Writes `rating_model`, the `predicted_ratings` of that saved model, and its `rating_errors`.
    """
    out = output_folder(spark, out_dir)
    with scratch_scope(spark):
        reviews = materialize(
            rating_model.prepare_reviews(
                _read_reviews(spark, data_dir), date.fromisoformat(train_before)
            )
        )
        is_training = col("role") == "train"
        n_training, training_mean = (
            reviews.filter(is_training).agg(count("*"), avg("stars")).first()
        )
        model = None
        if n_training:
            model_path = (out / "rating_model").path
            trained_model = rating_model.train_model(
                reviews.filter(is_training), n_training, n_weights
            )
            trained_model.write().overwrite().save(model_path)
            model = PipelineModel.load(model_path)
        scored_reviews = rating_model.predict_stars(reviews.filter(~is_training), model)
        columns = [
            "site",
            "place_id",
            "date_text",
            "content",
            "role",
            "stars",
            "predicted_stars",
        ]
        predictions = (out / "predicted_ratings").write(scored_reviews.select(*columns))
    metrics = (
        (out / "rating_errors")
        .write(rating_model.prediction_errors(predictions, training_mean))
        .first()
    )
    log.info("RMSE on %d test reviews: %s, against %s for the training mean", *metrics)
    return predictions


def review_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_topics: int = 8
) -> DataFrame:
    """Fit a topic model to the reviews, and write each restaurant's topic distribution to `place_topics`."""
    with scratch_scope(spark):
        documents = topics.tokenize_reviews(_read_reviews(spark, data_dir))
        topic_distributions = topics.TopicModel.fit(documents, n_topics).place_mixes(
            documents
        )
        return (output_folder(spark, out_dir) / "place_topics").write(
            topic_distributions
        )


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_reviews(read_table(spark, data_dir, "saved_reviews"))


def _read_ratings(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return current_ratings(read_table(spark, data_dir, "saved_reviews"), keep)
