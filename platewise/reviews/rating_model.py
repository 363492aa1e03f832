"""Predict a review's star rating from its text and site using ridge regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from platewise.functions.text import words


def prepare_reviews(reviews: DataFrame, train_before: date) -> DataFrame:
    """Filter current reviews to those with text, and add the model's input `terms` and the dataset split, `role`.

    Rated reviews dated before `train_before` form the training set. All other rated reviews form the test set.
    """
    split = when(col("review_day") < train_before, "train").otherwise("test")
    terms = array_append(array_distinct(words("content")), concat(lit("site="), "site"))
    return reviews.filter(col("content") != "").withColumns(
        {
            "role": when(col("stars").isNull(), "unrated").otherwise(split),
            "terms": terms,
        }
    )


def train_model(
    train_reviews: DataFrame,
    n_reviews: int,
    n_features: int = 2**18,
    l2_penalty: float = 2.0,
    tolerance: float = 1e-5,
    max_passes: int = 10_000,
) -> PipelineModel:
    """Fit the model on `n_reviews` rated reviews until the objective's relative improvement is below `tolerance`.

    Terms are hashed into `n_features` buckets, so none are dropped regardless of vocabulary size. Feature vectors are
    L2-normalized so long reviews aren't outliers. Raises RuntimeError if the fit hasn't converged by `max_passes`.
    """
    regression = LinearRegression(
        labelCol="stars",
        regParam=l2_penalty / n_reviews,
        standardization=False,
        solver="l-bfgs",
        tol=tolerance,
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="present", binary=True, numFeatures=n_features
        ),
        Normalizer(inputCol="present", outputCol="features"),
        regression.setMaxIter(max_passes),
    ]
    model = Pipeline(stages=stages).fit(train_reviews.select("terms", "stars"))
    if model.stages[-1].summary.totalIterations >= max_passes:
        raise RuntimeError(
            f"The rating model did not reach a tolerance of {tolerance} in {max_passes} passes"
        )
    return model


def predict_stars(reviews: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_stars`, clipped to [0, 5]. The column is null if `model` is None."""
    if model is None:
        return reviews.withColumn("predicted_stars", lit(None).cast("double"))
    clipped = least(greatest("prediction", lit(0.0)), lit(5.0))
    return model.transform(reviews).select(
        *reviews.columns, F.round(clipped, 4).alias("predicted_stars")
    )


def prediction_errors(predictions: DataFrame, training_mean: float | None) -> DataFrame:
    """Return one row with the test RMSE of the model and of a baseline that always predicts the training mean."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(col("stars") - prediction, 2)))

    return predictions.filter(col("role") == "test").agg(
        count("*").alias("n_test"),
        rmse(col("predicted_stars")).alias("model_rmse"),
        rmse(lit(training_mean)).alias("mean_rmse"),
    )
