"""Separate each place's quality from each site's rating bias.

The model is stars = mean + place effect + site effect, fitted by ridge regression. Given the site
effects, each place effect has a closed form. Substituting it leaves one equation per site, solved by the
conjugate gradient method in a few passes over the listings. Solver vectors are columns of a per-site DataFrame.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt

from platewise.operators.skew import HotKeys
from platewise.workspace import iterate, materialize


class FittedEffects(NamedTuple):
    places: DataFrame
    sites: DataFrame


def fit_effects(
    reviews: DataFrame, l2_penalty: float = 5.0, tolerance: float = 1e-9
) -> FittedEffects:
    """Fit place and site effects on the rated `reviews`. Every effect is within `tolerance` of the exact solution."""
    by_listing = reviews.filter(col("stars").isNotNull()).groupBy("place_id", "site")
    listings = materialize(
        by_listing.agg(count("*").alias("n"), F.sum("stars").alias("stars"))
    )
    mean = listings.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    hot_sites = HotKeys.find(listings, ["site"])
    n, residual, direction, matvec = map(col, ("n", "residual", "direction", "image"))
    preconditioner = col("n_rated") + l2_penalty

    def partial_out_places(df: DataFrame, listing_sum: Column, name: str) -> DataFrame:
        """Subtract the place effects from `listing_sum` and sum the remainders by site."""
        place_window = Window.partitionBy("place_id")
        remainder = listing_sum - n * F.sum(listing_sum).over(place_window) / (
            F.sum(n).over(place_window) + l2_penalty
        )
        return (
            df.withColumn(name, remainder)
            .groupBy("site")
            .agg(F.sum(n).alias("n_rated"), F.sum(name).alias(name))
        )

    def join_to_listings(sites: DataFrame, column: str) -> DataFrame:
        return hot_sites.join(
            listings, sites.select("site", column), spread_by=["place_id"]
        )

    def run_cg_step(sites: DataFrame) -> DataFrame | None:
        if (
            sites.agg(sqrt(F.sum(residual * residual))).first()[0] or 0
        ) <= l2_penalty * tolerance:
            return None
        products = partial_out_places(
            join_to_listings(sites, "direction"), n * direction, "image"
        ).drop("n_rated")
        sites = materialize(
            sites.join(products, "site").withColumn(
                "image", matvec + l2_penalty * direction
            )
        )
        rho, curvature = sites.agg(
            F.sum(residual * residual / preconditioner), F.sum(direction * matvec)
        ).first()
        alpha = rho / curvature
        sites = sites.withColumns(
            {
                "effect": col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        beta = sites.agg(F.sum(residual * residual / preconditioner)).first()[0] / rho
        return sites.withColumn(
            "direction", residual / preconditioner + beta * direction
        ).drop("image")

    initial = partial_out_places(listings, col("stars") - mean * n, "residual")
    sites = iterate(
        initial.withColumns(
            {"effect": lit(0.0), "direction": residual / preconditioner}
        ),
        run_cg_step,
    )
    places = join_to_listings(sites, "effect").groupBy("place_id")
    places = places.agg(
        F.sum(n).alias("n_rated"),
        (F.sum("stars") / F.sum(n)).alias("avg_stars"),
        (
            mean
            + F.sum(col("stars") - n * (mean + col("effect"))) / (F.sum(n) + l2_penalty)
        ).alias("adjusted_stars"),
    )
    return FittedEffects(places, sites.select("site", "n_rated", "effect"))
