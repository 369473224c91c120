"""Approximate summaries of the rating feed, cheap enough for the hottest film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators import sketches
from reelyard.operators.genres import film_genre_pairs
from reelyard.operators.ratings import valid_condition
from reelyard.plans import inputs


def approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raters per film from HyperLogLog sketches."""
    # Repeated lines name the same rater again, so they need not be removed first.
    lines = inputs.ratings(spark, root).where(valid_condition())
    return sketches.approx_distinct_per_key(lines, "movie_id", "user_id", "approx_raters")


def approx_heavy_hitter_movies(spark: SparkSession, root: str) -> DataFrame:
    """Films drawing at least 1% of valid lines, counted within 0.1% of all lines."""
    found = sketches.heavy_hitters(inputs.valid(spark, root), "movie_id", share=0.01, error=0.001)
    return found.select(F.col("key").alias("movie_id"), "approx_count", "approx_share")


def approx_median_rating_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median valid rating per genre, merged from per-film KLL sketches."""
    per_film = sketches.kll_per_key(inputs.valid(spark, root), "movie_id", "rating")
    links = film_genre_pairs(inputs.tokens(spark, root))
    return sketches.approx_median_by_group(per_film, links, "movie_id", "genre_name")


def approx_user_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and tail percentiles of valid ratings per user."""
    per_user = inputs.valid(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return sketches.approx_quantiles(per_user, "c")
