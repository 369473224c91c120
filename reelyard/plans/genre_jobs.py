"""Jobs that combine genres with valid ratings.

Valid ratings are first reduced per film (or per user and film), then joined to the
film-genre pairs; the hottest film therefore contributes one row per join instead
of millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelyard.operators.catalog import with_title_year
from reelyard.functions.text import split_genres
from reelyard.operators.genres import film_genre_pairs
from reelyard.operators.ratings import mean_of, per_movie_stats
from reelyard.plans import inputs


def genre_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: films carrying it, their valid ratings and the mean rating."""
    pairs = film_genre_pairs(inputs.tokens(spark, root))
    joined = pairs.join(per_movie_stats(inputs.valid(spark, root)), "movie_id", "left")
    return joined.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.coalesce(F.sum("n_rated"), F.lit(0)).alias("rating_count"),
        mean_of(F.sum("rating_sum"), F.sum("n_rated")).alias("average_rating"),
    )


def year_genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid rating and rating count per release year and genre."""
    lines = with_title_year(inputs.catalog(spark, root))
    triples = lines.select("movie_id", "release_year", F.explode(split_genres(F.col("genres"))).alias("genre_name"))
    triples = triples.where(
        F.col("movie_id").isNotNull() & F.col("release_year").isNotNull() & F.col("genre_name").isNotNull()
    ).distinct()
    joined = triples.join(per_movie_stats(inputs.valid(spark, root)), "movie_id")
    return joined.groupBy("release_year", "genre_name").agg(
        F.sum("n_rated").alias("rating_count"),
        mean_of(F.sum("rating_sum"), F.sum("n_rated")).alias("average_rating"),
    )


def top_movies_per_genre(spark: SparkSession, root: str, k: int = 10, min_ratings: int = 1) -> DataFrame:
    """The ``k`` best-rated films of every genre by mean valid rating.

    Spark evaluates the rank filter per input partition before the shuffle, so a genre
    with millions of films sends at most ``k`` rows per partition to its final task.
    """
    pairs = film_genre_pairs(inputs.tokens(spark, root))
    stats = per_movie_stats(inputs.valid(spark, root)).where(F.col("n_rated") >= min_ratings)
    scored = pairs.join(stats, "movie_id").select(
        "genre_name",
        "movie_id",
        (F.col("rating_sum") / F.col("n_rated")).alias("average_rating"),
        F.col("n_rated").alias("rating_count"),
    )
    order = Window.partitionBy("genre_name").orderBy(
        F.desc("average_rating"), F.desc("rating_count"), F.asc("movie_id")
    )
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("genre_name", F.col("rank").cast("int"), "movie_id", "average_rating", "rating_count")
    )


def user_genre_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Per user and genre: valid ratings (once per genre) and their mean."""
    pairs = film_genre_pairs(inputs.tokens(spark, root))
    per_user_film = inputs.valid(spark, root).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = per_user_film.join(pairs, "movie_id")
    return joined.groupBy("user_id", "genre_name").agg(
        F.sum("n").alias("rating_count"), (F.sum("s") / F.sum("n")).alias("average_rating")
    )
