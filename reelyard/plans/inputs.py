"""The cleaned inputs most jobs start from, read from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.text import split_genres
from reelyard.operators.catalog import scan_movie_catalog
from reelyard.operators.genres import split_genre_tokens
from reelyard.operators.ratings import scan_rating_files, valid_condition, valid_ratings
from reelyard.sources.tables import read_catalog_rows, read_lookup_replies, read_panel_films, read_panel_ratings, read_rating_rows


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return scan_movie_catalog(read_catalog_rows(spark, root))


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return scan_rating_files(read_rating_rows(spark, root))


def valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_ratings(ratings(spark, root))


def replies(spark: SparkSession, root: str) -> DataFrame:
    return read_lookup_replies(spark, root)


def tokens(spark: SparkSession, root: str) -> DataFrame:
    return split_genre_tokens(catalog(spark, root))


def panel_films(spark: SparkSession, root: str) -> DataFrame:
    """``movie_id, plot, genres``: the panel's films with their genre names, null where unknown."""
    return read_panel_films(spark, root).select(F.col("movieId").alias("movie_id"), "plot", split_genres(F.col("genres")).alias("genres"))


def panel_choices(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, movie_id, timestamp`` of the panel's valid ratings."""
    lines = read_panel_ratings(spark, root).withColumnsRenamed({"userId": "user_id", "movieId": "movie_id"})
    return lines.where(valid_condition()).select("user_id", "movie_id", "timestamp")
