"""Jobs over the catalogue file: parsing, line checks, genre tables and film history.

Each job takes a session and the folder holding the raw tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators import catalog as cat
from reelyard.operators import genres as gen
from reelyard.operators.components import duplicate_line_clusters
from reelyard.operators.integrity import repeated_keys
from reelyard.plans import inputs, merges
from reelyard.session import work_dir


def scan_movie_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue lines with declared types, header-bound columns and null words as nulls."""
    return inputs.catalog(spark, root)


def extract_title_year(spark: SparkSession, root: str) -> DataFrame:
    """Each line's cleaned title and trailing release year."""
    return cat.extract_title_year(inputs.catalog(spark, root))


def title_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose title has no usable trailing year, for the editors."""
    return cat.title_parse_failures(inputs.catalog(spark, root))


def catalog_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Lines breaking a load rule, with the first rule broken."""
    return cat.catalog_line_validation(inputs.catalog(spark, root))


def catalog_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Film ids listed on more than one line."""
    return cat.catalog_duplicate_ids(inputs.catalog(spark, root))


def movie_catalog_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge every catalogue line into the film table under ``store`` (a later line replaces)."""
    return merges.upsert_films(spark, store or work_dir(spark, "films"), inputs.catalog(spark, root))


def movie_catalog_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge every catalogue line into the film history under ``store``: one row per change of title or genres."""
    return merges.extend_history(spark, store or work_dir(spark, "film-history"), inputs.catalog(spark, root))


def remake_title_groups(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned titles used for two or more release years."""
    return cat.remake_title_groups(inputs.catalog(spark, root))


def title_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Lines describing the same film, linked by id or by normalised title and year."""
    return duplicate_line_clusters(inputs.catalog(spark, root))


def split_genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre token as written."""
    return inputs.tokens(spark, root)


def genre_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Genre names numbered from 0 by first appearance."""
    return gen.genre_dimension(inputs.tokens(spark, root))


def movie_genre_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Film to genre-id links, repeats kept."""
    tokens = inputs.tokens(spark, root)
    return gen.movie_genre_bridge(tokens, gen.genre_dimension(tokens))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Film-genre links that occur more than once in the bridge."""
    tokens = inputs.tokens(spark, root)
    bridge = gen.movie_genre_bridge(tokens, gen.genre_dimension(tokens))
    return repeated_keys(bridge, ["movie_id", "genre_id"], "link_count")


def check_null_genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose genre token is missing."""
    return gen.null_genre_tokens(inputs.tokens(spark, root))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two different genres share a line."""
    return gen.genre_cooccurrence(inputs.tokens(spark, root))


def genre_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Genre names differing only by case or surrounding blanks."""
    return gen.genre_spelling_variants(inputs.tokens(spark, root))


def movies_without_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue films that no rating line names."""
    films = (
        inputs.catalog(spark, root)
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    rated = inputs.ratings(spark, root).where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return films.join(rated, "movie_id", "left_anti")
