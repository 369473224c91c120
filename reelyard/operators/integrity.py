"""Integrity checks that report violations and never remove rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: list[str], count_name: str = "count") -> DataFrame:
    """Key values on more than one row (null keys group together), with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_values(df: DataFrame, column: str) -> DataFrame:
    """Rows lacking a required value."""
    return df.where(F.col(column).isNull())


def missing_parents(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key has no parent row; a null key is allowed."""
    parents = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti").select(*child.columns)


def count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.count(F.lit(1)).alias("violations"))


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of the key, not-null and reference rules of a load's four tables."""
    movies, ratings = tables["movies"], tables["ratings"]
    genres, bridge = tables["genres"], tables["movie_genres"]
    checks = [
        count_rows(repeated_keys(movies.where(F.col("movie_id").isNotNull()), ["movie_id"]), "movies_id_unique"),
        count_rows(repeated_keys(genres, ["genre_name"]), "genres_name_unique"),
        count_rows(repeated_keys(bridge, ["movie_id", "genre_id"]), "bridge_key_unique"),
        count_rows(null_values(genres, "genre_name"), "genres_name_not_null"),
        count_rows(missing_parents(ratings, movies, "movie_id"), "ratings_movie_exists"),
        count_rows(missing_parents(bridge, movies, "movie_id"), "bridge_movie_exists"),
        count_rows(missing_parents(bridge, genres, "genre_id"), "bridge_genre_exists"),
    ]
    result = checks[0]
    for frame in checks[1:]:
        result = result.unionByName(frame)
    return result
