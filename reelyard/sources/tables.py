"""Readers for the three raw inputs, stored as Parquet tables.

Columns are bound by name and cast to the declared types; a missing column is an
error at the scan, not later.  Only the columns a job selects are read, so Catalyst
prunes the Parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types of the raw inputs, by source header name.
CATALOG_COLUMNS = {"line_no": "bigint", "movieId": "bigint", "title": "string", "genres": "string"}
RATING_COLUMNS = {
    "userId": "bigint",
    "movieId": "bigint",
    "rating": "double",
    "timestamp": "bigint",
    "src_file": "string",
    "src_line": "bigint",
}
REPLY_COLUMNS = {
    "t": "string",
    "y": "string",
    "http_status": "int",
    "body": "string",
    "fetched_at": "timestamp",
}
PANEL_FILM_COLUMNS = {"movieId": "bigint", "title": "string", "genres": "string", "plot": "string"}
PANEL_RATING_COLUMNS = {"rating_no": "bigint", "userId": "bigint", "movieId": "bigint", "rating": "double", "timestamp": "bigint"}


class MissingColumnError(ValueError):
    """A required input column is absent."""


def bind_columns(df: DataFrame, declared: dict[str, str], source: str = "input") -> DataFrame:
    """Select ``declared`` columns by name, cast to their types; fail if any is missing."""
    present = set(df.columns)
    missing = [name for name in declared if name not in present]
    if missing:
        raise MissingColumnError(f"{source} lacks required column(s): {', '.join(missing)}")
    return df.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, kind in declared.items()])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue lines: ``line_no, movieId, title, genres``."""
    return bind_columns(spark.read.parquet(table_path(root, "movie_rows")), CATALOG_COLUMNS, "movie_rows")


def read_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines of every weekly file: ``userId, movieId, rating, timestamp, src_file, src_line``."""
    return bind_columns(spark.read.parquet(table_path(root, "rating_rows")), RATING_COLUMNS, "rating_rows")


def read_lookup_replies(spark: SparkSession, root: str) -> DataFrame:
    """Stored metadata-service replies: ``t, y, http_status, body, fetched_at``."""
    return bind_columns(spark.read.parquet(table_path(root, "lookup_replies")), REPLY_COLUMNS, "lookup_replies")


def read_panel_films(spark: SparkSession, root: str) -> DataFrame:
    """Films of the rating panel: ``movieId, title, genres, plot``."""
    return bind_columns(spark.read.parquet(table_path(root, "panel_films")), PANEL_FILM_COLUMNS, "panel_films")


def read_panel_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of the panel's films: ``rating_no, userId, movieId, rating, timestamp``."""
    return bind_columns(spark.read.parquet(table_path(root, "panel_ratings")), PANEL_RATING_COLUMNS, "panel_ratings")
