"""Naming a load's tables in the session catalog, so SQL can query them by name.

``register_load`` points the names ``movies``, ``ratings``, ``genres`` and
``movie_genres`` (optionally in a database) at the newest committed load; report SQL
written for those table names then runs unchanged through ``spark.sql``.  With
``as_views`` the names are temporary views of this session; otherwise they are
external Parquet tables in the catalog.  ``drop_tables`` removes the names, children
first, without touching any data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelyard.sources.sinks import current_run

LOAD_TABLES = ("movies", "ratings", "genres", "movie_genres")


def _qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def drop_tables(spark: SparkSession, database: str | None = None, names=LOAD_TABLES) -> None:
    """Drop the named tables or views if they exist (children first)."""
    for name in reversed(names):
        spark.catalog.dropTempView(name)
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(name, database)}")


def register_load(spark: SparkSession, root: str, as_views: bool = True, database: str | None = None) -> str:
    """Point the table names at the newest committed load under ``root``; returns its run folder."""
    run = current_run(spark, root)
    for name in LOAD_TABLES:
        location = f"{run}/{name}"
        if as_views:
            spark.read.parquet(location).createOrReplaceTempView(name)
        else:
            if database:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            spark.sql(f"DROP TABLE IF EXISTS {_qualified(name, database)}")
            spark.sql(f"CREATE TABLE {_qualified(name, database)} USING parquet LOCATION '{location}'")
    return run
