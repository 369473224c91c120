"""Merging batches into stored tables: the film table, the film history and current ratings.

Each merge reads the newest committed version of its table, merges the batch with
the operators' rules and commits the result as a new version (see
``reelyard.sources.sinks``); a failed merge leaves the previous version readable
and merging the same batch again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators import catalog as cat
from reelyard.operators import catalog_merge
from reelyard.operators.directors import director_keys
from reelyard.operators.ratings import merge_current_ratings, valid_condition, valid_ratings
from reelyard.sources.sinks import committed_runs, read_current, write_table_set


def _existing(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    return read_current(spark, store, name) if committed_runs(spark, store) else None


def upsert_films(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Merge scanned catalogue lines into the film table under ``store``; returns the new version."""
    merged = cat.movie_catalog_upsert(lines, _existing(spark, store, "films"))
    write_table_set(spark, {"films": merged}, store)
    return read_current(spark, store, "films")


def extend_history(spark: SparkSession, store: str, lines: DataFrame) -> DataFrame:
    """Close changed current versions and add new ones for catalogue lines after the stored history."""
    merged = cat.movie_catalog_history(lines, _existing(spark, store, "history"))
    write_table_set(spark, {"history": merged}, store)
    return read_current(spark, store, "history")


def merge_ratings(spark: SparkSession, store: str, valid_lines: DataFrame) -> DataFrame:
    """Merge valid rating lines into the current-ratings table: newer lines replace, older are ignored.

    The stored table keeps the winning line's file and line number to break ties in
    later merges.  The store also lists the files it has merged; lines of those are left out,
    so a repeated batch changes nothing.  A batch therefore holds whole files.
    """
    existing, merged_files = _existing(spark, store, "current"), _existing(spark, store, "files")
    files = valid_lines.select("src_file").distinct()
    if merged_files is not None:
        valid_lines = valid_lines.join(merged_files, "src_file", "left_anti")
        files = files.unionByName(merged_files).distinct()
    winner = F.max(F.struct("timestamp", "src_file", "src_line", "rating")).alias("w")
    fresh = valid_lines.groupBy("user_id", "movie_id").agg(winner, F.count(F.lit(1)).alias("rating_lines")).select(
        "user_id", "movie_id", "w.rating", "w.timestamp", "w.src_file", "w.src_line", "rating_lines"
    )
    merged = fresh if existing is None else merge_current_ratings(existing, fresh)
    write_table_set(spark, {"current": merged, "files": files}, store)
    return read_current(spark, store, "current")


def replace_directors(spark: SparkSession, store: str, credits: DataFrame) -> DataFrame:
    """Replace the tables ``directors`` and ``movie_directors`` under ``store`` together.

    ``credits`` has distinct ``movie_id, director_name``.  Names that the store knows keep their ids.
    Returns the links with names: ``movie_id, director_id, director_name``.
    """
    credits = credits.checkpoint()
    keys = director_keys(credits, _existing(spark, store, "directors")).checkpoint()
    links = credits.join(keys, "director_name").select("movie_id", "director_id")
    write_table_set(spark, {"directors": keys, "movie_directors": links}, store)
    written = read_current(spark, store, "movie_directors").join(read_current(spark, store, "directors"), "director_id")
    return written.select("movie_id", "director_id", "director_name")


def merge_second_catalog(
    spark: SparkSession, store: str, catalog: DataFrame, ratings: DataFrame, delivered: DataFrame, delivered_ratings: DataFrame
) -> DataFrame:
    """Write films and ratings of two sites under ``store``, as the tables ``films`` and ``ratings``.

    All four inputs are scanned lines.  Returns, per delivered film, its ids and how many ratings it
    brought and its merged film has.
    """
    last = [df.agg(F.max("movie_id")).first()[0] or 0 for df in (catalog, ratings)]
    ids = catalog_merge.merged_ids(catalog, delivered, max(last)).checkpoint()
    valid = valid_ratings(ratings)
    tables = {"films": catalog_merge.merged_films(catalog, ids), "ratings": catalog_merge.merged_ratings(valid, delivered_ratings, ids)}
    write_table_set(spark, tables, store)
    brought = delivered_ratings.where(valid_condition()).select(*catalog_merge.RATING).distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("added"))
    total = read_current(spark, store, "ratings").groupBy("movie_id").agg(F.count(F.lit(1)).alias("total"))
    counted = ids.join(brought.withColumnRenamed("movie_id", "source_movie_id"), "source_movie_id", "left").join(total, "movie_id", "left")
    return counted.select(
        "source_movie_id",
        "known_movie_id",
        "movie_id",
        F.coalesce("added", F.lit(0)).alias("added_ratings"),
        F.coalesce("total", F.lit(0)).alias("total_ratings"),
    )


def current_ratings_view(current: DataFrame) -> DataFrame:
    """The current-ratings columns without the tie-breaking line identity."""
    return current.select("user_id", "movie_id", "rating", "timestamp", "rating_lines")

