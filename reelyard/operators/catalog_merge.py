"""Taking a second site's films and ratings into the film database.

Both sites number films in their own way, so equal ids mean nothing.  Films are the same if they have
the same release year and the same title, apart from case and white space.  Everything follows from the
four inputs, so merging a delivery again gives the same ids and tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.text import normalised_title
from reelyard.operators.catalog import latest_catalog_versions, upsert_rows
from reelyard.operators.ratings import valid_condition
from reelyard.operators.sequence import dense_sequence

RATING = ["user_id", "movie_id", "rating", "timestamp"]


def _with_name(films: DataFrame) -> DataFrame:
    """Add what films are recognised by, null without a release year."""
    return films.withColumn("_name", F.when(F.col("release_year").isNotNull(), F.struct(normalised_title(F.col("title")).alias("title"), "release_year")))


def merged_ids(known: DataFrame, delivered: DataFrame, last_id: int) -> DataFrame:
    """``source_movie_id, known_movie_id, movie_id, title, release_year, genres`` for each delivered film.

    ``known`` and ``delivered`` are scanned catalogue lines, of which the last one for an id counts.  A film that
    the database knows gets the smallest id that it has there; others get new ids after ``last_id``, films that
    are the same one id.
    """
    names = _with_name(upsert_rows(latest_catalog_versions(known))).where("_name is not null")
    names = names.groupBy("_name").agg(F.min("movie_id").alias("known_movie_id"))
    films = _with_name(upsert_rows(latest_catalog_versions(delivered))).withColumnRenamed("movie_id", "source_movie_id")
    films = films.join(names, "_name", "left").withColumn("_own", F.when(F.col("_name").isNull(), F.col("source_movie_id"))).checkpoint()
    new = films.where("known_movie_id is null").groupBy("_name", "_own").agg(F.min("source_movie_id").alias("_first"))
    new = dense_sequence(new, [F.col("_first")], "_new", start=last_id + 1).select("_first", "_new", "_name", "_own")
    same = films["_name"].eqNullSafe(new["_name"]) & films["_own"].eqNullSafe(new["_own"]) & films["known_movie_id"].isNull()
    return films.join(new, same, "left").select(
        "source_movie_id", "known_movie_id", F.coalesce("known_movie_id", "_new").alias("movie_id"), films["title"], "release_year", "genres"
    )


def merged_films(known: DataFrame, films: DataFrame) -> DataFrame:
    """``movie_id, title, release_year, genres``: one row per film; the database's own line stands before a delivered one."""
    own = upsert_rows(latest_catalog_versions(known)).select("movie_id", "title", "release_year", "genres")
    first = F.min(F.struct("source_movie_id", "title", "release_year", "genres")).alias("f")
    new = films.where("known_movie_id is null").groupBy("movie_id").agg(first)
    return own.unionByName(new.select("movie_id", "f.title", "f.release_year", "f.genres"))


def merged_ratings(valid: DataFrame, delivered: DataFrame, films: DataFrame) -> DataFrame:
    """``site, user_id, movie_id, rating, timestamp`` of both sites, under merged film ids.

    ``valid`` are the database's valid lines, ``delivered`` the other site's scanned lines, of which valid ones
    count once each.  A rater is known by site and id together.  Ratings of films that were not delivered are left out.
    """
    ids = films.select(F.col("source_movie_id").alias("movie_id"), F.col("movie_id").alias("_merged"))
    added = delivered.where(valid_condition()).select(*RATING).distinct().join(ids, "movie_id")
    added = added.select(F.lit("delivered").alias("site"), "user_id", F.col("_merged").alias("movie_id"), "rating", "timestamp")
    return valid.select(F.lit("own").alias("site"), *RATING).unionByName(added)
