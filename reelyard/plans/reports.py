"""The four reports over a load's tables, and storing them as tables.

Ratings are reduced to one row per film (lines, non-null ratings, their sum) before
any join, so the joins see at most one rating row per film however skewed the feed
is; a group's mean is then the sum of sums over the sum of counts, which equals the
mean over the joined rating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.operators.ratings import mean_of, per_movie_stats
from reelyard.sources.sinks import read_current, write_table_set

REPORT_NAMES = ("top_rated_movie", "top_rated_genres", "most_prolific_director", "avg_rating_by_year")


def _rated_groups(rows: DataFrame, key: str, stats: DataFrame) -> DataFrame:
    """Mean rating per ``key`` over the join of ``rows`` with ratings on film id.

    Groups exist only where at least one rating line joined; the mean is null when
    every joined rating is null.
    """
    joined = rows.where(F.col("movie_id").isNotNull()).join(stats, "movie_id")
    sums = joined.groupBy(key).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_rated").alias("n_rated"), F.sum("rating_sum").alias("rating_sum")
    )
    return sums.select(
        key, mean_of(F.col("rating_sum"), F.col("n_rated")).alias("average_rating")
    )


def top_rated_movie(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The cleaned title with the highest mean rating; films sharing a title pool."""
    ranked = _rated_groups(movies.select("movie_id", "title"), "title", per_movie_stats(ratings))
    return ranked.orderBy(F.desc_nulls_last("average_rating"), F.asc_nulls_last("title")).limit(1)


def top_rated_genres(genres: DataFrame, movie_genres: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genres with the highest mean rating; a rating counts once per bridge row."""
    linked = movie_genres.join(genres, "genre_id").select("movie_id", "genre_name")
    ranked = _rated_groups(linked, "genre_name", per_movie_stats(ratings))
    return ranked.orderBy(F.desc_nulls_last("average_rating"), F.asc_nulls_last("genre_name")).limit(k)


def most_prolific_director(movies: DataFrame) -> DataFrame:
    """The non-null director text on the most movies rows (rows with a film id)."""
    counts = movies.where(F.col("director").isNotNull()).groupBy("director").agg(
        F.count("movie_id").alias("movie_count")
    )
    return counts.orderBy(F.desc("movie_count"), F.asc("director")).limit(1)


def avg_rating_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per known release year, newest first."""
    dated = movies.where(F.col("release_year").isNotNull()).select("movie_id", "release_year")
    return _rated_groups(dated, "release_year", per_movie_stats(ratings)).orderBy(F.desc("release_year"))


def all_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four reports over one load (``movies``, ``ratings``, ``genres``, ``movie_genres``)."""
    movies, ratings = tables["movies"], tables["ratings"]
    return {
        "top_rated_movie": top_rated_movie(movies, ratings),
        "top_rated_genres": top_rated_genres(tables["genres"], tables["movie_genres"], ratings),
        "most_prolific_director": most_prolific_director(movies),
        "avg_rating_by_year": avg_rating_by_year(movies, ratings),
    }


def refresh_reports(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store each report as its own table, replacing the previous rows as one unit.

    All four read the same load.  Returns the row count of each stored report.
    """
    write_table_set(spark, all_reports(tables), root)
    counts = [
        read_current(spark, root, name).select(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"))
        for name in REPORT_NAMES
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def top_rated_titles_weighted(movies: DataFrame, ratings: DataFrame, k: int = 10, prior_votes: int = 50) -> DataFrame:
    """The ``k`` cleaned titles with the highest vote-weighted mean rating.

    A plain mean lets a title with one 5-star rating win.  The weighted mean pulls
    each title towards the mean of all joined ratings ``C`` by ``prior_votes``
    pseudo-ratings: ``(v * R + m * C) / (v + m)`` with ``v`` ratings of mean ``R``.
    Titles pool their films as in the plain report; ties go to the smaller title.
    """
    stats = per_movie_stats(ratings)
    joined = movies.select("movie_id", "title").where(F.col("movie_id").isNotNull()).join(stats, "movie_id")
    per_title = joined.groupBy("title").agg(
        F.sum("n_rated").alias("rating_count"), F.sum("rating_sum").alias("rating_sum")
    ).where(F.col("rating_count") > 0)
    overall = per_title.agg((F.sum("rating_sum") / F.sum("rating_count")).alias("c")).first()["c"]
    m = F.lit(float(prior_votes))
    scored = per_title.select(
        "title",
        "rating_count",
        (F.col("rating_sum") / F.col("rating_count")).alias("average_rating"),
        ((F.col("rating_sum") + m * F.lit(overall)) / (F.col("rating_count") + m)).alias("weighted_rating"),
    )
    return scored.orderBy(F.desc("weighted_rating"), F.asc_nulls_last("title")).limit(k)
