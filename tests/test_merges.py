"""Merging batches into stored tables equals one pass over all lines (made-up rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelyard.operators import catalog as cat
from reelyard.operators.ratings import latest_rating_per_user_movie, scan_rating_files, valid_ratings
from reelyard.plans import merges
from tests.tables import CATALOG_SCHEMA, RATING_SCHEMA
from tests.test_properties import CATALOG

RATINGS = [
    (1, 10, 4.0, 100, "r_20200105_000.csv", 1),
    (1, 10, 2.0, 300, "r_20200105_000.csv", 2),
    (2, 10, 3.0, 200, "r_20200105_000.csv", 3),
    (1, 10, 5.0, 300, "r_20200112_000.csv", 1),
    (2, 11, 1.0, 150, "r_20200112_000.csv", 2),
    (2, 10, 4.5, 100, "r_20200119_000.csv", 1),
    (3, 12, 9.0, 100, "r_20200119_000.csv", 2),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_film_table_and_history_merge_in_batches(spark, tmp_path):
    lines = cat.scan_movie_catalog(spark.createDataFrame(CATALOG, CATALOG_SCHEMA))
    films_store, history_store = str(tmp_path / "films"), str(tmp_path / "history")
    for low, high in ((1, 4), (5, 8), (9, 10)):
        batch = lines.where(F.col("line_no").between(low, high))
        films = merges.upsert_films(spark, films_store, batch)
        history = merges.extend_history(spark, history_store, batch)
    assert rows(films) == rows(cat.movie_catalog_upsert(lines))
    assert rows(history) == rows(cat.movie_catalog_history(lines))
    again = merges.upsert_films(spark, films_store, lines.where(F.col("line_no").between(9, 10)))
    assert rows(again) == rows(films)


def test_current_ratings_merge_in_batches(spark, tmp_path):
    valid = valid_ratings(scan_rating_files(spark.createDataFrame(RATINGS, RATING_SCHEMA)))
    store = str(tmp_path / "current")
    for name in ("r_20200105_000.csv", "r_20200112_000.csv", "r_20200119_000.csv"):
        current = merges.merge_ratings(spark, store, valid.where(F.col("src_file") == name))
    assert rows(merges.current_ratings_view(current)) == rows(latest_rating_per_user_movie(valid))
    assert rows(merges.current_ratings_view(current)) == [(1, 10, 5.0, 300, 3), (2, 10, 3.0, 200, 2), (2, 11, 1.0, 150, 1)]
