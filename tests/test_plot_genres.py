"""Genres from plots: films are judged by other films only, and the predictions are worth having."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from reelyard.operators.plot_genres import genres_from_plots
from reelyard.plans import inputs

SCHEMA = "movie_id long, plot string, genres array<string>"

# Made up for the test.
FILMS = [
    *[(i, f"The sheriff rides {w} prairie.", ["Western"]) for i, w in enumerate(["a", "an old", "the", "one", "his"])],
    *[(i + 10, f"An android leaves {w} orbit!", ["Sci-Fi", "Sci-Fi"]) for i, w in enumerate(["a", "an old", "the", "one", "his"])],
    (20, "SHERIFF of the prairie", None),
    (21, "Sheriff, android: prairie orbit", []),
    (22, "", None),
    (23, None, ["Western"]),
    (24, "Unheard words", ["Opera"]),
]


def predicted(df):
    found = collections.defaultdict(set)
    for r in genres_from_plots(df).collect():
        assert r.genre_name not in found[r.movie_id]
        found[r.movie_id].add(r.genre_name)
    return dict(found)


def test_words_tell_genres(spark):
    found = predicted(spark.createDataFrame(FILMS, SCHEMA))
    assert set(found) == {f[0] for f in FILMS if f[1] is not None}
    assert all(found[i] == {"Western"} for i in (0, 1, 2, 3, 4, 20))
    assert all(found[i] == {"Sci-Fi"} for i in (10, 11, 12, 13, 14))


def test_films_without_any_known_genre_give_nothing(spark):
    assert genres_from_plots(spark.createDataFrame([(1, "a plot", None)], SCHEMA)).count() == 0
    assert genres_from_plots(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_films_own_genres_do_not_matter(spark, data_root):
    films = inputs.panel_films(spark, f"{data_root}/sf0.001")
    found = predicted(films)
    for rest in range(3):
        hidden = F.col("movie_id") % 50 == rest
        one_by_one = [r.movie_id for r in films.where(hidden & F.col("plot").isNotNull()).orderBy("movie_id").limit(2).collect()]
        for movie_id in one_by_one:
            without = films.withColumn("genres", F.when(F.col("movie_id") != movie_id, F.col("genres")))
            assert predicted(without)[movie_id] == found[movie_id]
