"""Merging a second site's films and ratings, on hand-worked rows (all made up)."""

from __future__ import annotations

from reelyard.plans import merges
from reelyard.sources.sinks import read_current

CATALOG = "line_no long, movie_id long, title string, genres string"
RATINGS = "user_id long, movie_id long, rating double, timestamp long, src_file string, src_line long"

KNOWN = [
    (1, 10, "Old Title (1990)", "Drama"),
    (2, 10, "Quiet Field (2001)", "Drama"),
    (3, 7, "quiet  FIELD (2001)", None),
    (4, 20, "No Year", "Noir"),
]
DELIVERED = [
    (1, 5, "Unused (2001)", "X"),
    (2, 5, "Quiet Field (2001)", "X"),  # known as 7 and 10
    (3, 10, "Another (1999)", "Y"),  # an id of the database, another film
    (4, 11, "ANOTHER (1999)", "Z"),
    (5, 12, "No Year", None),
    (6, 13, "No Year", None),
    (7, 14, "Old Title (1990)", None),  # the known line was replaced
    (8, None, "Nobody (2000)", None),
    (9, 15, None, None),
]
OWN_RATINGS = [(1, 7, 4.0, 100, "f", 1), (1, 7, 4.0, 100, "f", 1), (1, 7, 4.0, 100, "f", 2), (1, 7, 9.0, 100, "f", 3), (2, 300, 1.0, 5, "f", 4)]
THEIR_RATINGS = [
    (1, 5, 4.0, 100, "g", 1), (1, 5, 4.0, 100, "g", 2), (1, 5, 4.5, 100, "g", 3), (None, 5, 4.0, 1, "g", 4),
    (3, 10, 2.0, 7, "g", 5), (3, 11, 2.0, 7, "g", 6), (3, 99, 2.0, 7, "g", 7),
]


def test_films_are_recognised_by_title_and_year(spark, tmp_path):
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((KNOWN, CATALOG), (OWN_RATINGS, RATINGS), (DELIVERED, CATALOG), (THEIR_RATINGS, RATINGS))]
    store = str(tmp_path / "merged")
    merged = merges.merge_second_catalog(spark, store, *frames)
    rows = {r.source_movie_id: r for r in merged.collect()}
    assert set(rows) == {5, 10, 11, 12, 13, 14, 15}
    assert {s: r.known_movie_id for s, r in rows.items() if r.known_movie_id} == {5: 7}
    assert rows[5].movie_id == 7 and rows[10].movie_id == rows[11].movie_id
    new = {rows[s].movie_id for s in (10, 12, 13, 14, 15)}
    assert len(new) == 5 and min(new) > 300
    assert {s: (r.added_ratings, r.total_ratings) for s, r in rows.items() if r.total_ratings} == {5: (2, 4), 10: (1, 2), 11: (1, 2)}

    films, ratings = read_current(spark, store, "films"), read_current(spark, store, "ratings")
    assert films.count() == films.select("movie_id").distinct().count() == 3 + 5
    assert ratings.count() == 3 + 4
    assert ratings.where("movie_id = 7").select("site", "user_id").distinct().count() == 2
    again = merges.merge_second_catalog(spark, store, *frames)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows.values()), key=repr)
