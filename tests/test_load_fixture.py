"""The full load and the four reports on a small hand-worked catalogue.

All titles, ratings and service replies below are made up for the test.  The lookup
cap is 7, so the last line is never looked up; film ids are out of file order so
that capping by id instead of file order would give a different answer.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from reelyard.plans import etl, report_jobs, reports
from tests.tables import T0, write_raw

CATALOG = [
    (1, 10, "Harbor Lights (1995)", "Drama|Comedy"),
    (2, 7, "Orchard, The (Le Verger) (2001)", "Drama"),
    (3, 30, "Harbor Lights (2010)", "Action|Drama"),
    (4, 4, "Untitled Reel", ""),
    (5, 5, "Late Train (1999) ", "Noir|Noir"),
    (6, 6, 'Say "When"(1995)', "(no genres listed)"),
    (7, 8, "Quiet Field (2001)", "comedy"),
    (8, 9, "Last Entry (1984)", "Action"),
]

RATINGS = [
    (1, 10, 5.0, 1000, "f1", 1),
    (2, 10, 5.0, 1001, "f1", 2),
    (1, 30, 2.0, 1002, "f1", 3),
    (1, 7, 4.5, 1003, "f1", 4),
    (2, 7, float("nan"), 1004, "f1", 5),
    (3, 4, 3.0, 1005, "f1", 6),
    (3, 5, 1.0, 1006, "f1", 7),
    (3, 6, 4.5, 1007, "f1", 8),
    (4, 9, 2.5, 1008, "f1", 9),
    (4, 8, 0.5, 1009, "f1", 10),
    (4, 99, 5.0, 1010, "f1", 11),
]


def _reply(t, y, status, body):
    return (t, y, status, body if isinstance(body, str) else json.dumps(body), T0)


REPLIES = [
    _reply("Harbor Lights", "1995", 200, {"Response": "True", "imdbID": "tt10", "Director": "A. Vale", "Plot": "Boats.", "BoxOffice": "$3,000,000,000", "Rated": "PG"}),
    _reply("Orchard, The (Le Verger)", "2001", 200, {"Response": "True", "imdbID": "tt7", "Director": "N/A", "Plot": "N/A", "BoxOffice": "N/A", "Rated": "N/A"}),
    _reply("Harbor Lights", "2010", 200, {"Response": "True", "imdbID": "tt30", "Director": "A. Vale, B. Roe", "BoxOffice": "$12.50"}),
    _reply("Untitled Reel", "", 200, {"Response": "False", "Error": "no match"}),
    _reply("Late Train (1999) ", "", 503, {"Response": "True", "imdbID": "tt5"}),
    _reply('Say "When"', "1995", 200, {"Response": "True", "imdbID": "tt6", "Director": "N/A"}),
    _reply("Quiet Field", "2001", 200, "<html>"),
    _reply("Last Entry", "1984", 200, {"Response": "True", "imdbID": "tt9", "Director": "A. Vale"}),
]

CAP = 7


@pytest.fixture
def tables(spark, raw_dir):
    root = write_raw(spark, raw_dir, CATALOG, RATINGS, REPLIES)
    return report_jobs.planned_tables(spark, root, cap=CAP)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_movies_table(tables):
    expected = [
        (10, "tt10", "Harbor Lights", 1995, "A. Vale", "Boats.", Decimal("3000000000.00"), "PG"),
        (7, "tt7", "Orchard, The (Le Verger)", 2001, "N/A", "N/A", None, "N/A"),
        (30, "tt30", "Harbor Lights", 2010, "A. Vale, B. Roe", None, Decimal("12.50"), None),
        (4, None, "Untitled Reel", None, None, None, None, None),
        (5, None, "Late Train (1999) ", None, None, None, None, None),
        (6, "tt6", 'Say "When"', 1995, "N/A", None, None, None),
        (8, None, "Quiet Field", 2001, None, None, None, None),
        (9, None, "Last Entry", 1984, None, None, None, None),
    ]
    assert rows(tables["movies"]) == sorted(expected, key=repr)
    assert [f.dataType.simpleString() for f in tables["movies"].schema] == [
        "bigint", "string", "string", "int", "string", "string", "decimal(20,2)", "string"
    ]


def test_genre_dimension_leaves_a_gap_for_the_null_list(tables):
    assert rows(tables["genres"]) == sorted(
        [(0, "Drama"), (1, "Comedy"), (2, "Action"), (4, "Noir"), (5, "(no genres listed)"), (6, "comedy")], key=repr
    )


def test_bridge_keeps_repeated_links(tables):
    expected = [(10, 0), (10, 1), (7, 0), (30, 2), (30, 0), (5, 4), (5, 4), (6, 5), (8, 6), (9, 2)]
    assert rows(tables["movie_genres"]) == sorted(expected, key=repr)


def test_reports(tables):
    all_four = reports.all_reports(tables)
    assert [tuple(r) for r in all_four["top_rated_movie"].collect()] == [("Orchard, The (Le Verger)", 4.5)]
    assert [tuple(r) for r in all_four["top_rated_genres"].collect()] == [
        ("Comedy", 5.0), ("(no genres listed)", 4.5), ("Drama", 4.125), ("Action", 2.25), ("Noir", 1.0)
    ]
    assert [tuple(r) for r in all_four["most_prolific_director"].collect()] == [("N/A", 2)]
    by_year = [tuple(r) for r in all_four["avg_rating_by_year"].collect()]
    assert [y for y, _ in by_year] == [2010, 2001, 1995, 1984]
    assert by_year[2][1] == pytest.approx(14.5 / 3)
    assert dict(by_year)[2001] == 2.5


def test_integrity_reports_find_the_planted_violations(spark, raw_dir):
    from reelyard.plans import catalog_jobs, rating_jobs

    root = write_raw(spark, raw_dir, CATALOG, RATINGS, REPLIES)
    assert rows(catalog_jobs.check_unique_keys(spark, root)) == [(5, 4, 2)]
    assert rows(rating_jobs.check_orphan_ratings(spark, root)) == [(4, 99, 5.0, 1010, "f1", 11)]
    assert rows(catalog_jobs.check_null_genre_tokens(spark, root)) == [(4, 4)]


def test_load_replaces_tables_as_one_unit_and_reruns_identically(spark, raw_dir, tmp_path):
    root = write_raw(spark, raw_dir, CATALOG, RATINGS, REPLIES)
    out = str(tmp_path / "load")
    first = report_jobs.movie_etl_full_load(spark, root, out, cap=CAP)
    first_rows = rows(first)
    second = report_jobs.movie_etl_full_load(spark, root, out, cap=CAP)
    assert rows(second) == first_rows
    loaded = etl.loaded_tables(spark, out)
    assert sorted(loaded) == ["genres", "movie_genres", "movies", "ratings"]
    assert loaded["ratings"].count() == len(RATINGS)


def test_a_failed_load_leaves_the_previous_tables(spark, raw_dir, tmp_path):
    from pyspark.sql import functions as F

    from reelyard.plans import inputs
    from reelyard.sources.sinks import current_run, write_table_set

    root = write_raw(spark, raw_dir, CATALOG, RATINGS, REPLIES)
    out = str(tmp_path / "load")
    report_jobs.movie_etl_full_load(spark, root, out, cap=CAP)
    before = current_run(spark, out)
    good = etl.build_tables(inputs.catalog(spark, root), inputs.ratings(spark, root), inputs.replies(spark, root), CAP)
    broken = dict(good)
    broken["ratings"] = good["ratings"].withColumn("rating", F.raise_error(F.lit("disk gone")).cast("double"))
    with pytest.raises(Exception):
        write_table_set(spark, broken, out)
    assert current_run(spark, out) == before
    assert etl.loaded_tables(spark, out)["movies"].count() == len(CATALOG)
