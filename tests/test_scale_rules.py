"""Rules that only show over many partitions, long chains or repeated batches (made-up rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelyard.functions.replies import is_json_object
from reelyard.functions.text import clean_title, release_year
from reelyard.operators.components import duplicate_line_clusters
from reelyard.operators.sequence import dense_sequence
from reelyard.plans import merges


def test_numbers_over_many_partitions_with_other_columns(spark):
    rows = spark.range(0, 1_200_000, 1, 16).select(
        F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("other"), "id"
    )
    numbered = dense_sequence(rows, [F.col("key")], "n", start=1)
    found = numbered.agg(F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n"), F.count_distinct("id")).first()
    assert tuple(found) == (1_200_000, 1_200_000, 1, 1_200_000, 1_200_000)


@pytest.mark.parametrize(
    ("title", "expected"),
    [
        ("A\nB (2001)", ("A\nB (2001)", None)),
        ("A (2001)\n", ("A", 2001)),
        ("(1999)", ("", 1999)),
        ("A (1990) (2001)", ("A (1990)", 2001)),
        ("A (2001)", ("A", 2001)),
        ("A (20011)", ("A (20011)", None)),
    ],
)
def test_release_year_ends_the_title(spark, title, expected):
    df = spark.createDataFrame([(title,)], "t string")
    assert tuple(df.select(clean_title(F.col("t")), release_year(F.col("t"))).first()) == expected


def test_a_reply_is_one_strict_json_object(spark):
    bodies = {
        '{"Response":"True"}': True, ' {"a":{"b":[1]}} ': True, "{}": True,
        "{'Response':'True'}": False, '{"a":1}{"b":2}': False, '{"a":1}, "b": {}': False, '{"a":1}] [{}': False,
        "[1]": False, '"x"': False, '{"a":1} x': False, "": False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert {r[0]: r[1] for r in df.select("b", is_json_object(F.col("b"))).collect()} == bodies


def test_a_long_chain_is_one_cluster(spark):
    # Line i shares its film id with the next line or its title with the one before.
    lines = [(i, (i + 1) // 2, f"T{i // 2} (2001)", None) for i in range(1, 1201)]
    catalog = spark.createDataFrame(lines, "line_no long, movie_id long, title string, genres string")
    clusters = duplicate_line_clusters(catalog).collect()
    assert len(clusters) == 1200
    assert {(r["cluster_id"], r["cluster_size"]) for r in clusters} == {(1, 1200)}


def test_repeating_a_merge_changes_nothing(spark, tmp_path):
    lines = spark.createDataFrame([(1, 7, "A", "x"), (2, 7, "B", "x"), (3, 8, "C", None)], "line_no long, movie_id long, title string, genres string")
    ratings = spark.createDataFrame([(1, 7, 4.0, 100, "a.csv", 1), (1, 7, 2.0, 200, "a.csv", 2)], "user_id long, movie_id long, rating double, timestamp long, src_file string, src_line long")
    for merge, batch in ((merges.extend_history, lines), (merges.upsert_films, lines), (merges.merge_ratings, ratings)):
        store = str(tmp_path / merge.__name__)
        first = sorted(map(tuple, merge(spark, store, batch).collect()), key=repr)
        assert sorted(map(tuple, merge(spark, store, batch).collect()), key=repr) == first
