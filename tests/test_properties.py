"""Results that must not depend on partitioning, batching or reruns (made-up rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelyard.operators import catalog as cat
from reelyard.operators.genres import genre_dimension, split_genre_tokens
from reelyard.operators.ratings import rating_history, rating_sequence_ids, scan_rating_files
from reelyard.operators.sequence import dense_sequence
from tests.tables import CATALOG_SCHEMA, RATING_SCHEMA

CATALOG = [
    (1, 1, "Alpha (2001)", "Drama|Comedy"),
    (2, 2, "Beta (1999)", "Comedy||Drama "),
    (3, 1, "Alpha (2001)", "Drama|Comedy"),
    (4, 3, "NA", "Action|"),
    (5, 1, "Alpha Redux (2001)", "Drama"),
    (6, None, "Orphan (2005)", "Horror"),
    (7, 2, "Beta (1999)", "NA"),
    (8, 1, "Alpha Redux (2001)", "Drama"),
    (9, 4, "Gamma", "comedy|Comedy"),
    (10, 2, "Beta (2000)", "Comedy"),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dense_sequence_is_gap_free_for_any_partitioning(spark):
    base = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003)
    for parts in (1, 3, 17):
        numbered = dense_sequence(base.repartition(parts), [F.col("k")], "seq", start=1)
        got = [(r.k, r.seq) for r in numbered.orderBy("seq").collect()]
        assert [s for _, s in got] == list(range(1, 5001))
        assert [k for k, _ in got] == sorted(k for k, _ in got)


def test_genre_ids_do_not_depend_on_partitions(spark):
    catalog = cat.scan_movie_catalog(spark.createDataFrame(CATALOG, CATALOG_SCHEMA))
    expected = rows(genre_dimension(split_genre_tokens(catalog.coalesce(1))))
    for parts in (2, 5):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        assert rows(genre_dimension(split_genre_tokens(catalog.repartition(parts)))) == expected
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    names = dict((n, i) for i, n in expected)
    # Null list on line 4 takes an id before "" and before line 4's "Action".
    assert names["Drama"] == 0 and names["Comedy"] == 1 and names[""] == 2 and names["Drama "] == 3


def test_rating_ids_follow_time_then_user_film_value(spark):
    ratings = [
        (2, 10, 3.0, 100, "f", 1),
        (1, 10, 3.0, 100, "f", 2),
        (None, 10, 3.0, 100, "f", 3),
        (1, 10, None, 100, "f", 4),
        (1, 10, float("nan"), 50, "f", 5),
        (1, 9, 3.0, None, "f", 6),
        (1, 9, 3.0, None, "f", 6),
    ]
    scanned = scan_rating_files(spark.createDataFrame(ratings, RATING_SCHEMA).repartition(3))
    got = [tuple(r) for r in rating_sequence_ids(scanned).orderBy("rating_id").collect()]
    assert got == [
        (1, 1, 9, 3.0, None),
        (2, 1, 9, 3.0, None),
        (3, 1, 10, None, 50),
        (4, None, 10, 3.0, 100),
        (5, 1, 10, None, 100),
        (6, 1, 10, 3.0, 100),
        (7, 2, 10, 3.0, 100),
    ]


def test_upsert_is_the_same_in_any_number_of_batches(spark):
    catalog = cat.scan_movie_catalog(spark.createDataFrame(CATALOG, CATALOG_SCHEMA))
    whole = rows(cat.movie_catalog_upsert(catalog))
    table = None
    for low, high in ((1, 3), (4, 6), (7, 10)):
        batch = catalog.where(F.col("line_no").between(low, high))
        table = cat.movie_catalog_upsert(batch, table)
    assert rows(table) == whole
    assert rows(cat.movie_catalog_upsert(catalog.where("line_no >= 7"), table)) == whole
    assert dict((r[0], r[1]) for r in whole) == {1: 8, 2: 10, 3: 4, 4: 9}


def test_history_merge_matches_a_single_pass(spark):
    catalog = cat.scan_movie_catalog(spark.createDataFrame(CATALOG, CATALOG_SCHEMA))
    whole = rows(cat.movie_catalog_history(catalog))
    for bucket_lines in (1, 2, 3):
        assert rows(cat.movie_catalog_history(catalog, bucket_lines=bucket_lines)) == whole
    first = cat.movie_catalog_history(catalog.where("line_no <= 4"))
    merged = cat.movie_catalog_history(catalog.where("line_no > 4"), existing=first)
    assert rows(merged) == whole
    split = cat.movie_catalog_history(catalog.where("line_no > 4"), existing=first, bucket_lines=2)
    assert rows(split) == whole
    film_one = [r for r in whole if r[0] == 1]
    assert [(r[1], r[4], r[5], r[6]) for r in film_one] == [(1, 1, 5, False), (2, 5, None, True)]


def test_history_reads_the_lines_once_for_each_step(spark, tmp_path):
    """Once for the rows and once for the sums of users and of films; no step is run again for the next (made-up rows)."""
    lines = [(i % 7, i % 5, i % 10 / 2 + 0.5, i * 40_000_000 % 900_000_001, "a.csv", i) for i in range(400)]
    spark.createDataFrame(lines, "user_id long, movie_id long, rating double, timestamp long, src_file string, src_line long").write.parquet(str(tmp_path / "valid"))
    history = rating_history(spark.read.parquet(str(tmp_path / "valid")))
    assert history._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 3
    for row in history.collect():
        for key, count, average in ((0, row.user_count, row.user_average), (1, row.movie_count, row.movie_average)):
            earlier = [line[2] for line in lines if line[key] == row[2 + key] and line[3] < row.timestamp]
            assert (count, average) == (len(earlier), sum(earlier) / len(earlier) if earlier else None)
