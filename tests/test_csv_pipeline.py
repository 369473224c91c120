"""CSV files → load → reports gives the hand-worked answers, and the same tables twice."""

from __future__ import annotations

import csv
import math
import zlib

from pyspark.sql import functions as F

from reelyard.operators.catalog import scan_movie_catalog
from reelyard.operators.enrichment import parse_lookup_replies
from reelyard.operators.ratings import scan_rating_files
from reelyard.plans import etl, reports
from reelyard.sources.lookup_service import StoredAnswers, capture_replies
from tests.tables import REPLY_SCHEMA
from tests.test_load_fixture import CAP, CATALOG, RATINGS, REPLIES


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as handle:
        writer = csv.writer(handle)
        writer.writerow(header)
        for row in rows:
            writer.writerow(["NaN" if isinstance(v, float) and math.isnan(v) else v for v in row])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class StoredService:
    """Made up for the test: answers from a fixed table of replies, latest first."""

    def __init__(self):
        self.answers = {}
        for t, y, status, body, _ in sorted(REPLIES, key=lambda reply: reply[4]):
            if status < 400:
                self.answers[t, y] = (status, body)

    def __call__(self, t, y, kind):
        return self.answers.get((t, y), (404, None))


def test_csv_files_and_live_lookups_load_in_one_job(spark, tmp_path):
    write_csv(tmp_path / "movies.csv", ["movieId", "title", "genres"], [row[1:] for row in CATALOG])
    (tmp_path / "ratings").mkdir()
    write_csv(tmp_path / "ratings" / "f1", ["userId", "movieId", "rating", "timestamp"], [row[:4] for row in RATINGS])
    paths = [str(tmp_path / name) for name in ("movies.csv", "ratings", "replies")]
    out = str(tmp_path / "load")
    etl.load_csv(spark, *paths, StoredService(), out, CAP, calls_per_second=1000.0)
    loaded = etl.loaded_tables(spark, out)
    assert set(loaded) == set(etl.TABLE_TYPES)
    assert loaded["ratings"].count() == len(RATINGS)
    assert loaded["movies"].where("director is not null").count() > 0
    assert {r.movie_id for r in loaded["movies"].collect()} == {row[1] for row in CATALOG}


class FailingService(StoredService):
    """Made up for the test: calls for one film always fail, and no request may be sent twice."""

    def __init__(self, folder, failing):
        super().__init__()
        self.folder, self.failing = folder, failing

    def __call__(self, t, y, kind):
        if t == self.failing:
            return 503, None
        open(f"{self.folder}/{zlib.crc32(f'{t}|{y}'.encode())}", "x").close()
        return super().__call__(t, y, kind)


def test_a_restart_asks_only_for_what_has_no_answer(spark, tmp_path):
    write_csv(tmp_path / "movies.csv", ["movieId", "title", "genres"], [row[1:] for row in CATALOG])
    (tmp_path / "ratings").mkdir()
    (tmp_path / "asked").mkdir()
    write_csv(tmp_path / "ratings" / "f1", ["userId", "movieId", "rating", "timestamp"], [row[:4] for row in RATINGS])
    paths = [str(tmp_path / name) for name in ("movies.csv", "ratings", "replies")]

    def load(failing):
        service = FailingService(str(tmp_path / "asked"), failing)
        etl.load_csv(spark, *paths, service, str(tmp_path / "load"), cap=None, calls_per_second=1000.0)

    load("Orchard, The (Le Verger)")
    answers = spark.read.parquet(paths[2])
    assert answers.where("http_status = 503 or t = 'Orchard, The (Le Verger)'").count() == 0
    failed = spark.read.parquet(f"{paths[2]}-failed-calls")
    assert {(r.t, r.http_status) for r in failed.collect()} == {("Orchard, The (Le Verger)", 503)}
    load(None)
    assert spark.read.parquet(paths[2]).where("t = 'Orchard, The (Le Verger)'").count() == 1
    assert etl.loaded_tables(spark, str(tmp_path / "load"))["movies"].where("title like 'Orchard%' and imdb_id is not null").count() > 0


def test_stored_replies_can_answer_a_load(spark, tmp_path):
    replies = spark.createDataFrame(REPLIES, REPLY_SCHEMA)
    requests = replies.select("t", "y", F.lit("movie").alias("type")).distinct()
    stored = capture_replies(spark, requests, str(tmp_path / "replies"), StoredAnswers(replies), failures=str(tmp_path / "failed"))
    assert rows(parse_lookup_replies(stored)) == rows(parse_lookup_replies(replies))
    assert stored.select("t", "y").distinct().count() == requests.count()
    assert {r.http_status for r in stored.where("body is null").collect()} <= {404}
