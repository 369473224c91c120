"""Capturing replies from an injected stand-in service (made up for the test; no network)."""

from __future__ import annotations

import json

import pytest

from reelyard.sources.lookup_service import HttpLookup, capture_replies, stored_replies


class EchoService:
    """Made up for the test: finds every film, except titles starting with "x"."""

    def __call__(self, t, y, kind):
        if t.startswith("x"):
            return 200, json.dumps({"Response": "False", "Error": "Movie not found!"})
        return 200, json.dumps({"Response": "True", "Title": t, "Year": y, "Type": kind})


def test_each_request_once_and_resume(spark, tmp_path):
    store = str(tmp_path / "replies")
    first = spark.createDataFrame([("a", "2001", "movie"), ("b", "", "movie"), ("a", "2001", "movie")], "t string, y string, type string")
    stored = capture_replies(spark, first, store, EchoService(), calls_per_second=1000.0, tasks=2)
    assert sorted((r.t, r.y) for r in stored.collect()) == [("a", "2001"), ("b", "")]
    more = spark.createDataFrame([("a", "2001", "movie"), ("xenon", "1999", "movie")], "t string, y string, type string")
    stored = capture_replies(spark, more, store, EchoService(), calls_per_second=1000.0, tasks=2)
    got = sorted((r.t, r.y, r.http_status) for r in stored.collect())
    assert got == [("a", "2001", 200), ("b", "", 200), ("xenon", "1999", 200)]


class UnsteadyService:
    """Made up for the test: the first call for a film fails, and films starting with "z" always fail."""

    def __init__(self):
        self.asked = set()

    def __call__(self, t, y, kind):
        if t.startswith("z") or t not in self.asked:
            self.asked.add(t)
            return 503, None
        return 200, json.dumps({"Response": "True", "Title": t})


class StoppingService(EchoService):
    """Made up for the test: stops the capture at one film."""

    def __call__(self, t, y, kind):
        if t == "film 7":
            raise ConnectionError("stopped")
        return super().__call__(t, y, kind)


def requests_for(spark, titles):
    return spark.createDataFrame([(t, "", "movie") for t in titles], "t string, y string, type string")


def test_failed_calls_are_retried_and_asked_again(spark, tmp_path):
    store = str(tmp_path / "replies")
    wanted = requests_for(spark, ["a", "b", "zed"])
    stored = capture_replies(spark, wanted, store, UnsteadyService(), calls_per_second=1000.0, tasks=2)
    assert sorted((r.t, r.http_status) for r in stored.collect()) == [("a", 200), ("b", 200), ("zed", 503)]
    stored = capture_replies(spark, wanted, store, EchoService(), calls_per_second=1000.0, tasks=2)
    assert stored.count() == 3
    stored = capture_replies(spark, wanted, store, EchoService(), 1000.0, tasks=2, ask_failed_again=True)
    assert sorted((r.t, r.http_status) for r in stored.collect()) == [("a", 200), ("b", 200), ("zed", 200), ("zed", 503)]


def test_a_stopped_capture_keeps_committed_replies(spark, tmp_path):
    store = str(tmp_path / "replies")
    wanted = requests_for(spark, [f"film {i}" for i in range(40)])
    options = {"calls_per_second": 1000.0, "tasks": 2, "requests_per_commit": 4}
    with pytest.raises(Exception, match="stopped"):
        capture_replies(spark, wanted, store, StoppingService(), **options)
    kept = {r.t: r.fetched_at for r in stored_replies(spark, store).collect()}
    assert 0 < len(kept) < 40
    after = capture_replies(spark, wanted, store, EchoService(), **options).collect()
    assert sorted(r.t for r in after) == sorted(f"film {i}" for i in range(40))
    assert all(kept.get(r.t, r.fetched_at) == r.fetched_at for r in after)


def test_the_api_key_stays_out_of_text_and_errors():
    # The key and endpoint are made up for the test; the endpoint does not resolve.
    lookup = HttpLookup("http://lookup.invalid/", "not-a-real-key", timeout=0.5)
    assert "not-a-real-key" not in repr(lookup)
    status, body = lookup("Some Title", "2001", "movie")
    assert status == 599 and "not-a-real-key" not in body


def test_the_api_key_is_not_pickled_with_the_task_code(spark):
    import pickle

    # The key is made up for the test.
    lookup = HttpLookup("http://lookup.invalid/", "not-a-real-key-either", spark=spark)
    assert b"not-a-real-key-either" not in pickle.dumps(lookup)
