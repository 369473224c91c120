"""Fetching metadata from the rate-limited lookup service and storing every reply.

Requests that already have a stored reply are skipped.  The remaining ones are fetched
in batches of about ``requests_per_commit``, and each batch is committed by a Spark job of
its own, so a stopped capture loses at most one batch and resumes after the last.  Within a
batch, requests are spread over ``tasks`` partitions and fetched by ``mapInPandas``; each
task pauses ``tasks / calls_per_second`` seconds between calls, so all tasks together stay
within the service's rate.  The stored replies are read back, so later steps never call the
service again (a lazy plan would re-run the calls on every action).

Timeouts, refusals for too many calls and server errors are not answers.  They are retried
at once a few times; if they persist, the last one is stored for the record: in a table of its
own if the caller names one, so that the next capture asks again, or else among the replies,
where a capture with ``ask_failed_again`` asks again.  A task retried after a failure may repeat
its calls.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.replies import is_hit
from reelyard.session import work_dir

REPLY_SCHEMA = "t string, y string, http_status int, body string, fetched_at timestamp"
TRANSPORT_ERROR_STATUS = 599
#: Request timeout and too many requests; with all server errors, these say nothing about the film.
RETRIED_STATUSES = (408, 429)

Fetch = Callable[[str, str, str], tuple[int, str | None]]


class HttpLookup:
    """Calls the service over HTTP(S) with ``t``, ``y`` and ``type`` query parameters.

    The API key is sent as a parameter but never appears in replies, errors or the
    object's text form.  Given a session, the key travels to executors as a broadcast
    variable, so the task code shipped with the plan holds only a handle to it.
    Transport failures are stored with status 599 and the error's class name as body.
    """

    def __init__(
        self,
        endpoint: str,
        api_key: str,
        timeout: float = 10.0,
        key_param: str = "apikey",
        spark: SparkSession | None = None,
    ):
        self._endpoint = endpoint
        self._key = spark.sparkContext.broadcast(api_key) if spark is not None else api_key
        self._timeout = timeout
        self._key_param = key_param

    def __repr__(self) -> str:
        return f"HttpLookup({self._endpoint!r})"

    def _api_key(self) -> str:
        return self._key if isinstance(self._key, str) else self._key.value

    def __call__(self, t: str, y: str, kind: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({self._key_param: self._api_key(), "t": t, "y": y, "type": kind})
        try:
            with urllib.request.urlopen(f"{self._endpoint}?{query}", timeout=self._timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace") if err.fp else None
        except Exception as err:
            return TRANSPORT_ERROR_STATUS, json.dumps({"transport_error": type(err).__name__})


class StoredAnswers:
    """Answers requests from replies stored earlier, for loads without the service.

    Requests are joined with all replies that found a film; others are answered "not found".
    """

    def __init__(self, replies: DataFrame):
        self._hits = replies.where(is_hit(F.col("http_status"), F.col("body"))).drop("type")

    def answer(self, requests: DataFrame) -> DataFrame:
        return requests.join(self._hits, ["t", "y"], "left").select(
            "t",
            "y",
            F.coalesce("http_status", F.lit(404)).alias("http_status"),
            "body",
            F.coalesce("fetched_at", F.current_timestamp()).alias("fetched_at"),
        )


def is_answer(http_status: F.Column) -> F.Column:
    """Whether the service said something about the film, be it that there is none."""
    return (http_status < 500) & ~http_status.isin(*RETRIED_STATUSES)


def _fetch_with_retries(fetch: Fetch, request: tuple[str, str, str], pause_seconds: float, attempts: int):
    """The service's reply, after up to ``attempts`` calls with doubling pauses."""
    for attempt in range(attempts):
        status, body = fetch(*request)
        time.sleep(pause_seconds * 2**attempt)
        if status < 500 and status not in RETRIED_STATUSES:
            break
    return int(status), body


def _fetch_partitions(fetch: Fetch, pause_seconds: float, attempts: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for t, y, kind in zip(batch["t"], batch["y"], batch["type"]):
                status, body = _fetch_with_retries(fetch, (t, y, kind), pause_seconds, attempts)
                rows.append((t, y, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=["t", "y", "http_status", "body", "fetched_at"]).astype(
                {"http_status": "int32"}
            )

    return run


def stored_replies(spark: SparkSession, store: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.schema(REPLY_SCHEMA).parquet(store)


def capture_replies(
    spark: SparkSession,
    requests: DataFrame,
    store: str,
    fetch: Fetch | StoredAnswers,
    calls_per_second: float = 20.0,
    tasks: int | None = None,
    requests_per_commit: int = 1000,
    attempts: int = 3,
    ask_failed_again: bool = False,
    failures: str | None = None,
) -> DataFrame:
    """Fetch every request (``t, y, type``) without a stored reply, append the replies to
    ``store`` and return all stored replies.

    With ``ask_failed_again``, requests whose stored replies are all failures are fetched too.
    With a folder ``failures``, calls that fail to the end are recorded there and never in ``store``.
    """
    previous = stored_replies(spark, store)
    pending = requests.select("t", "y", "type").distinct()
    if previous is not None:
        if ask_failed_again:
            previous = previous.where(is_answer(F.col("http_status")))
        pending = pending.join(previous.select("t", "y").distinct(), ["t", "y"], "left_anti")
    pending = pending.checkpoint()
    batches = max(1, math.ceil(pending.count() / requests_per_commit))
    tasks = tasks or spark.sparkContext.defaultParallelism
    pause = tasks / calls_per_second
    for number in range(batches):
        batch = pending.where(F.pmod(F.xxhash64("t", "y"), F.lit(batches)) == number)
        if isinstance(fetch, StoredAnswers):
            fetched = fetch.answer(batch)
        else:
            fetched = batch.repartition(tasks).mapInPandas(_fetch_partitions(fetch, pause, attempts), REPLY_SCHEMA)
        if failures is not None:
            # Written first, because reading the batch twice would call the service twice.
            fetched.write.parquet(called := work_dir(spark, "called"))
            fetched = spark.read.schema(REPLY_SCHEMA).parquet(called)
            fetched.where(~is_answer(F.col("http_status"))).write.mode("append").parquet(failures)
            fetched = fetched.where(is_answer(F.col("http_status")))
        fetched.write.mode("append").parquet(store)
    return spark.read.schema(REPLY_SCHEMA).parquet(store)
