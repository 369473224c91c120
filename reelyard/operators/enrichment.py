"""Metadata enrichment from the lookup service's replies.

A catalogue line asks the service for (cleaned title, year as text or "").  Replies
are stored as they arrive; a request may have several (retries, misses, differing
matches).  These operators turn the stored replies into one answer per request and
attach answers to catalogue lines.  Every distinct request is joined to the replies
exactly once, which is the offline form of "look each request up once".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.money import box_office_amount
from reelyard.functions.replies import REPLY_MEMBERS, is_hit, is_not_found, parsed_body
from reelyard.functions.text import request_year
from reelyard.operators.catalog import with_title_year

DEFAULT_LOOKUP_CAP = 450
REQUEST_KEY = ["t", "y"]
ANSWER_FIELDS = ["imdb_id", "director", "plot", "box_office_text", "rated"]


def first_lines(catalog: DataFrame, cap: int | None) -> DataFrame:
    """The ``cap`` lines with the smallest ``line_no`` (all lines when ``cap`` is None).

    A top-k in file order: Spark keeps ``cap`` rows per partition and merges them, so
    the cap never sorts the whole catalogue.
    """
    if cap is None:
        return catalog
    return catalog.orderBy("line_no").limit(cap)


def with_requests(catalog: DataFrame) -> DataFrame:
    """Add the request ``t`` (cleaned title) and ``y`` (year text or "") to each line."""
    parsed = with_title_year(catalog)
    return parsed.withColumn("t", F.col("clean_title")).withColumn("y", request_year(F.col("release_year")))


def lookup_requests(catalog: DataFrame, cap: int | None = DEFAULT_LOOKUP_CAP) -> DataFrame:
    """Distinct requests (t, y, type) of the first ``cap`` lines; null titles send nothing."""
    return (
        with_requests(first_lines(catalog, cap))
        .where(F.col("title").isNotNull())
        .select("t", "y")
        .distinct()
        .withColumn("type", F.lit("movie"))
    )


def hit_replies(replies: DataFrame) -> DataFrame:
    """Replies that found a film, with the kept members of their body as columns."""
    body = parsed_body(F.col("body"))
    members = [body.getField(member).alias(name) for member, name in REPLY_MEMBERS.items() if name != "response"]
    return replies.where(is_hit(F.col("http_status"), F.col("body"))).select(
        "t", "y", "fetched_at", "body", *members
    )


def parse_lookup_replies(replies: DataFrame) -> DataFrame:
    """One answer per request that found a film: the latest hit, ties to the smallest body.

    A min-aggregate over (negated time, body) lets Spark combine replies partially on
    each executor before the shuffle.
    """
    hits = hit_replies(replies)
    pick = F.min(
        F.struct(
            (-F.unix_micros("fetched_at")).alias("age"),
            "body",
            "fetched_at",
            *ANSWER_FIELDS,
        )
    ).alias("chosen")
    return hits.groupBy(*REQUEST_KEY).agg(pick).select(
        *REQUEST_KEY, "chosen.fetched_at", *[f"chosen.{name}" for name in ANSWER_FIELDS]
    )


def clean_box_office(replies: DataFrame) -> DataFrame:
    """Each distinct box-office text of hit replies with its money amount."""
    return (
        hit_replies(replies)
        .where(F.col("box_office_text").isNotNull())
        .select("box_office_text")
        .distinct()
        .withColumn("box_office", box_office_amount(F.col("box_office_text")))
    )


def lookup_outcomes(catalog: DataFrame, replies: DataFrame) -> DataFrame:
    """Classify every distinct catalogue request: hit, not_found, error or no_reply."""
    requests = lookup_requests(catalog, cap=None).select(*REQUEST_KEY)
    status, body = F.col("http_status"), F.col("body")
    per_request = replies.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("reply_count"),
        F.max(is_hit(status, body)).alias("any_hit"),
        F.max(is_not_found(status, body)).alias("any_not_found"),
    )
    joined = requests.join(per_request, REQUEST_KEY, "left")
    outcome = (
        F.when(F.col("any_hit"), "hit")
        .when(F.col("any_not_found"), "not_found")
        .when(F.col("reply_count") > 0, "error")
        .otherwise("no_reply")
    )
    return joined.select(*REQUEST_KEY, outcome.alias("outcome"), F.coalesce("reply_count", F.lit(0)).alias("reply_count"))


OUTCOMES = ("hit", "not_found", "error", "no_reply")


def lookup_outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Requests and reply rows per outcome; all four outcomes are always listed."""
    spark = outcomes.sparkSession
    labels = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = outcomes.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("request_count"), F.sum("reply_count").alias("reply_rows")
    )
    return labels.join(counts, "outcome", "left").select(
        "outcome",
        F.coalesce("request_count", F.lit(0)).cast("long").alias("request_count"),
        F.coalesce("reply_rows", F.lit(0)).cast("long").alias("reply_rows"),
    )


MOVIE_COLUMNS = ["movie_id", "imdb_id", "title", "release_year", "director", "plot", "box_office", "rated"]


def enrich_catalog(catalog: DataFrame, replies: DataFrame, cap: int | None = DEFAULT_LOOKUP_CAP) -> DataFrame:
    """The movies table: every catalogue line with metadata from its film's looked-up lines.

    Only the first ``cap`` lines are looked up.  Each line yields one row per looked-up
    line of the same non-null film id that found an answer (itself included), or one
    row with null metadata when there is none.
    """
    lines = with_requests(catalog)
    answers = parse_lookup_replies(replies)
    looked_up = first_lines(lines, cap).where(F.col("title").isNotNull() & F.col("movie_id").isNotNull())
    details = looked_up.select("movie_id", *REQUEST_KEY).join(answers, REQUEST_KEY).select(
        "movie_id", *ANSWER_FIELDS
    )
    return lines.join(details, "movie_id", "left").select(
        "movie_id",
        "imdb_id",
        F.col("clean_title").alias("title"),
        "release_year",
        "director",
        "plot",
        box_office_amount(F.col("box_office_text")).alias("box_office"),
        "rated",
    )


def film_mart(films: DataFrame, replies: DataFrame, stats: DataFrame) -> DataFrame:
    """The wide film table: one row per film of ``films`` with its metadata and rating figures.

    ``films`` has ``movie_id, title, release_year, genres``; ``stats`` has one row per rated film with the
    number of ratings ``n_lines`` and their ``rating_sum``.  Films without an answer or ratings keep their row.
    """
    asked = films.withColumn("t", F.col("title")).withColumn("y", request_year(F.col("release_year")))
    answers = parse_lookup_replies(replies).select(*REQUEST_KEY, "director", "rated", "box_office_text")
    return asked.join(answers, REQUEST_KEY, "left").join(stats, "movie_id", "left").select(
        "movie_id",
        "title",
        "release_year",
        "genres",
        "director",
        "rated",
        box_office_amount(F.col("box_office_text")).alias("box_office"),
        F.coalesce("n_lines", F.lit(0)).alias("rating_count"),
        (F.col("rating_sum") / F.col("n_lines")).alias("average_rating"),
    )
