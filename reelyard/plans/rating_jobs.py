"""Jobs over the rating feed: validation, audits, current ratings and activity summaries."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelyard.functions.time import epoch_to_timestamp, month_start, week_start
from reelyard.operators import ratings as rt
from reelyard.operators.integrity import missing_parents
from reelyard.operators.retention import active_months, retention_cohorts
from reelyard.plans import inputs, merges
from reelyard.session import work_dir
from reelyard.sources.csv_files import read_rating_csv, write_csv
from reelyard.sources.sinks import RUNS, commit_run, new_run_id, write_table_set


def export_by_month(spark: SparkSession, valid: DataFrame, target: str, rows_per_file: int = 5_000_000) -> str:
    """Write valid lines as one folder per UTC month, ``rated_month=YYYY-MM-01``.

    Each month is spread over as many tasks (and files) as its size needs, about
    ``rows_per_file`` rows each, so a very busy month is not written by one task.  The
    month sizes have one row per month, a table bounded by the time span, so it is
    broadcast.  Each run writes a complete new set of month folders under ``target``
    and commits it (see ``reelyard.sources.sinks``); readers of the newest committed
    run never see stale files from an earlier run.  Returns the folder holding the
    months.
    """
    months = valid.withColumn("rated_month", month_start(F.col("timestamp")))
    spread = months.groupBy("rated_month").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("long").alias("spread")
    )
    salted = months.join(F.broadcast(spread), "rated_month").withColumn(
        "_part", F.pmod(F.xxhash64("src_file", "src_line"), F.col("spread"))
    )
    laid_out = salted.repartition("rated_month", "_part").drop("_part", "spread")
    run = write_table_set(
        spark, {"ratings_by_month": laid_out}, target, partition_by={"ratings_by_month": ["rated_month"]}
    )
    return f"{run}/ratings_by_month"


def scan_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """Every rating line with declared types and snake-case names."""
    return inputs.ratings(spark, root)


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid rating lines, each once (the content of the ratings table a stream ingests)."""
    return inputs.valid(spark, root)


def quarantine_invalid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines with the first rule they break."""
    return rt.quarantine_invalid_ratings(inputs.ratings(spark, root))


def duplicate_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """File lines delivered more than once."""
    return rt.duplicate_rating_lines(inputs.ratings(spark, root))


def rating_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines per rating value, to watch feed quality."""
    return rt.rating_value_distribution(inputs.ratings(spark, root))


def rating_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly file: lines, repeats, invalid, stale and the time range."""
    return rt.rating_file_audit(inputs.ratings(spark, root))


def latest_rating_per_user_movie(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge all valid lines into the current ratings under ``store``: one per user and film."""
    merged = merges.merge_ratings(spark, store or work_dir(spark, "current-ratings"), inputs.valid(spark, root))
    return merges.current_ratings_view(merged)


def rating_sample_per_file(spark: SparkSession, root: str, size: int = 20, seed: int | None = None) -> DataFrame:
    """A fixed-size uniform sample of valid lines from every rating file; a new one each time unless seeded."""
    seed = secrets.randbits(31) if seed is None else seed
    return rt.rating_sample_per_file(inputs.valid(spark, root), size, seed)


def rating_sequence_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense rating ids from 1 by time, user, film and value."""
    return rt.rating_sequence_ids(inputs.ratings(spark, root))


def check_orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines naming a film absent from the catalogue."""
    return missing_parents(inputs.ratings(spark, root), inputs.catalog(spark, root), "movie_id")


def movie_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per film: valid ratings, mean, extremes, distinct raters, and catalogue presence."""
    stats = inputs.valid(spark, root).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("average_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count_distinct("user_id").alias("rater_count"),
    )
    known = inputs.catalog(spark, root).where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    known = known.withColumn("in_catalog", F.lit(True))
    return stats.join(known, "movie_id", "left").withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False)))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per rater: valid ratings, distinct films, mean and first and last rating time."""
    return inputs.valid(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.avg("rating").alias("average_rating"),
        epoch_to_timestamp(F.min("timestamp")).alias("first_rated_at"),
        epoch_to_timestamp(F.max("timestamp")).alias("last_rated_at"),
    )


def rating_histogram_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines per film and star value."""
    return inputs.valid(spark, root).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("line_count"))


def weekly_rating_trends(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings per calendar week (Monday, UTC): count, raters and mean."""
    return (
        inputs.valid(spark, root)
        .groupBy(week_start(F.col("timestamp")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.count_distinct("user_id").alias("rater_count"),
            F.avg("rating").alias("average_rating"),
        )
    )


def rating_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line with what was known about its user and film before it.

    The valid lines are stored, so that their copies are removed only once.
    """
    folder = work_dir(spark, "valid-ratings")
    inputs.valid(spark, root).write.parquet(folder)
    return rt.rating_history(spark.read.parquet(folder))


def public_ratings_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish films and valid ratings as CSV files under ``out``; returns the ratings as read back from them.

    Raters get new numbers in each release.  Their order comes from a secret that is never stored, so neither
    the files nor a list of the original ids tells who is who.  Readers take the newest committed release.
    """
    release = f"{out or work_dir(spark, 'public-ratings')}/{RUNS}/{new_run_id()}"
    films = inputs.catalog(spark, root).orderBy("line_no")
    write_csv(films.select(F.col("movie_id").alias("movieId"), "title", "genres"), f"{release}/films")
    valid = inputs.valid(spark, root)
    # Copies of a line don't matter here, so these lines are reduced to users before they are shuffled.
    names = rt.pseudonyms(inputs.ratings(spark, root).where(rt.valid_condition()), secrets.token_hex(32))
    # Sorted by what is public, as the order of the original files could tell raters apart.
    public = valid.join(names, "user_id").select(F.col("pseudonym").alias("userId"), F.col("movie_id").alias("movieId"), "rating", "timestamp")
    write_csv(public.orderBy("timestamp", "movieId", "userId"), f"{release}/ratings")
    commit_run(spark, release)
    return rt.scan_rating_files(read_rating_csv(spark, f"{release}/ratings")).select("user_id", "movie_id", "rating", "timestamp")


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many users who began rating in a month were active in each later one."""
    return retention_cohorts(active_months(inputs.ratings(spark, root).where(rt.valid_condition())))


def ratings_export_by_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write valid ratings into one folder per UTC month; return per-month counts."""
    target = out or work_dir(spark, "ratings_export_by_month")
    folder = export_by_month(spark, inputs.valid(spark, root), target)
    exported = spark.read.parquet(folder).withColumn("rated_month", F.col("rated_month").cast("date"))
    return exported.groupBy("rated_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
