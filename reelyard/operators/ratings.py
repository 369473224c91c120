"""Rating lines: scanning, validation, de-duplication, current ratings, audits and samples.

A rating file line is identified by ``(src_file, src_line)``; repeated deliveries of a
line are identical copies.  De-duplication is a hash aggregation on that pair, which
spreads evenly however skewed films or raters are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.time import epoch_to_timestamp
from reelyard.operators.sequence import dense_sequence

LINE_KEY = ["src_file", "src_line"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp", "src_file", "src_line"]
MIN_STARS = 0.5
MAX_STARS = 5.0


def scan_rating_files(raw: DataFrame) -> DataFrame:
    """Every rating line with snake-case names; NaN ratings become null, nothing is dropped."""
    return raw.select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        F.when(~F.isnan("rating"), F.col("rating")).alias("rating"),
        F.col("timestamp"),
        F.col("src_file"),
        F.col("src_line"),
    )


def violation() -> F.Column:
    """The first validation rule a scanned line breaks, or null for a valid line."""
    rating = F.col("rating")
    return (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("movie_id").isNull(), "missing_movie")
        .when(F.col("timestamp").isNull(), "missing_time")
        .when(rating.isNull(), "missing_rating")
        .when((rating < MIN_STARS) | (rating > MAX_STARS), "rating_out_of_range")
    )


def valid_condition() -> F.Column:
    """Filter condition for valid lines; plain conjunction so its null checks reach the scan."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("rating").between(MIN_STARS, MAX_STARS)
    )


def is_valid() -> F.Column:
    """True for a valid line, false otherwise (never null)."""
    return F.coalesce(valid_condition(), F.lit(False))


def distinct_lines(scanned: DataFrame) -> DataFrame:
    """One row per ``(src_file, src_line)``; copies of a line are identical."""
    return scanned.dropDuplicates(LINE_KEY)


def valid_ratings(scanned: DataFrame) -> DataFrame:
    """Valid lines, each once: user, film and time set, rating a number in [0.5, 5.0]."""
    return distinct_lines(scanned.where(valid_condition())).select(*RATING_COLUMNS)


def quarantine_invalid_ratings(scanned: DataFrame) -> DataFrame:
    """Invalid lines, each once, with the first rule they break."""
    return (
        distinct_lines(scanned.withColumn("reason", violation()).where(F.col("reason").isNotNull()))
        .select("src_file", "src_line", "user_id", "movie_id", "rating", "timestamp", "reason")
    )


def duplicate_rating_lines(scanned: DataFrame) -> DataFrame:
    """File lines delivered more than once, with their number of copies."""
    return (
        scanned.groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def rating_value_distribution(scanned: DataFrame) -> DataFrame:
    """Raw lines per rating value; NaN and null form one null group."""
    return scanned.groupBy("rating").agg(
        F.count(F.lit(1)).alias("line_count"),
    ).withColumn("in_range", F.coalesce(F.col("rating").between(MIN_STARS, MAX_STARS), F.lit(False)))


def latest_rating_per_user_movie(valid: DataFrame) -> DataFrame:
    """Current rating per (user, film): greatest timestamp, then greater file, then line."""
    winner = F.max(F.struct("timestamp", "src_file", "src_line", "rating")).alias("w")
    return valid.groupBy("user_id", "movie_id").agg(winner, F.count(F.lit(1)).alias("rating_lines")).select(
        "user_id", "movie_id", "w.rating", "w.timestamp", "rating_lines"
    )


def merge_current_ratings(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge newly computed current ratings into an existing current-ratings table.

    Both sides carry ``user_id, movie_id, rating, timestamp, rating_lines`` plus the
    winning line's ``src_file, src_line``; a newer line replaces, an older one is ignored,
    and line counts add up.
    """
    both = existing.unionByName(latest)
    winner = F.max(F.struct("timestamp", "src_file", "src_line", "rating")).alias("w")
    return both.groupBy("user_id", "movie_id").agg(winner, F.sum("rating_lines").alias("rating_lines")).select(
        "user_id", "movie_id", "w.rating", "w.timestamp", "w.src_file", "w.src_line", "rating_lines"
    )


def file_date(src_file: F.Column) -> F.Column:
    """The UTC date in a weekly file name ``ratings_YYYYMMDD_NNN.csv``."""
    digits = F.regexp_extract(src_file, r"ratings_([0-9]{8})", 1)
    return F.to_date(F.when(digits != "", digits), "yyyyMMdd")


def rating_file_audit(scanned: DataFrame, stale_days: int = 7) -> DataFrame:
    """Per weekly file: lines, repeats, invalid, stale lines and the time range."""
    # Copies of a line are identical, so any copy's flag and time stand for the line.
    per_line = scanned.withColumn("valid", is_valid()).groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("valid").alias("valid"),
        F.max("timestamp").alias("timestamp"),
    )
    # 00:00 UTC of the file date minus ``stale_days``, in epoch seconds (independent of the session zone).
    cutoff = (F.unix_date(file_date(F.col("src_file"))) - F.lit(stale_days)).cast("long") * F.lit(86400)
    valid = F.col("valid")
    ts = F.col("timestamp")
    return per_line.groupBy("src_file").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(~valid, 1)).alias("invalid_lines"),
        F.count(F.when(valid & (ts < cutoff), 1)).alias("stale_lines"),
        epoch_to_timestamp(F.min(F.when(valid, ts))).alias("min_rated_at"),
        epoch_to_timestamp(F.max(F.when(valid, ts))).alias("max_rated_at"),
    )


def rating_sample_per_file(valid: DataFrame, size: int = 20, seed: int = 17) -> DataFrame:
    """A uniform sample without replacement of ``size`` valid lines per file.

    Each line gets a pseudo-random key from a hash of the seed and its identity, and
    the ``size`` smallest keys of a file are kept.  Spark applies the limit inside each
    input partition before the shuffle, so a long file never lands whole in one task.
    """
    key = F.xxhash64(F.lit(seed), "src_file", "src_line")
    ranked = valid.withColumn(
        "_draw", F.row_number().over(Window.partitionBy("src_file").orderBy(key, "src_line"))
    )
    return ranked.where(F.col("_draw") <= size).select(
        "src_file", "src_line", "user_id", "movie_id", "rating", "timestamp"
    )


def rating_sequence_ids(scanned: DataFrame) -> DataFrame:
    """Dense ids from 1 over every loaded line, by (timestamp, user, film, rating), nulls first.

    Rows equal in all four columns are interchangeable, so a per-row id breaks their
    ties; that lets the range partitioning split even a huge run of identical copies
    over many tasks.
    """
    rows = scanned.select("user_id", "movie_id", "rating", "timestamp").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "user_id", "movie_id", "rating", "_row")]
    return dense_sequence(rows, order, "rating_id", start=1).select(
        "rating_id", "user_id", "movie_id", "rating", "timestamp"
    )


def per_movie_stats(ratings: DataFrame) -> DataFrame:
    """Pre-aggregate ratings per film: lines, non-null ratings and their sum.

    Joining this instead of raw ratings makes report joins independent of how many
    ratings the hottest film has.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"),
    )


def mean_of(total: F.Column, count: F.Column) -> F.Column:
    """``total / count``, null when there is nothing to average."""
    return F.when(count > 0, total / count)


def _earlier_lines(lines: DataFrame, every: DataFrame, key: str, prefix: str, days: int) -> DataFrame:
    """Add count and sum of the lines in ``every`` of the same ``key`` with a smaller timestamp.

    Lines are compared within a period of ``days``; whole periods before it come from a table of their sums.
    So the lines of a very popular film never meet in one task.  ``lines`` has the rows of ``every``, perhaps
    with more columns; the sums are taken from ``every``, so that no earlier step is run again for them.
    """
    period, rating = F.floor(F.col("timestamp") / (86400 * days)), F.col("rating")
    sums = every.groupBy(key, period.alias("_period")).agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    before = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(key, "_period", F.sum("_n").over(before).alias("_n"), F.sum("_s").over(before).alias("_s"))
    same_period = Window.partitionBy(key, "_period").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    count = F.coalesce("_n", F.lit(0)) + F.count(F.lit(1)).over(same_period)
    total = F.coalesce("_s", F.lit(0.0)) + F.coalesce(F.sum(rating).over(same_period), F.lit(0.0))
    dated = lines.withColumn("_period", period)
    known = dated.join(sums, [key, "_period"]).withColumn(f"{prefix}_count", count).withColumn(f"{prefix}_sum", total)
    return known.drop("_period", "_n", "_s")


def rating_history(valid: DataFrame) -> DataFrame:
    """Each valid line with number and mean of the earlier ratings of its user and of its film.

    Only lines with a smaller timestamp count, so nothing that happens later changes a row.  ``valid`` is
    read several times.
    """
    by_user = _earlier_lines(valid, valid, "user_id", "user", days=360)
    # Sums of stars take less room in a shuffle than means, which are left to the end.
    user_average, movie_average = (
        mean_of(F.col(f"{of}_sum"), F.col(f"{of}_count")).alias(f"{of}_average") for of in ("user", "movie")
    )
    return _earlier_lines(by_user, valid, "movie_id", "movie", days=60).select(
        "src_file", "src_line", "user_id", "movie_id", "rating", "timestamp", "user_count", user_average, "movie_count", movie_average
    )


def pseudonyms(user_ids: DataFrame, secret: str) -> DataFrame:
    """``user_id, pseudonym``: numbers from 1, in an order that only the secret tells."""
    hidden = F.sha2(F.concat(F.lit(secret), F.col("user_id").cast("string")), 256)
    return dense_sequence(user_ids.select("user_id").distinct().withColumn("_hidden", hidden), [F.col("_hidden")], "pseudonym").drop("_hidden")
