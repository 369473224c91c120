"""Catalogue lines: scanning, title parsing, line checks, upserts, history and duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.text import (
    clean_title,
    has_title_year,
    null_words_to_null,
    release_year,
    split_genres,
)


def scan_movie_catalog(raw: DataFrame) -> DataFrame:
    """Catalogue lines with snake-case names and null words turned into nulls.

    ``raw`` holds ``line_no, movieId, title, genres`` bound by name (see ``sources``).
    """
    return raw.select(
        F.col("line_no"),
        F.col("movieId").alias("movie_id"),
        null_words_to_null(F.col("title")).alias("title"),
        null_words_to_null(F.col("genres")).alias("genres"),
    )


def with_title_year(catalog: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``clean_title`` and ``release_year`` parsed from ``title_col``."""
    title = F.col(title_col)
    return catalog.withColumn("clean_title", clean_title(title)).withColumn("release_year", release_year(title))


def extract_title_year(catalog: DataFrame) -> DataFrame:
    """One row per line: the cleaned title and the trailing release year."""
    return with_title_year(catalog).select("line_no", F.col("clean_title").alias("title"), "release_year")


def title_parse_failures(catalog: DataFrame) -> DataFrame:
    """Lines with a title that carries no usable trailing ``(YYYY)``."""
    return catalog.where(F.col("title").isNotNull() & ~has_title_year(F.col("title"))).select(
        "line_no", "movie_id", "title"
    )


def catalog_line_validation(catalog: DataFrame) -> DataFrame:
    """Lines that break a load rule, with the first rule broken (the load keeps them)."""
    reason = (
        F.when(F.col("movie_id").isNull(), "missing_id")
        .when(F.col("title").isNull(), "missing_title")
        .when(~has_title_year(F.col("title")), "no_year")
        .when(F.col("genres").isNull(), "missing_genres")
    )
    return (
        catalog.select("line_no", "movie_id", "title", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def catalog_duplicate_ids(catalog: DataFrame) -> DataFrame:
    """Film ids listed on more than one catalogue line."""
    return (
        catalog.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .where(F.col("line_count") > 1)
    )


def latest_catalog_versions(catalog: DataFrame) -> DataFrame:
    """Per non-null film id, its line with the greatest ``line_no`` (partial aggregation,
    so a film listed many times never concentrates rows in one task)."""
    latest = F.max(F.struct("line_no", "title", "genres")).alias("latest")
    return (
        catalog.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(latest)
        .select("movie_id", "latest.line_no", "latest.title", "latest.genres")
    )


def upsert_rows(lines: DataFrame) -> DataFrame:
    """Shape latest catalogue lines as rows of the film table."""
    return with_title_year(lines).select(
        "movie_id",
        "line_no",
        F.col("clean_title").alias("title"),
        "release_year",
        split_genres(F.col("genres")).alias("genres"),
    )


def movie_catalog_upsert(batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge a batch of catalogue lines into the film table keyed by ``movie_id``.

    New ids are inserted, ids with a later line are replaced and the rest are kept.
    The greatest ``line_no`` wins, so re-merging a batch changes nothing and the
    result does not depend on how the lines were split into batches.
    """
    incoming = upsert_rows(latest_catalog_versions(batch))
    if existing is None:
        return incoming
    merged = existing.select(*incoming.columns).unionByName(incoming)
    winner = F.max(F.struct("line_no", "title", "release_year", "genres")).alias("w")
    return merged.groupBy("movie_id").agg(winner).select(
        "movie_id", "w.line_no", "w.title", "w.release_year", "w.genres"
    )


_HISTORY_COLUMNS = ["movie_id", "version", "title", "genres", "valid_from_line", "valid_to_line", "is_current"]


HISTORY_BUCKET_LINES = 1_000_000


def _versions(lines: DataFrame, bucket_lines: int = HISTORY_BUCKET_LINES) -> DataFrame:
    """Collapse ordered lines of each film into versions.

    ``lines`` has ``movie_id, line_no, title, genres, base_version`` where
    ``base_version`` is set only on a seed row carrying an existing current version.

    Lines are windowed per (film, range of ``bucket_lines`` line numbers), never per
    film alone, so a film listed on a huge share of the lines does not land in one
    task.  The previous line of a bucket's first line comes from the last line of the
    film's previous non-empty bucket, and version numbers and end lines carry across
    buckets through windows over per-bucket summaries (one row per film and bucket).
    """
    key = ["movie_id", "_bucket"]
    rows = lines.withColumn("_bucket", F.floor(F.col("line_no") / F.lit(bucket_lines)))
    in_bucket = Window.partitionBy(*key).orderBy("line_no")
    by_bucket = Window.partitionBy("movie_id").orderBy("_bucket")

    last = rows.groupBy(*key).agg(F.max(F.struct("line_no", "title", "genres")).alias("_last"))
    last = last.withColumn("_before", F.lag("_last").over(by_bucket)).select(*key, "_before")
    rows = rows.join(last, key)
    inside = F.lag("line_no").over(in_bucket).isNotNull()
    prev_title = F.when(inside, F.lag("title").over(in_bucket)).otherwise(F.col("_before.title"))
    prev_genres = F.when(inside, F.lag("genres").over(in_bucket)).otherwise(F.col("_before.genres"))
    has_prev = inside | F.col("_before").isNotNull()
    same = F.col("title").eqNullSafe(prev_title) & F.col("genres").eqNullSafe(prev_genres)
    starts = rows.withColumn("_start", ~has_prev | ~same).where("_start")

    summary = starts.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"))
    summary = summary.select(
        *key,
        F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.min("_first").over(by_bucket.rowsBetween(1, Window.unboundedFollowing)).alias("_next_first"),
    )
    base = lines.groupBy("movie_id").agg(F.max("base_version").alias("_base"))
    numbered = starts.join(summary, key).join(base, "movie_id")
    version = F.coalesce(F.col("_base"), F.lit(1)) + F.col("_earlier") + F.row_number().over(in_bucket) - 1
    ends = F.coalesce(F.lead("line_no").over(in_bucket), F.col("_next_first"))
    return numbered.select(
        "movie_id",
        version.cast("int").alias("version"),
        "title",
        "genres",
        F.col("line_no").alias("valid_from_line"),
        ends.alias("valid_to_line"),
        ends.isNull().alias("is_current"),
    )


def movie_catalog_history(
    lines: DataFrame, existing: DataFrame | None = None, bucket_lines: int = HISTORY_BUCKET_LINES
) -> DataFrame:
    """Slowly-changing history of each film: one row per change of title or genres.

    With ``existing`` history, new lines (later ``line_no``) close the current version
    of their film where they differ and open the next one.
    """
    fresh = lines.where(F.col("movie_id").isNotNull()).select(
        "movie_id", "line_no", "title", "genres", F.lit(None).cast("int").alias("base_version")
    )
    if existing is None:
        return _versions(fresh, bucket_lines)
    # Lines up to the current version are in the history already; a repeated batch adds nothing.
    known = existing.where("is_current").select("movie_id", F.col("valid_from_line").alias("_known"))
    fresh = fresh.join(known, "movie_id", "left").where("_known is null or line_no > _known").drop("_known")
    touched = fresh.select("movie_id").distinct()
    seeds = existing.where("is_current").join(touched, "movie_id", "left_semi").select(
        "movie_id",
        F.col("valid_from_line").alias("line_no"),
        "title",
        "genres",
        F.col("version").alias("base_version"),
    )
    rebuilt = _versions(seeds.unionByName(fresh), bucket_lines)
    untouched = existing.join(touched, "movie_id", "left_anti")
    closed = existing.where(~F.col("is_current")).join(touched, "movie_id", "left_semi")
    return untouched.select(*_HISTORY_COLUMNS).unionByName(closed.select(*_HISTORY_COLUMNS)).unionByName(rebuilt)


def remake_title_groups(catalog: DataFrame) -> DataFrame:
    """Cleaned titles used with two or more different release years."""
    parsed = with_title_year(catalog).where(F.col("clean_title").isNotNull())
    return (
        parsed.groupBy(F.col("clean_title").alias("title"))
        .agg(
            F.count_distinct("release_year").alias("year_count"),
            F.sort_array(F.collect_set("release_year")).alias("years"),
            F.count_distinct("movie_id").alias("movie_count"),
        )
        .where(F.col("year_count") >= 2)
    )
