"""The full load, the four reports and the integrity audit, as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.enrichment import DEFAULT_LOOKUP_CAP
from reelyard.operators.integrity import audit_tables
from reelyard.plans import etl, inputs, reports
from reelyard.session import work_dir
from reelyard.sources.sinks import read_current


def planned_tables(spark: SparkSession, root: str, cap: int | None = DEFAULT_LOOKUP_CAP) -> dict[str, DataFrame]:
    """The four tables of a load, declared but not written."""
    return etl.build_tables(inputs.catalog(spark, root), inputs.ratings(spark, root), inputs.replies(spark, root), cap)


def movie_etl_full_load(
    spark: SparkSession, root: str, out: str | None = None, cap: int | None = DEFAULT_LOOKUP_CAP
) -> DataFrame:
    """Load the four analytics tables under ``out`` as one unit; returns the written movies table."""
    target = out or work_dir(spark, "movie_etl_full_load")
    etl.full_load(spark, inputs.catalog(spark, root), inputs.ratings(spark, root), inputs.replies(spark, root), target, cap)
    return read_current(spark, target, "movies")


def reset_analytics_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Empty the four analytics tables under ``out``; without ``out``, those of a new load.

    Returns the declared columns of each table and its rows before and after.
    """
    if out is None:
        out = work_dir(spark, "reset_analytics_tables")
        etl.full_load(spark, inputs.catalog(spark, root), inputs.ratings(spark, root), inputs.replies(spark, root), out)
    return etl.reset_tables(spark, out)


def top_rated_movie(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned title with the highest mean rating."""
    tables = planned_tables(spark, root)
    return reports.top_rated_movie(tables["movies"], tables["ratings"])


def top_rated_genres(spark: SparkSession, root: str) -> DataFrame:
    """The five genres with the highest mean rating."""
    tables = planned_tables(spark, root)
    return reports.top_rated_genres(tables["genres"], tables["movie_genres"], tables["ratings"])


def most_prolific_director(spark: SparkSession, root: str) -> DataFrame:
    """The director text on the most rows of the loaded movies table."""
    return reports.most_prolific_director(planned_tables(spark, root)["movies"])


def avg_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per known release year, newest first."""
    tables = planned_tables(spark, root)
    return reports.avg_rating_by_year(tables["movies"], tables["ratings"])


def report_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the tables, then store the four reports over that load as tables."""
    target = out or work_dir(spark, "report_refresh")
    etl.full_load(spark, inputs.catalog(spark, root), inputs.ratings(spark, root), inputs.replies(spark, root), f"{target}/tables")
    loaded = etl.loaded_tables(spark, f"{target}/tables")
    return reports.refresh_reports(spark, loaded, f"{target}/reports")


def analytics_integrity_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Violation counts of the key, not-null and reference rules of a freshly loaded set."""
    target = out or work_dir(spark, "analytics_integrity_audit")
    etl.full_load(spark, inputs.catalog(spark, root), inputs.ratings(spark, root), inputs.replies(spark, root), target)
    return audit_tables(etl.loaded_tables(spark, target))


def top_rated_titles_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Ten titles with the best vote-weighted mean rating over the loaded tables."""
    tables = planned_tables(spark, root)
    return reports.top_rated_titles_weighted(tables["movies"], tables["ratings"])
