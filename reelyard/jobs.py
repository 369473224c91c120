"""Every job by name, for the command line and for callers that pick jobs at run time.

Each job takes ``(spark, root)`` where ``root`` holds the raw tables
``movie_rows.parquet``, ``rating_rows.parquet`` and ``lookup_replies.parquet``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans import (
    catalog_jobs,
    enrichment_jobs,
    genre_jobs,
    model_jobs,
    rating_jobs,
    report_jobs,
    sketch_jobs,
)

Job = Callable[[SparkSession, str], DataFrame]


def _public(module) -> dict[str, Job]:
    names = [n for n in dir(module) if not n.startswith("_")]
    return {
        n: getattr(module, n)
        for n in names
        if callable(getattr(module, n)) and getattr(getattr(module, n), "__module__", "") == module.__name__
    }


HIDDEN = {"planned_tables", "current_ratings", "enriched_catalog", "valid_ratings", "plot_genre_examples", "export_by_month"}

JOBS: dict[str, Job] = {
    name: job
    for module in (catalog_jobs, enrichment_jobs, genre_jobs, rating_jobs, report_jobs, sketch_jobs, model_jobs)
    for name, job in _public(module).items()
    if name not in HIDDEN
}
