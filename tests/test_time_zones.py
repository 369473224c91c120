"""Time buckets are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from reelyard.plans import rating_jobs
from reelyard.plans.sql import reference_sql
from tests.compare import diff, duckdb_rows, spark_rows

JOBS = {
    "rating_file_audit": rating_jobs.rating_file_audit,
    "weekly_rating_trends": rating_jobs.weekly_rating_trends,
    "user_activity_summary": rating_jobs.user_activity_summary,
    "ratings_export_by_month": rating_jobs.ratings_export_by_month,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_results_do_not_depend_on_the_session_zone(spark, data_root, name):
    root = f"{data_root}/sf0.001"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        ours = spark_rows(JOBS[name](spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    theirs = duckdb_rows(reference_sql(name), root)
    assert diff(ours, theirs) is None, diff(ours, theirs)
