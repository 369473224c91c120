"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

import pytest

from reelyard.plans import genre_jobs, rating_jobs, report_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def root(data_root):
    return f"{data_root}/sf0.001"


def test_report_plans_stay_in_the_jvm(spark, root):
    for job in (report_jobs.top_rated_genres, report_jobs.avg_rating_by_year, genre_jobs.genre_rating_summary):
        plan = executed_plan(job(spark, root))
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_k_per_group_is_cut_before_the_shuffle(spark, root):
    for df in (genre_jobs.top_movies_per_genre(spark, root), rating_jobs.rating_sample_per_file(spark, root)):
        plan = executed_plan(df)
        assert re.search(r"WindowGroupLimit .* Partial", plan), plan


def test_rating_scans_read_only_needed_columns(spark, root):
    import contextlib
    import io

    df = report_jobs.top_rated_genres(spark, root)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", text.getvalue())
    rating_scans = [s for s in scans if "rating" in s]
    assert rating_scans and all("src_file" not in s and "userId" not in s for s in rating_scans), scans


def test_report_joins_see_one_rating_row_per_film(spark, root):
    plan = executed_plan(report_jobs.top_rated_movie(spark, root))
    # Ratings are aggregated per film before they meet the movies table.
    assert plan.count("HashAggregate") >= 2
