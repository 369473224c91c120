"""A registered load answers SQL with its own rows (made-up rows)."""

from __future__ import annotations

import pytest

from reelyard.plans import etl, report_jobs
from reelyard.sources.catalog_tables import LOAD_TABLES, drop_tables, register_load
from tests.test_load_fixture import CAP, CATALOG, RATINGS, REPLIES
from tests.tables import write_raw


@pytest.mark.parametrize("as_views", [True, False])
def test_sql_over_registered_tables(spark, raw_dir, tmp_path, as_views):
    root = write_raw(spark, raw_dir, CATALOG, RATINGS, REPLIES)
    out = str(tmp_path / "load")
    report_jobs.movie_etl_full_load(spark, root, out, cap=CAP)
    register_load(spark, out, as_views=as_views)
    try:
        loaded = etl.loaded_tables(spark, out)
        for name in LOAD_TABLES:
            registered = spark.sql(f"SELECT * FROM {name}")
            assert registered.columns == loaded[name].columns
            assert registered.exceptAll(loaded[name]).count() == loaded[name].exceptAll(registered).count() == 0, name
    finally:
        drop_tables(spark)
    names = {t.name for t in spark.catalog.listTables()}
    assert not names & set(LOAD_TABLES)


def test_a_reset_leaves_empty_typed_tables(spark, raw_dir, tmp_path):
    out = str(tmp_path / "load")
    first = etl.reset_tables(spark, out).collect()
    assert len(first) == 17 and {(r.rows_before, r.rows_after) for r in first} == {(0, 0)}
    report_jobs.movie_etl_full_load(spark, write_raw(spark, raw_dir, CATALOG, RATINGS, REPLIES), out, cap=CAP)
    report = report_jobs.reset_analytics_tables(spark, str(raw_dir), out).collect()
    before = {r.table_name: r.rows_before for r in report}
    assert before["movies"] == len(CATALOG) and before["ratings"] == len(RATINGS) and before["movie_genres"] > before["genres"] > 0
    for name, table in etl.loaded_tables(spark, out).items():
        assert table.count() == 0
        assert table.dtypes == [(r.column_name, r.column_type) for r in report if r.table_name == name]
    assert {r.rows_before for r in etl.reset_tables(spark, out).collect()} == {0}
