"""Director tables and user cohorts on hand-worked rows (all made up)."""

from __future__ import annotations

import datetime as dt

from reelyard.operators.directors import film_directors
from reelyard.operators.retention import active_months, retention_cohorts
from reelyard.plans import merges
from reelyard.sources.sinks import read_current

CREDITS = [
    (1, "A. Vale, B. Roe"),
    (1, "B. Roe,A. Vale ,, a. vale"),
    (2, " B. Roe\t"),
    (3, "N/A"),
    (4, None),
    (5, "Éva  Orr,N/A,"),
    (None, "C. Lost"),
]


def test_names_become_keys_that_stay(spark, tmp_path):
    store = str(tmp_path / "directors")
    movies = spark.createDataFrame(CREDITS, "movie_id long, director string")
    links = merges.replace_directors(spark, store, film_directors(movies)).collect()
    assert sorted((r.movie_id, r.director_name) for r in links) == [
        (1, "A. Vale"), (1, "B. Roe"), (1, "a. vale"), (2, "B. Roe"), (5, "Éva  Orr")
    ]
    ids = {r.director_name: r.director_id for r in links}
    assert len(set(ids.values())) == 4 and all((ids[r.director_name] == r.director_id) for r in links)

    later = spark.createDataFrame([(1, "B. Roe, A. New"), (2, "Éva  Orr")], "movie_id long, director string")
    links = merges.replace_directors(spark, store, film_directors(later)).collect()
    assert {r.director_name: r.director_id for r in links if r.director_name != "A. New"} == {n: ids[n] for n in ("B. Roe", "Éva  Orr")}
    assert {r.director_id for r in links if r.director_name == "A. New"}.isdisjoint(ids.values())
    assert read_current(spark, store, "directors").count() == 3
    assert read_current(spark, store, "movie_directors").columns == ["movie_id", "director_id"]


def seconds(year, month, day=1, hour=0):
    return int(dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc).timestamp())


def test_cohorts_by_month(spark):
    lines = [
        (1, seconds(2020, 1, 31, 23)), (1, seconds(2020, 2)), (1, seconds(2020, 2, 20)), (1, seconds(2021, 1)),
        (2, seconds(2020, 1)), (2, seconds(2020, 1)),
        (3, seconds(2020, 2)), (3, seconds(1969, 12, 31)),
        (4, seconds(2020, 1)), (4, seconds(2020, 2, 29)),
    ]
    expected = [
        (dt.date(1969, 12, 1), 0, 1, 1), (dt.date(1969, 12, 1), 602, 1, 1),
        (dt.date(2020, 1, 1), 0, 3, 3), (dt.date(2020, 1, 1), 1, 2, 3), (dt.date(2020, 1, 1), 12, 1, 3),
    ]
    frame = lambda rows: spark.createDataFrame(rows, "user_id long, timestamp long")
    whole = active_months(frame(lines))
    assert sorted(tuple(r) for r in retention_cohorts(whole).collect()) == expected
    for cut in (1, 4, 7):
        merged = active_months(frame(lines[cut:]), active_months(frame(lines[: cut + 1])))
        assert sorted(tuple(r) for r in retention_cohorts(merged).collect()) == expected
