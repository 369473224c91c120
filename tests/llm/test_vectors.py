"""Vector operators on small made-up vectors, against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm.near_vectors import near_duplicate_vectors
from reelyard.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def made_up() -> list[tuple]:
    """Groups of close vectors, equal ones, and rows that cannot be compared."""
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + draw.normal(scale=0.12, size=16)).tolist(), i % 3, 0.0) for i in range(700)]
    rows += [(700 + i, centres[0].tolist(), 1, 0.0) for i in range(50)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0]]
    return rows + [(800 + i, v, 1, 0.0) for i, v in enumerate(odd)] + [(900, centres[0].tolist(), None, 0.0)]


ROWS = made_up()


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3, "vec_id").cache()


@pytest.mark.parametrize("shard", [8192, 100])
def test_links_match_all_pairs(spark, vectors, monkeypatch, shard):
    monkeypatch.setattr("reelyard.llm.near_vectors.SHARD", shard)
    ids = np.array([r[0] for r in ROWS[:750]])
    x = np.array([r[1] for r in ROWS[:750]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in ROWS[:750]])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while (new := np.minimum(component, np.where(linked, component, 10**6).min(1))).tolist() != component.tolist():
        component = new
    got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(ROWS)
    for i, vec_id in enumerate(ids.tolist()):
        assert got[vec_id] == (linked[i].sum(), component[i], component[i] == vec_id)
    assert all(got[r[0]] == (0, r[0], True) for r in ROWS[750:])
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_links_between_large_shards_are_all_found(spark):
    # Made up: one label of 20,000 vectors without close neighbours, except for 600 pairs just above the threshold.
    draw = np.random.default_rng(7)
    x = draw.normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = x[600:1200] - (x[600:1200] * x[:600]).sum(1, keepdims=True) * x[:600]
    x[600:1200] = 0.935 * x[:600] + (1 - 0.935**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.array(list(x)), "label": np.zeros(len(x), np.int32)})
    found = near_duplicate_vectors(spark.createDataFrame(table)).where("n_links > 0").collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (1, i % 600) for i in range(1200)}


def test_neighbours_are_found_and_ordered(spark, vectors):
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    rows = [r for r in ROWS if r[0] < 800 or r[0] == 900]
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    hits = 0
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    for query, near in found.items():
        scores = (x * x[ids == query]).sum(1)
        scores[ids == query] = -np.inf
        best = np.lexsort((ids, -scores))[:10]
        hits += len({v for v, _ in near} & set(ids[best].tolist()))
        assert near == sorted(near, key=lambda v: (-v[1], v[0])) and len(near) == 10
        assert all(score == pytest.approx(scores[ids == v][0]) for v, score in near)
    assert hits >= 0.9 * 10 * len(found)
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(none, none).count() == 0


def test_queries_in_a_small_distant_group_get_full_lists(spark):
    # Made up: fifteen large groups and a small one far from all others.
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(16, 32)) * 10
    group = np.concatenate([np.repeat(np.arange(15), 66), np.full(7, 15)])
    x = centres[group] + draw.normal(size=(len(group), 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id >= 980 or vec_id % 50 = 0"), k=20).groupBy("query_id").count().collect()
    assert len(found) == 17 + 20 and {r["count"] for r in found} == {20}


def test_vectors_of_rarer_lengths_are_compared_too(spark):
    rows = [(i, [1.0, float(i), 0.0], 1) for i in range(5)] + [(10, [1.0, 2.0], 1), (11, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table).collect()}
    assert links[10] == links[11] == (1, 10)
    near = nearest_neighbours(table, table.where("vec_id in (2, 10)"), k=2).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in near] == [(2, 4), (2, 3), (10, 11)]
