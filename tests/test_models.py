"""Models and sketches checked against brute force on made-up rows."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelyard.operators import sketches

RNG = np.random.default_rng(5)


def made_up_ratings(users=40, films=25, density=0.35, hot_film=0):
    rows = []
    for u in range(1, users + 1):
        for f in range(1, films + 1):
            if f == hot_film or RNG.random() < density:
                rows.append((u, f, float(RNG.integers(1, 11)) / 2))
    rows.append((users + 1, films + 1, 4.0))  # a user and a film with one rating each
    return rows


def exact_biases(rows, reg):
    users = sorted({r[0] for r in rows})
    films = sorted({r[1] for r in rows})
    mu = float(np.mean([r[2] for r in rows]))
    ui = {u: i for i, u in enumerate(users)}
    fi = {f: len(users) + i for i, f in enumerate(films)}
    a = np.zeros((len(rows), len(users) + len(films)))
    for k, (u, f, _) in enumerate(rows):
        a[k, ui[u]] = 1
        a[k, fi[f]] = 1
    b = np.array([r[2] - mu for r in rows])
    x = np.linalg.solve(a.T @ a + reg * np.eye(a.shape[1]), a.T @ b)
    return mu, {u: x[ui[u]] for u in users}, {f: x[fi[f]] for f in films}


def check_neighbours(rows, got, min_common=5):
    pdf = pd.DataFrame(rows, columns=["u", "f", "r"])
    norms = pdf.groupby("f").r.apply(lambda s: math.sqrt((s * s).sum()))
    expected = []
    for a in norms.index:
        scores = []
        ra = pdf[pdf.f == a].set_index("u").r
        for b in norms.index:
            if a == b:
                continue
            rb = pdf[pdf.f == b].set_index("u").r
            common = ra.index.intersection(rb.index)
            if len(common) >= min_common:
                scores.append((-(ra[common] * rb[common]).sum() / (norms[a] * norms[b]), b, len(common)))
        for rank, (neg, b, n) in enumerate(sorted(scores)[:3], start=1):
            expected.append((a, rank, b, -neg, n))
    got_rows = sorted(zip(got.movie_id, got["rank"], got.neighbor_id, got.similarity, got.common_raters))
    assert [(a, r, b, n) for a, r, b, _, n in got_rows] == [(a, r, b, n) for a, r, b, _, n in sorted(expected)]
    assert np.allclose([s for *_, s, _ in got_rows], [s for *_, s, _ in sorted(expected)])


def test_heavy_hitters_find_the_hot_key(spark):
    keys = [1] * 3000 + [2] * 150 + list(range(10, 7000))
    df = spark.createDataFrame([(k,) for k in keys], "movie_id long").repartition(7)
    got = {r.key: r.approx_count for r in sketches.heavy_hitters(df, "movie_id", 0.01, 0.001).collect()}
    n = len(keys)
    assert 1 in got and 2 in got
    assert abs(got[1] - 3000) <= 0.001 * n and abs(got[2] - 150) <= 0.001 * n
    assert all(keys.count(k) >= 0.009 * n for k in got)


def test_quantiles_are_ranks_within_tolerance(spark):
    counts = list(RNG.integers(1, 500, size=3000))
    df = spark.createDataFrame([(int(c),) for c in counts], "c long")
    got = sketches.approx_quantiles(df, "c").collect()
    ordered = sorted(counts)
    for row in got:
        ranks = [i + 1 for i, c in enumerate(ordered) if c == row.value]
        assert ranks and min(abs(r - row.p * len(ordered)) for r in ranks) <= 0.01 * len(ordered)
        assert row.user_count == len(counts)


def brute_sessions(events, gap):
    out = []
    for user, group in itertools.groupby(sorted(events), key=lambda e: e[0]):
        group = list(group)
        start = prev = None
        films = set()
        count = 0
        for _, ts, film in group:
            if prev is not None and ts - prev >= gap:
                out.append((user, start, prev + gap, count, len(films)))
                start, films, count = None, set(), 0
            if start is None:
                start = ts
            prev = ts
            films.add(film)
            count += 1
        out.append((user, start, prev + gap, count, len(films)))
    return sorted(out)
