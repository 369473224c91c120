"""Jobs without reference SQL, checked by brute force over the sample tables."""

from __future__ import annotations

import re

import pytest

from reelyard.plans import catalog_jobs
from reelyard.plans.sql import reference_sql
from tests.compare import duckdb_rows

FOLDERS = ["sf0.001", "odd"]


def _catalog(root):
    _, rows = duckdb_rows(reference_sql("extract_title_year").replace(
        "SELECT line_no, title, release_year FROM titled", "SELECT line_no, movie_id, title, release_year FROM titled"
    ), root)
    return rows


def _normal(title):
    folded = re.sub(r"\s+", " ", title.lower())
    return folded.strip(" ")


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_clusters_match_union_find(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    lines = _catalog(root)
    parent = {line: line for line, *_ in lines}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for line, movie, title, year in lines:
        if movie is not None:
            groups.setdefault(("id", movie), []).append(line)
        if year is not None and title is not None:
            groups.setdefault(("t", _normal(title), year), []).append(line)
    for members in groups.values():
        for other in members[1:]:
            union(members[0], other)
    sizes = {}
    for line in parent:
        sizes[find(line)] = sizes.get(find(line), 0) + 1
    expected = sorted((line, find(line), sizes[find(line)]) for line in parent)
    got = sorted(tuple(r) for r in catalog_jobs.title_duplicate_clusters(spark, root).collect())
    assert got == expected
