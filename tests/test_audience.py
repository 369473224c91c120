"""Audiences of new films: against a plain version, and against the most active users."""

from __future__ import annotations

import collections

import pytest

from reelyard.operators.audience import audience_of_new_films


def plain_lists(films, choices, k):
    """Every film's list from the choices of all other films."""
    frequency = collections.Counter(g for genres in films.values() for g in set(genres or []))
    seen = collections.defaultdict(set)
    for user, film in choices:
        seen[user].add(film)
    lists = {}
    for film, genres in films.items():
        topic = min(genres, key=lambda g: (frequency[g], g)) if genres else None
        scores = []
        for user, chosen in seen.items():
            others = chosen - {film}
            if others:
                liked = sum(topic is None or topic in (films[f] or []) for f in others)
                scores.append((-liked, -len(others), user))
        lists[film] = [user for _, _, user in sorted(scores)[:k]]
    return lists


def check(spark, films, choices, k):
    frames = spark.createDataFrame(list(films.items()), "movie_id long, genres array<string>"), spark.createDataFrame(choices, "user_id long, movie_id long")
    got = collections.defaultdict(dict)
    for r in audience_of_new_films(*frames, k).collect():
        got[r.movie_id][r.rank] = r.user_id
        assert r.hit == ((r.user_id, r.movie_id) in set(choices))
    assert {f: [ranks[i + 1] for i in range(len(ranks))] for f, ranks in got.items()} == {f: u for f, u in plain_lists(films, choices, k).items() if u}


@pytest.mark.parametrize("k", [1, 5, 40])
def test_lists_leave_out_the_films_own_choices(spark, k):
    """Made up for the test: one film nearly all have seen, one genre with two fans, a user with one film only."""
    films = {f: [["Drama"], ["Drama", "Noir"], ["Comedy"], None, []][f % 5] for f in range(20)} | {20: ["Opera"], 21: ["Opera", "Drama"], 22: ["Silent"]}
    choices = [(u, f) for u in range(30) for f in range(20) if f == 1 or (u * u + 3 * f) % 7 == 0]
    check(spark, films, choices + [(3, 20), (4, 21), (4, 20), (99, 20), (99, 20)], k)


def test_nobody_to_ask(spark):
    check(spark, {1: ["Drama"]}, [], 5)
    check(spark, {1: ["Drama"], 2: None}, [(7, 1)], 5)
