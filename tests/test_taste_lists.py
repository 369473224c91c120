"""Recommendations from what users of similar taste choose."""

from __future__ import annotations

import collections

from reelyard.operators.taste_lists import recommend_by_taste

CHOICES, GENRES = "user_id long, movie_id long", "movie_id long, genres array<string>"


def by_user(df):
    found = collections.defaultdict(dict)
    for r in df.collect():
        found[r.user_id][r.rank] = r.movie_id
    return {user: [ranks[i + 1] for i in range(len(ranks))] for user, ranks in found.items()}


def test_users_get_what_their_like_choose(spark):
    """Made up for the test: even users choose even films, odd ones odd films, and user 100 has nearly all."""
    choices = [(u, f) for u in range(40) for f in range(u % 2, 30, 2) if (u * 7 + f * 3) % 5]
    choices += [(100, f) for f in range(27)] + choices[:9]
    films = [(f, [["Drama"], ["Comedy", "Drama"]][f % 2]) for f in range(29)] + [(29, None)]
    got = by_user(recommend_by_taste(spark.createDataFrame(choices, CHOICES), spark.createDataFrame(films, GENRES), k=3, groups=3))
    assert sorted(got[100]) == [27, 28, 29]
    assert set(got) == {u for u, _ in choices}
    for user, offered in got.items():
        assert len(set(offered)) == 3 and not {(user, f) for f in offered} & set(choices)
        assert user == 100 or all(f % 2 == user % 2 for f in offered)


def test_no_choices_give_no_recommendations(spark):
    assert recommend_by_taste(spark.createDataFrame([], CHOICES), spark.createDataFrame([], GENRES)).count() == 0
