"""Learned jobs on made-up data with a planted signal, and the prediction quality law."""

from __future__ import annotations

import os

import numpy as np

from reelyard.operators.learning import genre_classifier, genre_profiles, taste_clusters

RNG = np.random.default_rng(3)

# Made-up plot vocabulary: each genre has its own words, plus shared filler.
WORDS = {
    "scifi": ["laser", "orbit", "android", "warp", "galaxy"],
    "romance": ["kiss", "wedding", "longing", "heart", "letters"],
    "western": ["saloon", "sheriff", "cattle", "outlaw", "prairie"],
}
FILLER = ["the", "a", "town", "old", "young", "finds", "returns", "secret"]


def test_plot_words_predict_genres(spark):
    rows = []
    for film in range(600):
        genre = list(WORDS)[film % 3]
        words = list(RNG.choice(WORDS[genre], 6)) + list(RNG.choice(FILLER, 6))
        RNG.shuffle(words)
        rows.append((film, " ".join(words) + ".", [genre]))
    examples = spark.createDataFrame(rows, "movie_id long, plot string, genres array<string>")
    unlabelled = spark.createDataFrame(
        [(1000, "A sheriff and an outlaw at the saloon.", [])], "movie_id long, plot string, genres array<string>"
    )
    predicted = genre_classifier(examples.union(unlabelled), top=1).toPandas()
    assert sorted(predicted.movie_id) == [*range(600), 1000]
    held_out = predicted[predicted.held_out & (predicted.movie_id < 600)]
    assert len(held_out) > 60
    assert held_out.actual.astype(bool).mean() >= 0.9
    new = predicted[predicted.movie_id == 1000].iloc[0]
    assert new.genre == "western" and new.actual is None


def test_taste_profiles_separate_planted_groups(spark):
    rows = []
    for user in range(80):
        likes = "scifi" if user < 40 else "romance"
        for genre in WORDS:
            rating = 4.5 if genre == likes else 2.0
            rows.append((user, genre, 10, rating + float(RNG.normal(0, 0.1))))
    prefs = spark.createDataFrame(rows, "user_id long, genre string, rating_count long, average_rating double")
    index = spark.createDataFrame([(g, i) for i, g in enumerate(sorted(WORDS))], "genre string, dim int")
    profiles, size = genre_profiles(prefs, index)
    assert size == 3
    clusters = taste_clusters(profiles, k=2).toPandas()
    first = clusters[clusters.user_id < 40].cluster.unique()
    second = clusters[clusters.user_id >= 40].cluster.unique()
    assert len(first) == 1 and len(second) == 1 and first[0] != second[0]
