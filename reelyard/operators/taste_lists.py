"""Films that users are likely to choose next, from what users of similar taste have chosen.

Users are grouped by the genres of the films they chose.  Each group has one list of all films,
those that its users chose most first, and a user gets the first films of their group's list that
they have not chosen yet.  A user who has chosen ``n`` films needs the first ``n + k`` places of the
list at most, so the work grows with users and choices, not with users times films.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.sequence import dense_sequence

GROUPS = 16
#: How many choices of average taste are added to a user's own.
_AVERAGE_CHOICES = 2.0
#: Share of what all users would choose that is added to a group's own choices.
_AVERAGE_SHARE = 0.1


def taste_profiles(choices: DataFrame, film_genres: DataFrame) -> DataFrame:
    """``user_id, features``: for each genre the root of its share in the user's choices.

    ``choices`` has distinct ``user_id, movie_id``; ``film_genres`` has ``movie_id, genres`` (array or null).
    A film of several genres counts for each in part.
    """
    parts = film_genres.where(F.size("genres") > 0).select(
        "movie_id", F.explode("genres").alias("genre"), (1 / F.size("genres")).alias("part")
    )
    chosen = choices.join(parts, "movie_id").groupBy("user_id", "genre").agg(F.sum("part").alias("part")).checkpoint()
    overall = chosen.groupBy("genre").agg(F.sum("part").alias("total")).orderBy("genre").collect()
    every = sum(r["total"] for r in overall) or 1.0
    usual = {r["genre"]: r["total"] / every for r in overall}
    per_user = chosen.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "part"))).alias("parts"), F.sum("part").alias("n")
    )
    users = choices.select("user_id").distinct().join(per_user, "user_id", "left")
    shares = [
        F.sqrt((F.coalesce(F.col("parts")[F.lit(genre)], F.lit(0.0)) + _AVERAGE_CHOICES * share) / (F.coalesce("n", F.lit(0.0)) + _AVERAGE_CHOICES))
        for genre, share in usual.items()
    ]
    return users.select("user_id", array_to_vector(F.array(*shares or [F.lit(0.0)])).alias("features"))


def taste_groups(profiles: DataFrame, groups: int = GROUPS, seed: int = 7) -> DataFrame:
    """``user_id, grp``: users with similar profiles share a group."""
    model = KMeans(k=groups, seed=seed, maxIter=30, featuresCol="features", predictionCol="grp").fit(profiles)
    return model.transform(profiles).select("user_id", "grp")


def group_lists(choices: DataFrame, members: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``grp, place, movie_id``: every chosen film in every group's order, places from 1."""
    grouped = choices.join(members, "user_id").groupBy("grp", "movie_id").agg(F.count(F.lit(1)).alias("chosen")).checkpoint()
    sizes = {r["grp"]: r["n"] for r in grouped.groupBy("grp").agg(F.sum("chosen").alias("n")).collect()}
    total = sum(sizes.values()) or 1
    share = F.element_at(F.array(*[F.lit(sizes.get(g, 0) / total) for g in range(groups)]), F.col("grp") + 1)
    films = grouped.groupBy("movie_id").agg(F.sum("chosen").alias("everywhere"))
    listed = films.withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(grouped, ["grp", "movie_id"], "left")
    liked = F.coalesce("chosen", F.lit(0)) + F.col("everywhere") * (_AVERAGE_SHARE * share + 1e-9)
    ordered = dense_sequence(listed.select("grp", "movie_id", (-liked).alias("_liked")), [F.col(c) for c in ("grp", "_liked", "movie_id")], "place")
    # All lists have the same length: every film is on each.
    return ordered.select("grp", ((F.col("place") - 1) % F.lit(films.count() or 1) + 1).alias("place"), "movie_id")


def recommend_by_taste(choices: DataFrame, film_genres: DataFrame, k: int = 10, groups: int = GROUPS) -> DataFrame:
    """``user_id, rank, movie_id``: the ``k`` films each user is likeliest to choose next.

    Users get fewer only if there are fewer films that they have not chosen.  Repeated choices count once.
    """
    choices = choices.select("user_id", "movie_id").distinct().checkpoint()
    if choices.isEmpty():
        return choices.select("user_id", F.lit(1).alias("rank"), "movie_id")
    members = taste_groups(taste_profiles(choices, film_genres).checkpoint(), groups).checkpoint()
    places = choices.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(members, "user_id")
    places = places.select("user_id", "grp", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + k)).alias("place"))
    offered = places.join(group_lists(choices, members, groups), ["grp", "place"]).join(choices, ["user_id", "movie_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "movie_id")
