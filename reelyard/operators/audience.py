"""Who is likely to watch a film that nobody has rated yet.

A film appeals to those who have watched most films of its rarest genre.  Users are ranked once for each
genre.  Taking a film's own ratings out lowers only the users who rated it, by one film each, so the first
``n + k`` places of a genre's ranking are enough for a film with ``n`` raters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.sequence import dense_sequence

#: Stands for all films together, for films without a genre.
_ANY = ""


def film_topics(films: DataFrame) -> DataFrame:
    """``movie_id, topic``: each film's rarest genre, by number of films."""
    genres = films.select("movie_id", F.explode(F.array_distinct("genres")).alias("topic"))
    rarity = genres.groupBy("topic").agg(F.count(F.lit(1)).alias("films"))
    rarest = genres.join(rarity, "topic").groupBy("movie_id").agg(F.min(F.struct("films", "topic")).alias("r"))
    return films.select("movie_id").join(rarest, "movie_id", "left").select("movie_id", F.coalesce("r.topic", F.lit(_ANY)).alias("topic"))


def topic_fans(choices: DataFrame, films: DataFrame) -> DataFrame:
    """``topic, place, user_id, seen, total``: users by films seen of each topic, then by all films seen."""
    topics = films.select("movie_id", F.explode(F.array_union(F.array(F.lit(_ANY)), F.coalesce("genres", F.array().cast("array<string>")))).alias("topic"))
    seen = choices.join(topics, "movie_id").groupBy("topic", "user_id").agg(F.count(F.lit(1)).alias("seen"))
    total = choices.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("topic"), F.desc("seen"), F.desc("total"), F.col("user_id")]
    listed = dense_sequence(seen.join(total, "user_id"), order, "number")
    first = listed.groupBy("topic").agg(F.min("number").alias("first"))
    return listed.join(first, "topic").select("topic", (F.col("number") - F.col("first") + 1).alias("place"), "user_id", "seen", "total")


def audience_of_new_films(films: DataFrame, choices: DataFrame, k: int = 20) -> DataFrame:
    """``movie_id, rank, user_id, hit``: for each film the ``k`` users likeliest to watch it.

    ``films`` has ``movie_id, genres`` (array or null), ``choices`` has ``user_id, movie_id`` of these films.  A film's own
    choices do not count for its list; ``hit`` says that the user made one.  Users who chose nothing else are
    not listed, so a film gets fewer than ``k`` only if there are fewer users.
    """
    choices = choices.select("user_id", "movie_id").distinct().checkpoint()
    fans = topic_fans(choices, films).checkpoint()
    raters = choices.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    sizes = fans.groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    wanted = film_topics(films).join(raters, "movie_id", "left").join(sizes, "topic", "left").select(
        "movie_id", "topic", (k + F.coalesce("raters", F.lit(0))).alias("places"), F.coalesce("size", F.lit(0)).alias("size")
    )
    # A topic with too few fans is filled up with the users who have seen most films of all.
    filled = wanted.where((F.col("size") < F.col("places")) & (F.col("topic") != _ANY))
    filled = filled.select("movie_id", F.lit(_ANY).alias("topic"), (F.col("places") + F.col("size")).alias("places"), F.lit(True).alias("filling"))
    asked = wanted.select("movie_id", "topic", "places", F.lit(False).alias("filling")).unionByName(filled)
    asked = asked.withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("places"))))
    offered = (
        asked.join(fans, ["topic", "place"])
        .groupBy("movie_id", "user_id")
        .agg(F.max(F.when(~F.col("filling"), F.col("seen"))).alias("seen"), F.max("total").alias("total"))
        .join(choices.withColumn("hit", F.lit(True)), ["movie_id", "user_id"], "left")
    )
    own = F.coalesce("hit", F.lit(False)).cast("int")
    left = offered.select("movie_id", "user_id", (F.coalesce("seen", own) - own).alias("seen"), (F.col("total") - own).alias("total"), (own == 1).alias("hit"))
    best = Window.partitionBy("movie_id").orderBy(F.desc("seen"), F.desc("total"), "user_id")
    ranked = left.where("total > 0").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("movie_id", "rank", "user_id", "hit")
