"""Learning on catalogue features with Spark ML: taste clusters and genres from plot text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.sequence import dense_sequence


def genre_profiles(preferences: DataFrame, genre_index: DataFrame) -> tuple[DataFrame, int]:
    """Dense per-user vectors: mean rating per genre minus the user's overall mean (0 where unrated).

    ``preferences`` has ``user_id, genre, rating_count, average_rating``;
    ``genre_index`` maps ``genre`` to ``dim`` = 0..G-1.
    """
    dims = genre_index.agg(F.max("dim")).first()[0]
    size = 0 if dims is None else dims + 1
    overall = preferences.groupBy("user_id").agg(
        (F.sum(F.col("average_rating") * F.col("rating_count")) / F.sum("rating_count")).alias("user_mean")
    )
    entries = (
        preferences.join(genre_index, "genre")
        .join(overall, "user_id")
        .groupBy("user_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("dim", F.col("average_rating") - F.col("user_mean")))).alias("m"))
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    return entries.select("user_id", array_to_vector(dense).alias("features")), size


def taste_clusters(profiles: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means clusters of user profiles: ``user_id, cluster, distance``."""
    model = KMeans(k=k, seed=seed, maxIter=40, featuresCol="features", predictionCol="cluster").fit(profiles)
    centres = model.clusterCenters()
    spark = profiles.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    assigned = model.transform(profiles).withColumn("cluster", F.col("cluster").cast("int"))
    with_centre = assigned.join(F.broadcast(centre_rows), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return with_centre.select("user_id", "cluster", distance.alias("distance"))


def text_features() -> list:
    return [
        RegexTokenizer(inputCol="plot", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]


def genre_classifier(examples: DataFrame, top: int = 3, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """Learn P(genre | plot) and predict the ``top`` genres of every film.

    ``examples`` has ``movie_id, plot, genres`` (array of genre labels, empty if unknown).
    A share of the films, by a hash of their id, is held out from training, so that accuracy
    can be measured on them.  Training rows are one per (film, genre), so a multinomial
    logistic regression learns the share of each genre among films with similar plots.
    Returns, per film and predicted genre: ``movie_id, rank, genre, probability, actual,
    held_out``, where ``actual`` says whether the film has that genre (null if it has none).
    """
    labels = dense_sequence(
        examples.select(F.explode("genres").alias("genre")).distinct(), [F.col("genre")], "label", start=0
    ).withColumn("label", F.col("label").cast("double"))
    held_out = (F.abs(F.xxhash64(F.lit(seed), "movie_id")) % 1000) < int(test_share * 1000)
    train = examples.where(~held_out).select("movie_id", "plot", F.explode("genres").alias("genre")).join(labels, "genre")
    model = Pipeline(stages=text_features() + [LogisticRegression(maxIter=30, regParam=0.01, family="multinomial")]).fit(
        train
    )
    scored = model.transform(examples.withColumn("held_out", held_out)).select(
        "movie_id", "genres", "held_out", vector_to_array("probability").alias("p")
    )
    ranked = scored.select(
        "movie_id", "genres", "held_out", F.posexplode("p").alias("label", "probability")
    ).withColumn("label", F.col("label").cast("double"))
    order = Window.partitionBy("movie_id").orderBy(F.desc("probability"), F.asc("label"))
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .join(labels, "label")
        .select(
            "movie_id",
            F.col("rank").cast("int"),
            "genre",
            "probability",
            F.when(F.size("genres") > 0, F.array_contains("genres", F.col("genre"))).alias("actual"),
            "held_out",
        )
    )
