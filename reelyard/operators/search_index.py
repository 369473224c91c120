"""The word index of a film search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.text import null_words_to_null

# Runs of letters, combining marks and decimal digits are words.
_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{Nd}]+"


def film_words(movies: DataFrame) -> DataFrame:
    """``word, movie_id, in_title, in_plot, film_count`` for every word in a film's titles and plots.

    ``movies`` has ``movie_id, title, plot``, with any number of rows for a film.  Words are in lower case.
    ``film_count`` is the number of films that have the word.
    """
    texts = movies.where("movie_id is not null").select("movie_id", "title", null_words_to_null(F.col("plot")).alias("plot"))
    each = [
        texts.select("movie_id", F.col(name).alias("text"), F.lit(name == "title").alias("in_title"), F.lit(name == "plot").alias("in_plot"))
        .where("text is not null")
        .distinct()
        for name in ("title", "plot")
    ]
    words = each[0].unionByName(each[1]).withColumn("word", F.explode(F.array_distinct(F.split(F.lower("text"), _BETWEEN_WORDS))))
    index = words.where("word <> ''").groupBy("word", "movie_id").agg(F.max("in_title").alias("in_title"), F.max("in_plot").alias("in_plot"))
    return index.join(index.groupBy("word").agg(F.count(F.lit(1)).alias("film_count")), "word")
