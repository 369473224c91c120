"""Genres of films from the words of their plots.

A film is judged only by other films: its own genres are taken out of every count before they
are used, so its prediction is the same whether or not its genres are known.  That makes the
predictions a fair test of the model on the very films it learned from.

For each genre, every word of a plot adds the logarithm of how much more often films of the genre
have it than other films do; rare words are drawn towards no difference.  Weights are whole
numbers, so that sums do not depend on the order in which tasks add them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Films that a word's general frequency counts for, against its frequency within a genre.
CAUTION = 20.0
#: Stands for the film itself among its words; it carries how common each genre is.
_ANY_FILM = ""


def film_words(films: DataFrame) -> DataFrame:
    """``movie_id, words, genres`` of films with a plot; ``genres`` is null where unknown."""
    words = F.split(F.lower("plot"), r"[^\p{L}\p{M}\p{Nd}]+")
    return films.where("plot is not null").select(
        "movie_id",
        F.array_union(F.array(F.lit(_ANY_FILM)), words).alias("words"),
        F.when(F.size("genres") > 0, F.array_distinct("genres")).alias("genres"),
    )


def _weight(word, with_genre, word_films, genre_films, films) -> F.Column:
    """What a word says for a genre, given counts of films; nothing if no film has the word."""
    rest, others = word_films - with_genre, films - genre_films
    pull = CAUTION * (word_films + 0.5) / (films + 1)
    told = F.log((with_genre + pull) / (genre_films + CAUTION)) - F.log((rest + pull) / (others + CAUTION))
    common = F.log((genre_films + 0.5) / (others + 0.5))
    return F.when(word_films > 0, F.round(F.when(word == _ANY_FILM, common).otherwise(told) * 1e9).cast("long")).otherwise(0)


def word_weights(films: DataFrame) -> DataFrame:
    """``word, weights``: what each word says for each genre.

    A film that knows its genres is left out of the counts: ``own`` is the weight for such a film
    if it has the genre, ``other`` if it has not, and ``unknown`` that for a film without genres.
    """
    known = films.where("genres is not null")
    total = known.count()
    # The vocabulary of genre names is part of the model, like the columns of a table.
    names = known.select(F.explode("genres").alias("genre")).groupBy("genre").count().orderBy("genre").collect()
    if not names:
        return films.sparkSession.createDataFrame([], "word string, weights array<struct<genre:string,own:long,other:long,unknown:long>>")
    genres = F.array(*[F.struct(F.lit(r["genre"]).alias("genre"), F.lit(r["count"]).alias("films")) for r in names])
    # The row without a genre counts all films that have the word.
    counted = (
        known.select(F.explode("words").alias("word"), F.concat("genres", F.array(F.lit(None).cast("string"))).alias("genres"))
        .select("word", F.explode("genres").alias("genre"))
        .groupBy("word", "genre")
        .count()
        .groupBy("word")
        .agg(
            F.map_from_entries(F.collect_list(F.when(F.col("genre").isNotNull(), F.struct("genre", "count")))).alias("with_genre"),
            F.max(F.when(F.col("genre").isNull(), F.col("count"))).alias("films"),
        )
    )

    def weights(genre: F.Column) -> F.Column:
        a, w, g, n = F.coalesce(F.col("with_genre")[genre["genre"]], F.lit(0)), F.col("films"), genre["films"], F.lit(total)
        word = F.col("word")
        return F.struct(
            genre["genre"].alias("genre"),
            _weight(word, a - 1, w - 1, g - 1, n - 1).alias("own"),
            _weight(word, a, w - 1, g, n - 1).alias("other"),
            _weight(word, a, w, g, n).alias("unknown"),
        )

    return counted.select("word", F.transform(genres, weights).alias("weights"))


def genres_from_plots(films: DataFrame) -> DataFrame:
    """``movie_id, genre_name``: the genres that each film's plot speaks for, the likeliest at least.

    ``films`` has ``movie_id, plot, genres`` (array, null or empty if unknown).  Films without a plot
    get no rows.  Of equally likely genres the one first in the alphabet counts as likeliest.
    """
    films = film_words(films).checkpoint()
    said = films.select("movie_id", "genres", F.explode("words").alias("word")).join(word_weights(films), "word")
    each = said.select("movie_id", "genres", F.explode("weights").alias("w")).select(
        "movie_id",
        F.col("w.genre").alias("genre_name"),
        F.when(F.col("genres").isNull(), F.col("w.unknown"))
        .when(F.array_contains("genres", F.col("w.genre")), F.col("w.own"))
        .otherwise(F.col("w.other"))
        .alias("weight"),
    )
    scores = each.groupBy("movie_id", "genre_name").agg(F.sum("weight").alias("score"))
    best = Window.partitionBy("movie_id").orderBy(F.desc("score"), "genre_name")
    ranked = scores.withColumn("rank", F.row_number().over(best))
    return ranked.where("score > 0 or rank = 1").select("movie_id", "genre_name")
