"""Multi-valued genre lists: tokens, the genre dimension, the film-genre bridge and genre pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.text import split_genres, strip_and_fold
from reelyard.operators.sequence import dense_sequence


def split_genre_tokens(catalog: DataFrame) -> DataFrame:
    """One row per token of each line's genre list, as written; a null list gives one
    row with null position and name."""
    return catalog.select(
        "line_no",
        "movie_id",
        F.posexplode_outer(split_genres(F.col("genres"))).alias("position", "genre_name"),
    )


def genre_dimension(tokens: DataFrame) -> DataFrame:
    """Distinct genre names numbered from 0 in order of first appearance.

    The null token of a null list takes part in the numbering and is dropped
    afterwards, leaving one gap in the ids.
    """
    firsts = tokens.groupBy("genre_name").agg(F.min(F.struct("line_no", "position")).alias("first_seen"))
    numbered = dense_sequence(firsts, [F.col("first_seen")], "genre_id", start=0)
    return numbered.where(F.col("genre_name").isNotNull()).select("genre_id", "genre_name")


def movie_genre_bridge(tokens: DataFrame, dimension: DataFrame) -> DataFrame:
    """(movie_id, genre_id) per non-null token; repeated tokens and lines link repeatedly."""
    return (
        tokens.where(F.col("genre_name").isNotNull())
        .join(dimension, "genre_name")
        .select("movie_id", "genre_id")
    )


def null_genre_tokens(tokens: DataFrame) -> DataFrame:
    """Token rows a not-null genre name rule rejects (lines with a null genre list)."""
    return tokens.where(F.col("genre_name").isNull()).select("line_no", "movie_id")


def film_genre_pairs(tokens: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre_name), both non-null, names exact."""
    return (
        tokens.where(F.col("movie_id").isNotNull() & F.col("genre_name").isNotNull())
        .select("movie_id", "genre_name")
        .distinct()
    )


def genre_cooccurrence(tokens: DataFrame) -> DataFrame:
    """Lines listing each unordered pair of different genres together.

    Lines are first counted per distinct genre set, so pairs are expanded once per
    distinct set rather than once per line.
    """
    sets = (
        tokens.where(F.col("genre_name").isNotNull())
        .groupBy("line_no")
        .agg(F.array_sort(F.collect_set("genre_name")).alias("names"))
        .where(F.size("names") >= 2)
        .groupBy("names")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    a = sets.select("names", "lines", F.posexplode("names").alias("i", "genre_a"))
    pairs = a.select("lines", "genre_a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.sum("lines").alias("line_count"))


def genre_spelling_variants(tokens: DataFrame) -> DataFrame:
    """Genre names that differ only by case or surrounding blanks."""
    named = tokens.where(F.col("genre_name").isNotNull()).withColumn("normal_name", strip_and_fold(F.col("genre_name")))
    spellings = (
        named.select("normal_name", "genre_name")
        .distinct()
        .groupBy("normal_name")
        .agg(F.sort_array(F.collect_list("genre_name")).alias("spellings"))
        .where(F.size("spellings") >= 2)
    )
    lines = named.select("normal_name", "line_no").distinct().groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    return spellings.join(lines, "normal_name").select("normal_name", "spellings", "line_count")
