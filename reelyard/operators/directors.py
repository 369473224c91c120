"""Directors of films as a table of their own, instead of a text that lists them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.text import null_words_to_null
from reelyard.operators.sequence import dense_sequence


def film_directors(movies: DataFrame) -> DataFrame:
    """Distinct ``movie_id, director_name`` from the comma-separated ``director`` texts.

    White space around a name goes; empty names and null words are no directors.
    """
    name = null_words_to_null(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    return (
        movies.where("movie_id is not null")
        .select("movie_id", F.explode(F.split("director", ",", -1)).alias("name"))
        .select("movie_id", name.alias("director_name"))
        .where("director_name is not null")
        .distinct()
    )


def director_keys(names: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``director_id, director_name``: one row per name in ``names``.

    Names keep the ids that they have in ``earlier``; new ones are numbered after its greatest id.
    """
    names = names.select("director_name").distinct()
    if earlier is None:
        return dense_sequence(names, [F.col("director_name")], "director_id").select("director_id", "director_name")
    last = earlier.agg(F.max("director_id")).first()[0] or 0
    new = dense_sequence(names.join(earlier, "director_name", "left_anti"), [F.col("director_name")], "director_id", last + 1)
    return earlier.join(names, "director_name", "left_semi").unionByName(new).select("director_id", "director_name")
