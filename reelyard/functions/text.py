"""Text rules of the catalogue: null words, the title/year split and title normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that the catalogue and rating feeds use for "no value".  A field
# equal to one of these, exactly (case and blanks count), is read as null.
NULL_WORDS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A release year stands in round brackets at the end of a title; one line feed may follow it.
# Before it, line feeds may only be part of the white space that separates it from the title.
_YEAR = r"[(]([0-9]{4})[)]\n?\z"
_TITLE_WITH_YEAR = rf"(?U)\A[^\n]*(\n\s*)?{_YEAR}"


def null_words_to_null(col: Column) -> Column:
    """Null when the whole value is one of ``NULL_WORDS``; otherwise unchanged."""
    return F.when(~col.isin(*NULL_WORDS), col)


def has_title_year(title: Column) -> Column:
    return title.rlike(_TITLE_WITH_YEAR)


def clean_title(title: Column) -> Column:
    """The title up to its release year, without white space at the end of it (non-breaking
    spaces count); the whole title when there is no year."""
    before = F.regexp_replace(title, _YEAR, "")
    return F.when(has_title_year(title), F.regexp_replace(before, r"(?U)\s+\z", "")).otherwise(title)


def release_year(title: Column) -> Column:
    """The four-digit year that ends the title, as an int; null when there is none."""
    return F.when(has_title_year(title), F.regexp_extract(title, _YEAR, 1).cast("int"))


def request_year(year: Column) -> Column:
    """The year as sent to the metadata service: four-digit text, or "" when unknown."""
    return F.when(year.isNotNull(), F.format_string("%04d", year)).otherwise(F.lit(""))


def normalised_title(title: Column) -> Column:
    """Lower-case (Unicode rules), runs of white space collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(title), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def split_genres(genres: Column) -> Column:
    """Split at every literal "|", keeping empty and trailing tokens."""
    return F.split(genres, "[|]", -1)


def strip_and_fold(name: Column) -> Column:
    """White space removed at both ends, then lower-cased: the spelling-variant key."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
