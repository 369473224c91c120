"""Column rules on hand-built odd values (all values are made up for the test)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from reelyard.functions.money import box_office_amount
from reelyard.functions.replies import is_hit, is_not_found, parsed_body
from reelyard.functions.text import (
    clean_title,
    normalised_title,
    null_words_to_null,
    release_year,
    split_genres,
    strip_and_fold,
)

NBSP = " "


def test_title_and_year(spark):
    cases = [
        ("Quiet Field (2001)", "Quiet Field", 2001),
        ("Orchard, The (Le Verger) (2001)", "Orchard, The (Le Verger)", 2001),
        ("Late Train (1999) ", "Late Train (1999) ", None),
        ('Say "When"(1995)', 'Say "When"', 1995),
        (f"Wide{NBSP}(2003)", "Wide", 2003),
        ("Tab\t (2004)", "Tab", 2004),
        ("Return (2011)\r", "Return (2011)\r", None),
        ("Range (2006–2007)", "Range (2006–2007)", None),
        ("Last Line (2001)\n", "Last Line", 2001),
        ("Two Feeds (2001)\n\n", "Two Feeds (2001)\n\n", None),
        ("Feed Before\n (2001)", "Feed Before", 2001),
        ("Feeds Before \n\t\n(2001)\n", "Feeds Before", 2001),
        ("Feed\nBetween (2001)", "Feed\nBetween (2001)", None),
        ("\nFeed First (2001)", "\nFeed First (2001)", None),
        ("\n(2001)", "", 2001),
        ("Carriage\rReturn (2001)", "Carriage\rReturn", 2001),
        ("(1999)", "", 1999),
        ("   Leading (1990)", "   Leading", 1990),
        ("No Year", "No Year", None),
        ("Year (199)", "Year (199)", None),
        ("青い庭 (2020)", "青い庭", 2020),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "title string")
    got = df.select(clean_title(F.col("title")), release_year(F.col("title"))).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in cases]


def test_null_words_are_exact(spark):
    words = ["", "N/A", "NA", "null", "None", "NaN", "#N/A N/A", "-1.#QNAN", "na", " NA", "Drama", None]
    df = spark.createDataFrame([(w,) for w in words], "v string")
    got = [r[0] for r in df.select(null_words_to_null(F.col("v"))).collect()]
    assert got == [None] * 8 + ["na", " NA", "Drama", None]


def test_genre_split_keeps_every_token(spark):
    df = spark.createDataFrame([("Drama||Comedy",), ("Action|",), ("Comedy |comedy",), (None,)], "g string")
    got = [r[0] for r in df.select(split_genres(F.col("g"))).collect()]
    assert got == [["Drama", "", "Comedy"], ["Action", ""], ["Comedy ", "comedy"], None]


def test_spelling_and_title_normal_forms(spark):
    df = spark.createDataFrame([(" Comedy ",), ("ÉTÉ",), ("A  b\tC ",)], "v string")
    got = df.select(strip_and_fold(F.col("v")), normalised_title(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("comedy", "comedy"), ("été", "été"), ("a  b\tc", "a b c")]


def test_box_office_amounts(spark):
    cases = [
        ("$1,234,567", Decimal("1234567.00")),
        ("$12.50", Decimal("12.50")),
        ("$12.345", Decimal("12.35")),
        ("-$12.345", Decimal("-12.35")),
        ("N/A", None),
        ("£5,000", None),
        ("$", None),
        ("$1234567890123456789", None),
        ("$123456789012345678.99", Decimal("123456789012345678.99")),
        ("5d", None),
        ("NaN", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    got = [r[0] for r in df.select(box_office_amount(F.col("v"))).collect()]
    assert got == [c[1] for c in cases]


def test_reply_hit_rule(spark):
    cases = [
        (200, '{"Response":"True","Director":"A"}', True, False),
        (200, '{"Response":"False","Error":"x"}', False, True),
        (200, "{}", False, True),
        (503, '{"Response":"True"}', False, False),
        (200, "<html>", False, False),
        (200, None, False, False),
        (200, "[1,2]", False, False),
        (200, '{"Response":true}', False, True),
        (429, '{"Response":"False"}', False, False),
    ]
    df = spark.createDataFrame([(c[0], c[1]) for c in cases], "s int, b string")
    got = df.select(is_hit(F.col("s"), F.col("b")), is_not_found(F.col("s"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(c[2], c[3]) for c in cases]


def test_reply_members_as_text(spark):
    df = spark.createDataFrame([('{"Director": 3, "Plot": null, "Rated": "PG"}',)], "b string")
    got = df.select(parsed_body(F.col("b")).alias("p")).select("p.Director", "p.Plot", "p.Rated", "p.imdbID").first()
    assert tuple(got) == ("3", None, "PG", None)
