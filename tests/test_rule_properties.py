"""Generated odd strings: the Spark expressions agree with plain-Python statements of the rules."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelyard.functions.money import box_office_amount
from reelyard.functions.text import clean_title, release_year

TITLE_CHARS = st.sampled_from(list("ab Z9(1)2 0 \r\t,.–é青") + ["(19", "99)", "(2001)", " (", "2024)"])
titles = st.lists(st.lists(TITLE_CHARS, max_size=8).map("".join), min_size=20, max_size=60)
MONEY_CHARS = st.sampled_from(list("$,0123456789.-+ £NA/e"))
amounts = st.lists(st.text(alphabet=MONEY_CHARS, max_size=12), min_size=20, max_size=60)

# The year rule: a text without line feeds, white space, "(" four digits ")" and at most one line feed.
YEAR_RULE = re.compile(r"([^\n]*?)\s*\(([0-9]{4})\)\n?")


def expected_title(title: str):
    match = YEAR_RULE.fullmatch(title)
    if not match:
        return title, None
    return match.group(1), int(match.group(2))


def expected_amount(text: str):
    stripped = text.replace("$", "").replace(",", "")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", stripped):
        return None
    try:
        value = Decimal(stripped).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 18 else None


@settings(max_examples=6, deadline=None)
@given(titles)
def test_title_year_split_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "title string")
    got = [tuple(r) for r in df.select(clean_title(F.col("title")), release_year(F.col("title"))).collect()]
    assert got == [expected_title(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(amounts)
def test_box_office_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(box_office_amount(F.col("v"))).collect()]
    assert got == [expected_amount(v) for v in values]
