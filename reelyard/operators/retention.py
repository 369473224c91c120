"""Which months users were active in, and how many of those who began together stayed.

Months are numbered (year times 12 plus month).  A user's set of active months is small and sets
from different deliveries can be united, so a stored table of them is brought up to date without
the ratings of earlier deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.time import utc_date


def active_months(lines: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``user_id, months``: the months in which each user has a line, with those of ``earlier``.

    ``earlier`` is a former result.  Repeated lines change nothing.
    """
    day = utc_date(F.col("timestamp"))
    months = lines.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    if earlier is not None:
        months = months.unionByName(earlier.select("user_id", F.explode("months").alias("month")))
    return months.groupBy("user_id").agg(F.array_sort(F.collect_set("month")).alias("months"))


def retention_cohorts(active: DataFrame) -> DataFrame:
    """Per month in which users began and later month: how many of them were active, and how many began."""
    first = F.element_at("months", 1)
    counts = (
        active.select(first.alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # All users of a cohort are active in its first month.
    began = F.max("active_users").over(Window.partitionBy("first"))
    month = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.pmod("first", F.lit(12)) + 1, F.lit(1))
    return counts.select(month.alias("cohort_month"), "months_since", "active_users", began.alias("cohort_size"))
