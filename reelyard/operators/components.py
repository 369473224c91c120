"""Connected components of catalogue lines that describe the same film.

Lines are linked through shared groups (a film id, or a normalised title with its
year): each line is linked to the first line of its group, so a group of n lines costs n
links instead of n².  Clusters are the connected components, whatever their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.functions.text import normalised_title
from reelyard.operators.catalog import with_title_year
from reelyard.operators.graph import connected_components


def line_groups(catalog: DataFrame) -> DataFrame:
    """``(line_no, grp)`` memberships: one per shared film id, one per (normalised title, year)."""
    parsed = with_title_year(catalog)
    by_id = parsed.where(F.col("movie_id").isNotNull()).select(
        "line_no", F.struct(F.lit("id").alias("kind"), F.col("movie_id").cast("string").alias("value"), F.lit(None).cast("int").alias("year")).alias("grp")
    )
    by_title = parsed.where(F.col("release_year").isNotNull() & F.col("clean_title").isNotNull()).select(
        "line_no",
        F.struct(F.lit("title").alias("kind"), normalised_title(F.col("clean_title")).alias("value"), F.col("release_year").alias("year")).alias("grp"),
    )
    return by_id.unionByName(by_title)


def duplicate_line_clusters(catalog: DataFrame) -> DataFrame:
    """Per line: the cluster it belongs to (smallest line number) and the cluster size."""
    memberships = line_groups(catalog).checkpoint()
    first = memberships.groupBy("grp").agg(F.min("line_no").alias("first"))
    links = memberships.join(first, "grp").select("line_no", "first")
    components = connected_components(links)
    cluster = F.coalesce("component", "line_no").alias("cluster_id")
    labels = catalog.select("line_no").join(components, F.col("line_no") == F.col("node"), "left").select("line_no", cluster)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("line_no", "cluster_id", "cluster_size")
