"""Connected components of a graph given as a table of links.

Two steps alternate.  The large step points every larger neighbour of a node at the
smallest node around it; the small step does the same for the node and its smaller
neighbours.  Chains halve with each pair of steps, so a chain of n links settles in about
log n rounds.  A node's smallest neighbour is an aggregate that Spark combines before the
shuffle, and each round is checkpointed, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` has two columns of node ids of one type.  Rows with a null end and links of a
    node to itself are ignored; repeated links and either direction are fine.  Nodes without
    links do not appear.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    current = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("apart"))
        .where("apart")
        .drop("apart")
        .distinct()
        .checkpoint()
    )
    before, state = None, _state(current)
    while state != before:
        current = _small(_large(current)).checkpoint()
        before, state = state, _state(current)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
