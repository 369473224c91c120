"""Near-duplicate vectors.

Vectors are compared within their label and length only.  A label's vectors are dealt into shards, and
every shard is compared with every shard of its label, each pair of shards as a task's work of
its own.  So a label of any size is spread over the cluster.

A pair of shards is compared by matrix products of the original vectors in double precision.
At this size that takes a fraction of the time of building and searching a graph of neighbours,
and no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.near_dup import Forest
from reelyard.llm.vectors import matrix, usable
from reelyard.llm.work import settle
from reelyard.operators.graph import connected_components

SHARD = 8192
_TOGETHER = 512


def _within(vectors: np.ndarray, queries: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """For each query the rows of ``vectors`` with a cosine of at least ``least``; all have length 1."""
    for start in range(0, len(queries), _TOGETHER):
        for close in queries[start : start + _TOGETHER] @ vectors.T >= least:
            yield np.flatnonzero(close)


def _compared(table: pa.Table, least: float) -> pa.Table:
    """Links from the asking rows of a group to its filed ones: counts, and a forest that joins them."""
    ids, vectors, asks = table.column("vec_id").to_numpy(), matrix(table.column("embedding")), table.column("asks").to_numpy(zero_copy_only=False)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    filed, asked = np.flatnonzero(~asks), np.flatnonzero(asks)
    if not len(filed) or not len(asked):
        return pa.table({"vec_id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
    distinct, node = np.unique(ids, return_inverse=True)
    forest, counts = Forest(len(distinct)), []
    for query, rows in zip(asked.tolist(), _within(vectors[filed], vectors[asked], least)):
        others = node[filed[rows]]
        others = others[others != node[query]]
        counts.append(len(others))
        if len(others):
            forest.join(node[query], others)
    links = np.array(forest.links, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "vec_id": np.concatenate([ids[asked], distinct[links[:, 0]]]),
            "links": np.concatenate([np.array(counts, np.int64), np.zeros(len(links), np.int64)]),
            "other": pa.array([None] * len(asked) + distinct[links[:, 1]].tolist(), pa.int64()),
        }
    )


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Two rows are linked if their labels are
    equal and their cosine is at least ``least``; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks that row.  Rows without a label, and vectors that are null or zero or
    hold null or non-finite components, are linked with nothing.  A row without an id is kept, with a
    null component.  Rows that repeat an id count as one vector.  Vectors of different lengths are not
    linked.
    """
    rows = usable(vectors.where("label is not null")).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.struct("label", F.size("embedding").alias("length")).alias("label"), F.xxhash64("vec_id", F.lit("deal")).alias("order")
    )
    shards = rows.groupBy(F.col("label").alias("_label")).agg(F.ceil(F.count(F.lit(1)) / F.lit(SHARD)).cast("int").alias("_shards"))
    dealt = rows.join(shards, F.col("label") == F.col("_label")).withColumn("own", F.pmod("order", F.col("_shards")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    filed = dealt.withColumn("other", every).select("label", F.col("own").alias("shard"), F.col("other").alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asking = dealt.withColumn("other", every).select("label", F.col("other").alias("shard"), F.col("own").alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding")
    found = settle(
        filed.unionByName(asking).groupBy("label", "shard", "block").applyInArrow(lambda t: _compared(t, least), "vec_id long, links long, other long"),
        "near-vectors/links",
    )
    components = connected_components(found.where("other is not null").select("vec_id", "other"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return (
        vectors.select("vec_id")
        .join(counts.withColumnRenamed("vec_id", "_v"), F.col("vec_id") == F.col("_v"), "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )
