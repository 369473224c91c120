"""Approximate nearest neighbours with learned partitions.

1. A bounded sample of the vectors is joined to its nearest neighbours.  This graph is cut into
   parts of equal size with few neighbours apart.
2. A small network learns from a vector alone in which parts its neighbours lie.
3. Every vector is filed under its most probable part.  A query goes to its several most
   probable parts and is compared exactly with all that is filed there.

How many parts a query visits is set on the sample, where the true neighbours are known.  It visits
more if those hold too few vectors.  The number of parts grows with the table, as far as the sample can
tell them apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.llm.vectors import matrix, usable

SAMPLE = 10_000
#: Parts at least, vectors a part should have, and sample rows that it needs.
PARTS, _PART, _LEARNED = 16, 4096, 64
RECALL = 0.97
#: Vectors and queries that meet in one task's group.
_FILED, _ASKED = 16_384, 4096


@dataclass
class Router:
    """Scores of every part for a vector, and how many parts a query visits."""

    hidden: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(np.maximum(vectors @ self.hidden + self.shift, 0) @ self.out), axis=1, kind="stable")


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each row its ``k`` rows with the largest inner product."""
    found, vectors = [], vectors.astype(np.float32)
    for start in range(0, len(vectors), 256):
        near = vectors[start : start + 256] @ vectors.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        # A copy, as a slice would keep the order of all rows in memory.
        found.append(np.argpartition(-near, min(k, near.shape[1] - 1), axis=1)[:, :k].astype(np.int32))
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Parts of the graph of nearly equal size, such that few neighbours are apart.

    Starts from halves along the widest directions.  Then rows move to where most of their
    neighbours are, those that gain most first, while there is room.
    """
    n, part = len(vectors), np.zeros(len(vectors), int)
    while part.max() + 1 < parts:
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[own[np.argsort(along, kind="stable")[len(own) // 2 :]]] += parts
        part = np.unique(part, return_inverse=True)[1]
    room = int(np.ceil(1.05 * n / parts))
    ends = np.concatenate([graph.ravel(), np.repeat(np.arange(n), graph.shape[1])])
    starts = np.concatenate([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()])
    for _ in range(rounds):
        votes = np.bincount(starts * parts + part[ends], minlength=n * parts).reshape(n, parts)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)].tolist():
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if moved < n // 500 + 1:
            break
    return part


def fit_router(vectors: np.ndarray, k: int = 20, parts: int = PARTS, recall: float = RECALL, units: int = 128, steps: int = 300) -> Router:
    """Learn parts from sample rows.  With too few rows for parts there is only one."""
    if len(vectors) < 20 * parts:
        width = vectors.shape[1] if vectors.ndim == 2 else 0
        return Router(np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), 1)
    graph = neighbour_graph(vectors, k)
    part = balanced_parts(vectors, graph, parts)
    votes = np.stack([(part[graph] == p).sum(1) for p in range(parts)], 1)
    wanted = (votes + (part[:, None] == np.arange(parts))) / (graph.shape[1] + 1)
    draw = np.random.default_rng(5)
    scale = 1 / np.sqrt((vectors**2).sum(1).mean())
    weights = [draw.normal(0, 1, (vectors.shape[1], units)) * scale, np.zeros(units), draw.normal(0, 0.1, (units, parts))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(vectors), 2048)
        x = vectors[rows]
        layer = np.maximum(x @ weights[0] + weights[1], 0)
        logits = layer @ weights[2]
        guess = np.exp(logits - logits.max(1, keepdims=True))
        error = (guess / guess.sum(1, keepdims=True) - wanted[rows]) / len(rows)
        back = (error @ weights[2].T) * (layer > 0)
        for i, slope in enumerate((x.T @ back, back.sum(0), layer.T @ error)):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-9)
    router = Router(*weights, parts)
    order = router.order(vectors)
    place = np.argsort(order, axis=1)  # when a row visits each part
    reached = np.take_along_axis(place, order[graph, 0], axis=1)
    share = np.cumsum(np.bincount(reached.ravel(), minlength=parts)) / reached.size
    router.visits = int(min(parts, np.searchsorted(share, recall) + 1))
    return router


def _closest(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of the filed vectors of a group for each of its queries, ties to the smaller id."""
    table = table.sort_by("vec_id")
    ids, vectors, asked = table.column("vec_id").to_numpy(), matrix(table.column("embedding")), table.column("asks").to_numpy(zero_copy_only=False)
    base_ids, base, query_ids, queries = ids[~asked], vectors[~asked], ids[asked], vectors[asked]
    out = []
    for start in range(0, len(queries) if len(base) else 0, 256):
        near = queries[start : start + 256] @ base.T
        keep = min(k, near.shape[1] - 1)
        least = -np.partition(-near, keep, axis=1)[:, keep]  # one more than k: the query itself may be there
        for row, bound in enumerate(least.tolist()):
            close = np.flatnonzero(near[row] >= bound - 1e-9)
            close = close[base_ids[close] != query_ids[start + row]]
            # The same sum for every pair, so equal vectors tie exactly.
            exact = (base[close] * queries[start + row]).sum(1)
            best = np.argsort(-exact, kind="stable")[:k]
            out.append((np.full(len(best), query_ids[start + row]), base_ids[close[best]], exact[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``.  A query is not its own neighbour.  Equal scores
    go to the smaller id.  Vectors that are null or zero or hold null or non-finite components
    take no part, on either side.  A query is compared with vectors of its own length.  Each length has
    an index, which is fitted to ``sample`` rows at most and holds all.
    """
    rows, asked = (usable(t).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) for t in (vectors, queries))
    lengths = [r[0] for r in asked.select(F.size("embedding")).distinct().collect()]
    found = [_of_one_length(*(t.where(F.size("embedding") == n) for t in (rows, asked)), k, sample) for n in sorted(lengths) or [0]]
    return reduce(DataFrame.unionByName, found)


def _of_one_length(rows: DataFrame, asked: DataFrame, k: int, sample: int) -> DataFrame:
    spark, count = rows.sparkSession, rows.count()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    parts = PARTS
    while parts * _PART < count and 2 * parts * _LEARNED <= drawn.num_rows:
        parts *= 2
    router = fit_router(matrix(drawn.column("embedding")), k, parts) if drawn.num_rows else fit_router(np.empty((0, 0)))
    shared, parts = spark.sparkContext.broadcast(router), router.out.shape[1]

    @F.pandas_udf("int")
    def own_part(embeddings: pd.Series) -> pd.Series:
        return pd.Series(shared.value.order(np.stack(embeddings.to_numpy()))[:, 0].astype(np.int32))

    def sizes(table: DataFrame) -> np.ndarray:
        found = {r["part"]: r["count"] for r in table.groupBy("part").count().collect()}
        return np.array([found.get(part, 0) for part in range(parts)])

    filed = rows.withColumn("part", own_part("embedding"))
    held = sizes(filed)

    @F.pandas_udf("array<int>")
    def visited_parts(embeddings: pd.Series) -> pd.Series:
        order = shared.value.order(np.stack(embeddings.to_numpy())).astype(np.int32)
        short = (np.cumsum(held[order], axis=1) <= k).sum(1)  # the query itself may be among those held
        return pd.Series([row[: max(shared.value.visits, n + 1)] for row, n in zip(order, short.tolist())])

    visiting = asked.withColumn("part", F.explode(visited_parts("embedding")))
    # A part may hold copies without number, so it is cut into blocks by id, and so are its queries.
    blocks, ask_blocks = (
        F.element_at(F.array(*[F.lit(int(max(1, -(-n // most)))).cast("long") for n in table]), F.col("part") + 1)
        for table, most in ((held, _FILED), (sizes(visiting), _ASKED))
    )

    def dealt(table: DataFrame, own: str, own_blocks: F.Column, other: str, other_blocks: F.Column) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_blocks)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), other_blocks - 1))
        )

    filed = dealt(filed.withColumn("asks", F.lit(False)), "block", blocks, "ask_block", ask_blocks)
    visiting = dealt(visiting.withColumn("asks", F.lit(True)), "ask_block", ask_blocks, "block", blocks)
    found = (
        filed.unionByName(visiting)
        .groupBy("part", "block", "ask_block")
        .applyInArrow(lambda table: _closest(table, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
