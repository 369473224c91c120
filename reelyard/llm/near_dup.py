"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. Every whole text becomes the set of its five-word shingles, hashed once.  The k smallest
   hashes are its sketch.  Documents with equal sets form a class, and one of them stands
   for the class from here on.
2. A retained value is looked up in the list of the sketches that hold it.  Two similar
   documents share most of their retained values, so it is enough to list a sketch under its
   rarest ones: if two sketches share at least ``o`` of ``k`` values, they meet in a list of
   the ``k - o + 1`` rarest.  Common passages therefore gather no long lists.
3. Inside a list, the sketch of the union estimates each pair's similarity.  Pairs clearly
   below the threshold fall away; of the others only a spanning forest leaves the task.
4. The trees of these forests are groups of candidates.  Their full shingle sets are
   compared exactly, and again only a forest of confirmed links leaves the task.

Lists and groups larger than ``BLOCK`` are cut into blocks, and every pair of blocks is a
task's work of its own, so no group has to fit one task and no link is left out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.llm.words import combine, give_back, hashed_words, mix, slices, small_batches
from reelyard.llm.work import settle
from reelyard.operators.graph import connected_components

RETAINED = 48
#: Deviations of the sketch's estimate that a truly similar pair may lie below the threshold.
SLACK = 5.0
BLOCK = 2048
_ROWS_PER_TASK = 20_000


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; texts with fewer words count as one shingle."""
    hashes, offsets = hashed_words(texts)
    runs = combine(hashes, words)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(runs[start : end - words + 1]))
        else:
            sets.append(mix(combine(hashes[start:end], end - start) + np.uint64(end - start)) if end > start else runs[:0])
    return sets


def least_shared(retained: int, similarity: float) -> int:
    """Values that two sketches of ``retained`` values share if their documents are similar."""
    spread = SLACK * np.sqrt(similarity * (1 - similarity) * retained)
    return max(1, int(np.floor(similarity * retained - spread)))


def sketch_documents(docs: DataFrame, words: int = 5, retained: int = RETAINED) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch`` of every document; ``set_id`` names the whole set."""

    def sketches(batches):
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([s[:retained].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "sketch"],
                )

    return small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, set_id binary, sketch array<long>"
    )


class Forest:
    """Links between rows 0..n-1, of which only those that join two trees are kept."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, row: int, others: np.ndarray) -> None:
        for other in others[np.unique(self.root[others], return_index=True)[1]].tolist():
            a, b = self.root[row], self.root[other]
            if a != b:
                self.root[self.root == max(a, b)] = min(a, b)
                self.links.append((row, other))


def _postings(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each value held by several rows the rows that hold it, as one array with offsets."""
    sizes = np.array([len(r) for r in rows])
    _, codes = np.unique(np.concatenate(rows), return_inverse=True)
    holder = np.repeat(np.arange(len(rows)), sizes)[np.argsort(codes, kind="stable")]
    return codes, np.concatenate([[0], np.cumsum(sizes)]), holder, np.concatenate([[0], np.cumsum(np.bincount(codes))])


def _overlaps(rows: list[np.ndarray]):
    """Yields, row by row, how many values it shares with each row."""
    codes, starts, holder, at = _postings(rows)
    for row in range(len(rows)):
        own = codes[starts[row] : starts[row + 1]]
        length = at[own + 1] - at[own]
        places = np.repeat(at[own] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        yield row, np.bincount(holder[places], minlength=len(rows))


def estimated_forest(sketches: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, similarity: float, retained: int) -> list[tuple[int, int]]:
    """Pairs that may reach ``similarity`` by the sketch of their union, as a forest."""
    forest, own = Forest(len(sketches)), np.array([len(s) for s in sketches])
    for row, shared in _overlaps(sketches):
        near = np.flatnonzero((shared > 0) & (np.minimum(sizes, sizes[row]) >= similarity * np.maximum(sizes, sizes[row])))
        near = near[(near > row) & ((side[near] != side[row]) | (side[row] < 0))]
        union = np.minimum(retained, own[near] + own[row] - shared[near])
        spread = SLACK * np.sqrt(similarity * (1 - similarity) * union)
        spread[(own[near] < retained) & (own[row] < retained)] = 0  # both sketches are whole sets
        forest.join(row, near[shared[near] >= np.floor(similarity * union - spread)])
    return forest.links


def exact_forest(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs with ``100 * |intersection| >= percent * |union|``, as a forest."""
    forest, sizes = Forest(len(sets)), np.array([len(s) for s in sets])
    for row, shared in _overlaps(sets):
        alike = np.flatnonzero(100 * shared >= percent * (sizes + sizes[row] - shared))
        forest.join(row, alike[(alike > row) & ((side[alike] != side[row]) | (side[row] < 0))])
    return forest.links


def paired_blocks(rows: DataFrame, group: str, row: str) -> DataFrame:
    """Deal each group's rows into tiles so that every two rows of a group meet in one.

    A group of up to ``BLOCK`` rows is one tile, with ``side`` -1.  A larger one is cut into
    blocks; a tile holds two of them (``side`` tells them apart) or one with itself (-1).
    Groups of one row are left out.
    """
    counted = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / F.lit(BLOCK)).cast("int")
    placed = rows.join(counted, group).withColumn("_b", F.pmod(F.xxhash64(row), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (
        placed.withColumn("_o", other)
        .withColumn("tile", F.xxhash64(group, F.least("_b", "_o"), F.greatest("_b", "_o")))
        .withColumn("side", F.when(F.col("_b") == F.col("_o"), -1).otherwise((F.col("_b") > F.col("_o")).cast("int")))
        .drop("_n", "_b", "_o")
    )


def _forests(tiles: DataFrame, total: int, columns: list[str], links_of) -> DataFrame:
    """Run ``links_of`` on every tile; many tiles share a task's group."""
    tasks = max(1, -(-total // _ROWS_PER_TASK))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("tile", "ascending"), ("node", "ascending")])
        tile, node = table.column("tile").to_numpy(), table.column("node").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(tile)) + 1, [len(tile)]]).tolist()
        found = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            links = links_of(table.slice(start, end - start)) if end - start > 1 else []
            found += [(node[start + a], node[start + b]) for a, b in links]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        give_back()
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (
        tiles.select(F.pmod(F.col("tile"), F.lit(tasks)).alias("task"), "tile", "side", "node", *columns)
        .groupBy("task")
        .applyInArrow(run, "a long, b long")
    )


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy().view(np.uint64)
    return np.split(values, np.cumsum(lists.value_lengths().to_numpy())[:-1])


def candidate_groups(sketches: DataFrame, similarity: float, retained: int = RETAINED) -> DataFrame:
    """``(node, component)`` groups of distinct sets that may be similar by their sketches."""
    values = sketches.select("doc_id", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    common = values.join(shared, "value")
    ranked = common.withColumn(
        "rarity", F.row_number().over(Window.partitionBy("doc_id").orderBy("df", "value"))
    ).withColumn("alone", F.col("held") - F.count(F.lit(1)).over(Window.partitionBy("doc_id")))
    least = F.when(F.col("held") == retained, least_shared(retained, similarity)).otherwise(F.ceil(F.col("held") * similarity))
    listed = ranked.where(F.col("rarity") + F.col("alone") <= F.col("held") - least + 1)
    entries = settle(listed.select("value", F.col("doc_id").alias("node")), "near-copies/lists")
    tiles = paired_blocks(entries, "value", "node").join(
        sketches.select(F.col("doc_id").alias("node"), "n_shingles", "sketch"), "node"
    )

    def links_of(rows: pa.Table) -> list[tuple[int, int]]:
        return estimated_forest(
            _arrays(rows.column("sketch")), rows.column("n_shingles").to_numpy(), rows.column("side").to_numpy(), similarity, retained
        )

    return connected_components(_forests(tiles, entries.count(), ["n_shingles", "sketch"], links_of))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, retained: int = RETAINED) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets overlap by at least ``percent`` of their
    union; ``component_id`` is the smallest ``doc_id`` reachable over links, and ``kept``
    marks that document.  Null texts and texts without words have no shingles and are linked
    with nothing.  Rows that repeat a ``doc_id`` count as one document.  A null ``doc_id``
    is linked with nothing and kept, with a null component.  Other columns are ignored.
    """
    similarity = percent / 100
    sketches = settle(sketch_documents(docs, words, retained), "near-copies/sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    distinct = filled.join(classes, (filled.set_id == classes.set_id) & (filled.doc_id == classes["first"])).select(
        "doc_id", "n_shingles", "sketch"
    )
    distinct = settle(distinct, "near-copies/distinct")
    groups = candidate_groups(distinct, similarity, retained).withColumnRenamed("component", "grp").checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")

    def links_of(rows: pa.Table) -> list[tuple[int, int]]:
        column = rows.column("text").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        return exact_forest(shingle_sets(column, words), rows.column("side").to_numpy(), percent)

    links = _forests(paired_blocks(groups, "grp", "node").join(texts, "node"), groups.count() * 8, ["text"], links_of)
    same = filled.join(classes, "set_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links.unionByName(same))
    found = F.coalesce("component", "doc_id")
    return sketches.join(components, sketches.doc_id == components.node, "left").select(
        "doc_id", "n_shingles", found.alias("component_id"), F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept")
    )
