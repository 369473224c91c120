"""Dealing documents into shards of nearly equal size, in bytes, words and documents at once.

Equal texts form a group, which stays in one shard unless it is larger than a shard should be.  Such
a group is cut into parts.  Groups are vectors of their share in each of the three sizes.  From the
largest to the smallest, each goes to the shard where the dot product of the vector with what the
shard still lacks is highest, among shards that still have room for its bytes.

Only large groups are placed one by one.  All others are dealt into bundles by a hash of their text,
and bundles are placed like groups.  Few groups can be large, so the placing handles a bounded number
of rows whatever the number of documents: at most ``3 * BUNDLES`` a shard, and as many bundles again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.mixing import word_count
from reelyard.llm.work import settle
from reelyard.operators.sequence import dense_sequence

#: A group is large if it has more than one part in so many of what a shard should hold.
BUNDLES = 256
SIZES = ["size", "words", "documents"]


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector; the largest are placed first.

    Components are shares of what one shard should hold, so each shard lacks 1 of each at first.  The
    first one decides whether a shard has room; if none has, the vector goes where most of it is lacking.
    """
    lacks, placed = np.ones((shards, vectors.shape[1])), np.zeros(len(vectors), int)
    for i in np.argsort(-vectors.max(1, initial=0), kind="stable").tolist():
        room = lacks[:, 0] >= vectors[i, 0]
        fit = np.where(room, lacks @ vectors[i], -np.inf) if room.any() else lacks[:, 0]
        placed[i] = shard = int(fit.argmax())
        lacks[shard] -= vectors[i]
    return placed


def deal_into_shards(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    ``size`` is the text's length in bytes of UTF-8 plus ``overhead``; a null text has no bytes and its
    checksum is 0.  Shards count from 0, and slots are gapless from 0 in each shard.  With fewer groups than shards,
    some shards stay empty.  Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settle(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            word_count(F.col("text")).cast("long").alias("words"),
            F.lit(1).cast("long").alias("documents"),
            F.xxhash64("text").alias("grp"),
        ),
        "shards/documents",
    )
    totals = rows.agg(*[F.sum(c) for c in SIZES]).first()
    fair = [max(total or 0, 1) / shards for total in totals]

    def largest_share() -> F.Column:
        return F.greatest(*[F.col(c) / size for c, size in zip(SIZES, fair)])

    # Groups over a fair share are cut into parts of half a share; there can't be more than three a shard.
    groups = settle(rows.groupBy("grp").agg(*[F.sum(c).alias(c) for c in SIZES]), "shards/groups")
    oversize = groups.where(largest_share() > 1).select("grp", F.ceil(2 * largest_share()).cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id", "grp"), F.coalesce("parts", F.lit(1)))
    parted = rows.join(F.broadcast(oversize), "grp", "left").withColumn("part", part).drop("parts")
    cut = parted.join(F.broadcast(oversize), "grp", "left_semi").groupBy("grp", "part").agg(*[F.sum(c).alias(c) for c in SIZES])
    units = groups.join(F.broadcast(oversize), "grp", "left_anti").withColumn("part", F.lit(0).cast("long")).unionByName(cut)

    large, bundles = largest_share() > 1 / BUNDLES, shards * BUNDLES
    item = F.when(large, F.struct("grp", "part")), F.when(~large, F.pmod("grp", F.lit(bundles)))
    items = units.groupBy(item[0].alias("unit"), item[1].alias("bundle")).agg(*[F.sum(c).alias(c) for c in SIZES]).orderBy("unit", "bundle").collect()
    placed = place(np.array([[r[c] for c in SIZES] for r in items], float).reshape(-1, 3) / fair, shards).tolist()

    bundled = [0] * bundles
    for r, shard in zip(items, placed):
        if r["bundle"] is not None:
            bundled[r["bundle"]] = shard
    single = [(r["unit"]["grp"], r["unit"]["part"], shard) for r, shard in zip(items, placed) if r["unit"] is not None]
    known = docs.sparkSession.createDataFrame(single, "grp long, part long, own int")
    # The list of bundles has one entry each, like the table of large groups.
    rest = docs.sparkSession.createDataFrame(list(enumerate(bundled)), "bundle long, shared int")
    dealt = (
        parted.join(F.broadcast(known), ["grp", "part"], "left")
        .join(F.broadcast(rest), F.pmod("grp", F.lit(bundles)) == F.col("bundle"))
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"), "grp")
    )
    ordered = dense_sequence(dealt, [F.col(c) for c in ("shard", "grp", "doc_id")], "number", start=0)
    starts = ordered.groupBy("shard").agg(F.min("number").alias("first"))
    return ordered.join(F.broadcast(starts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))
