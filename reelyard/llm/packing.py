"""Packing token pieces into sequences of a fixed length, best-two-fit.

A sequence is filled greedily with the longest piece that still fits.  Then its smallest
piece is taken out again if two unpacked pieces fill the widened gap more tightly.

Only lengths matter for this, so the fit is planned on a histogram of lengths, which has no
more rows than a sequence has tokens.  The plan says how often each combination of lengths is
used.  Pieces of one length are interchangeable: each is numbered among its equals and takes
the place with that number.  Neither the driver nor any task sees the pieces as a whole.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.llm.encode import KEPT, SharedTokenizer
from reelyard.llm.words import slices, small_batches
from reelyard.llm.work import attach, settle

_BUCKETS = 64


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, with_ids: bool = False, kept: int = KEPT) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) for every document.

    A document is its token ids and ``end_id``; only one longer than ``capacity`` is cut, into
    pieces of that length, of which the last may be shorter.  A null text is an empty one.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer, kept)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches):
        encode = shared.encoder().encode
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                    ids += end
                    for at in range(0, len(ids), step):
                        piece = ids[at : at + step]
                        rows.append((doc_id, at // step, at // 4, len(piece) // 4, zlib.crc32(piece), piece))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                count = len(names) if with_ids else len(names) - 1
                columns = list(zip(*rows))[:count]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names[:count])

    return small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with the number of sequences that use it.

    ``counts`` says how many pieces there are of each length from 1 to ``capacity``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.arange(capacity + 1)
    plan = []

    def longest() -> np.ndarray:
        """For each room the longest piece left that fits, 0 if none."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    fits = longest()
    while fits[capacity]:
        combination, room = [], capacity
        taken: list[int] = []
        while fits[room]:
            length = int(fits[room])
            combination.append(length)
            room -= length
            left[length] -= 1
            taken.append(length)
            if not left[length]:
                fits = longest()
        if room and len(combination) > 1:
            smallest, gap = combination[-1], room + combination[-1]
            first = lengths[1:gap][left[1:gap] > 0]
            second = fits[gap - first]
            second = np.where((second == first) & (left[first] < 2), fits[np.maximum(first - 1, 0)], second)
            both = np.where((second > 0) & (first + second <= gap), first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                combination[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
        for length in taken:
            left[length] += 1
        used = np.bincount(combination, minlength=capacity + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        plan.append((combination, times))
        fits = longest()
    return plan


def _numbered(pieces: DataFrame, order: list[str]) -> DataFrame:
    """``rank`` from 0 among the pieces of one length, however many there are."""
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(_BUCKETS)))
    sizes = spread.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order)) - 1
    return spread.withColumn("_within", within).join(starts, ["length", "_bucket"]).withColumn("_rank", F.col("_first") + F.col("_within")).drop("_bucket", "_within", "_first")


def pack_sequences(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; pieces in a sequence leave no gap.

    ``pieces`` has ``length`` between 1 and ``capacity`` and any other columns, which are kept.
    ``order`` names columns that tell pieces apart; pieces equal in all of them may swap places.
    An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    slots, used, sequences = [], dict.fromkeys(counts, 0), 0
    for combination, times in plan_sequences(counts, capacity):
        offset = 0
        for length in combination:
            slots.append((length, used[length], used[length] + times, sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    places = spark.createDataFrame(slots, "_length long, _from long, _to long, _sequence long, offset long")
    ranked = _numbered(pieces, order)
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    # The plan's size depends on the capacity, not on the number of pieces.
    return ranked.join(F.broadcast(places), here).select(
        *pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, with_ids: bool = False, kept: int = KEPT) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens.

    ``with_ids`` adds the token ids of each piece, packed as unsigned 32-bit integers.  Only the
    pieces' lengths are moved to find their places.  Workers remember the ids of ``kept`` chunks of text.
    """
    numbered = token_pieces(docs, tokenizer, end_id, capacity, with_ids, kept).withColumn("_number", F.monotonically_increasing_id())
    pieces = settle(numbered, "packing/pieces")
    places = settle(pack_sequences(pieces.select("_number", "length"), capacity, ["_number"]).drop("length"), "packing/places")
    return attach(pieces, places, ["_number"], "inner").drop("_number")
