"""Token-id files: documents as frequency-ranked ids in a byte-aligned variable-length coding.

A file holds blocks of neighbouring documents.  In each block the most frequent id gets
number 0, the next one 1, and so on; most numbers then fit one byte.  Lengths stand apart from
the data: a control byte has two bits for each of four numbers (0 to 3 for one to four bytes),
so numpy decodes a whole block by table lookup, without a loop over ids.

Blocks are the rows of Parquet files, written by Spark's own writer: its commit protocol keeps
lost or repeated tasks from leaving half a file, and any store that Spark reads will do.

| column | content |
| --- | --- |
| ``part``, ``block`` | position of the block; files are in ascending ``doc_id`` order |
| ``before`` | ids in earlier blocks of the part |
| ``doc_ids``, ``lengths`` | the documents and how many ids each has |
| ``ranked`` | ids by frequency, unsigned 32-bit |
| ``control``, ``data`` | the coded numbers |
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelyard.llm.encode import SharedTokenizer
from reelyard.llm.words import slices, small_batches

SCHEMA = (
    "part int, block int, before long, doc_ids array<long>, lengths array<long>, ranked binary, control binary, data binary"
)
_BYTES = np.arange(4)
#: For each control byte, which of the 16 bytes of four numbers are stored.
_STORED = (_BYTES <= ((np.arange(256)[:, None] >> (2 * _BYTES)) & 3)[:, :, None]).reshape(256, 16)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    size = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (size.reshape(-1, 4) << (2 * _BYTES).astype(np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers of a coded block."""
    stored = _STORED[np.frombuffer(control, np.uint8)]
    raw = np.zeros(stored.shape, np.uint8)
    raw[stored] = np.frombuffer(data, np.uint8)
    return raw.reshape(-1).view("<u4")[:count]


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ids by frequency, and the ids' places in that order as control and data bytes."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    place = np.zeros(len(counts), np.uint32)
    place[ranked] = np.arange(len(ranked))
    return ranked.astype("<u4").tobytes(), *encode_numbers(place[ids])


def decode_ids(ranked: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(ranked, "<u4")[decode_numbers(control, data, count)]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each and write the files to the new folder ``path``.

    Documents are in ascending ``doc_id`` order, null ids first; rows that share an id are
    ordered by the hash of their text.  A null text is an empty one.
    """
    shared = SharedTokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches):
        encode, part, number, before = shared.encoder().encode, TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece in slices(batch):
                texts = [ids + end for ids in encode(piece.column("text").to_pylist())]
                lengths = [len(t) // 4 for t in texts]
                row = [part, number, before, piece.column("doc_id").to_pylist(), lengths, *encode_ids(np.frombuffer(b"".join(texts), "<u4"))]
                types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
                names = ["part", "block", "before", "doc_ids", "lengths", "ranked", "control", "data"]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)
                number, before = number + 1, before + sum(lengths)

    order = ["doc_id", "_hash"]
    rows = small_batches(docs).select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_hash"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_hash")
    ordered.mapInArrow(blocks, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document; ``start`` counts the ids of all earlier ones.

    ``ids`` packs unsigned 32-bit little-endian integers.
    """
    stored = spark.read.schema(SCHEMA).parquet(path)
    totals = stored.groupBy("part").agg(F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    firsts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = decode_ids(row["ranked"], row["control"], row["data"], int(ends[-1]))
                texts = [a.tobytes() for a in np.split(ids, ends[:-1])]
                starts = row["first"] + row["before"] + ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"]
                )

    return stored.join(F.broadcast(firsts), "part").mapInArrow(documents, "doc_id long, start long, ids binary")


@F.pandas_udf(LongType())
def ids_crc32(ids):
    """Unsigned CRC-32 of packed ids."""
    return ids.map(zlib.crc32)
