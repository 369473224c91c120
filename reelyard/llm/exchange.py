"""Questions that slices of documents put to a distributed key space, and the answers.

Counting or comparing billions of small keys one row at a time is slow.  Here a slice of
documents packs its keys into one message per bucket of the key space, after dropping its
own repeats.  A bucket answers all its messages together, and each slice gathers its answers.
So a key that fills a third of the corpus reaches its bucket once per slice, not once per row.

Messages must be written (``settle``) before they are answered: a slice's number is only
fixed once its rows are stored.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.words import give_back

#: ``bucket`` is -1 for what a slice notes for itself; ``body`` holds packed arrays.
MESSAGE = "slice long, bucket int, body array<binary>"
_BUCKET_BYTES = 16 << 20


def buckets_for(docs: DataFrame) -> int:
    """Buckets in proportion to the bytes of text, so that each one fits a task."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(8, -(-size // _BUCKET_BYTES))


def new_slice() -> int:
    return secrets.randbits(62)


def messages(slice_no: int, note: list[np.ndarray | bytes], bodies: Iterable[tuple[int, list[np.ndarray | bytes]]]) -> pa.RecordBatch:
    """One slice's note to itself and its messages to buckets."""
    rows = [(-1, note), *bodies]
    packed = [[a if isinstance(a, bytes) else np.ascontiguousarray(a).tobytes() for a in body] for _, body in rows]
    return pa.RecordBatch.from_arrays(
        [pa.array([slice_no] * len(rows), pa.int64()), pa.array([b for b, _ in rows], pa.int32()), pa.array(packed, pa.list_(pa.binary()))],
        ["slice", "bucket", "body"],
    )


def by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts keys by bucket, and each present bucket's stretch of it."""
    order = np.argsort(buckets, kind="stable")
    present, first = np.unique(buckets[order], return_index=True)
    ends = [*first[1:].tolist(), len(order)]
    return order, [(b, slice(s, e)) for b, s, e in zip(present.tolist(), first.tolist(), ends)]


def answered(sent: DataFrame, answer: Callable[[list[list[bytes]]], list[np.ndarray]]) -> DataFrame:
    """``answer`` gets the bodies of all messages to one bucket and returns one array for each."""

    def run(table: pa.Table) -> pa.Table:
        replies = answer(table.column("body").to_pylist())
        give_back()
        return pa.table(
            {
                "slice": table.column("slice"),
                "bucket": table.column("bucket"),
                "body": pa.array([[np.ascontiguousarray(r).tobytes()] for r in replies], pa.list_(pa.binary())),
            }
        )

    return sent.where("bucket >= 0").groupBy("bucket").applyInArrow(run, MESSAGE)


def gathered(sent: DataFrame, replies: DataFrame, schema: str, use: Callable[[list[bytes], dict[int, bytes]], dict]) -> DataFrame:
    """``use`` gets a slice's note and its answers by bucket, and returns columns of ``schema``."""

    def run(table: pa.Table) -> pa.Table:
        bodies = dict(zip(table.column("bucket").to_pylist(), table.column("body").to_pylist()))
        note = bodies.pop(-1)
        give_back()
        return pa.table(use(note, {bucket: body[0] for bucket, body in bodies.items()}))

    return sent.where("bucket < 0").unionByName(replies).groupBy("slice").applyInArrow(run, schema)
