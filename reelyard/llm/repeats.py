"""Removing passages that an earlier document already has, by sorting sampled suffixes.

A passage counts as repeated if a string of ``LENGTH`` bytes in it also starts in a document
with a smaller id.  Sorting the suffix at every byte of a corpus would move many times its
size.  Suffixes are therefore sampled by content: each string of ``LENGTH`` bytes is filed
under the place inside it where a hash of 16 bytes is smallest.  Equal strings have the same
place, and neighbouring strings mostly share theirs, so one sampled suffix stands for about
18 strings and nothing is missed.

1. The hashes at these places are counted.  Where a hash occurs once, nothing repeats.
2. Each other place sends the bytes around it to a bucket.  Buckets are ranges of the
   suffixes' leading bytes, split at sampled keys.  A bucket sorts its strings, first by their
   leading bytes and then, among equals, by the rest, and finds the smallest document that has
   each string.  A string's place decides its bucket, so equal strings always meet, and no
   run of equals lies across a boundary.
3. What was found becomes spans of bytes, and each document is cut once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.exchange import MESSAGE, answered, buckets_for, by_bucket, gathered, messages, new_slice
from reelyard.llm.words import mix, slices, small_batches
from reelyard.llm.work import attach, settle

LENGTH = 50
_GRAM = 16
_PLACES = LENGTH - _GRAM + 1
_POSITION = np.uint64((1 << 31) - 1)
_SAMPLED = 32
_SLICE_BYTES = 2 << 20
#: Strings that are sorted at once.
_SORTED = 500_000
_PRIME = [np.uint64(p) for p in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


class _Text:
    """Bytes of several documents end to end, with the sampled places of their strings."""

    def __init__(self, texts: list[bytes]) -> None:
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.data = b"".join(texts)
        size = len(self.data)
        self.words = np.ndarray((size,), "<u8", self.data + bytes(2 * LENGTH), 0, (1,)).copy()
        ahead = np.concatenate([self.words[8:], np.zeros(min(8, size), np.uint64)])
        self.grams = mix(self.words * _PRIME[0] + ahead * _PRIME[1])

    def strings(self) -> np.ndarray:
        """Start of every string of ``LENGTH`` bytes that lies within one document."""
        valid = np.ones(len(self.data), bool)
        for back in range(1, LENGTH):
            valid[np.maximum(self.ends - back, self.begins)[self.ends > self.begins]] = False
        return np.flatnonzero(valid)

    def hashes(self) -> np.ndarray:
        """A hash of the string of ``LENGTH`` bytes at each position up to the last whole one."""
        g, n = self.grams, max(0, len(self.data) - LENGTH + 1)
        return mix(sum(g[at : at + n] * p for at, p in zip((0, 16, 32, LENGTH - _GRAM), _PRIME)))

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sampled places, and the first and last start of the strings filed under each."""
        starts = self.strings()
        if not len(starts):
            return starts, starts, starts
        least = (self.grams & ~_POSITION) | np.arange(len(self.data), dtype=np.uint64)
        width = 1
        while 2 * width <= _PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (_PLACES - width)], least[_PLACES - width :])
        at = (least[starts] & _POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        last = np.concatenate([first[1:] - 1, [len(at) - 1]])
        return at[first], starts[first], starts[last]


def _texts(column: pa.Array) -> list[bytes]:
    return pc.cast(pc.fill_null(column, ""), pa.binary()).to_pylist()


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with an id; ``key`` tells rows with the same id but other texts apart."""
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("key"), "text")


def _count_places(docs: DataFrame, buckets: int) -> DataFrame:
    def ask(batches):
        for batch in batches:
            for part in slices(batch, limit=_SLICE_BYTES):
                text = _Text(_texts(part.column("text")))
                at, _, _ = text.places()
                grams = text.grams[at]
                bucket = (grams % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
                order, stretches = by_bucket(bucket)
                owned = np.diff(np.searchsorted(at, np.concatenate([text.begins, text.ends[-1:]])))
                sample = text.words[at[:: max(1, len(at) // _SAMPLED)]].byteswap()
                note = [part.column("doc_id").to_numpy(), part.column("key").to_numpy(), owned, bucket, sample]
                short = (grams[order] >> np.uint64(32)).astype(np.uint32)
                yield messages(new_slice(), note, [(b, [short[s]]) for b, s in stretches])

    return docs.mapInArrow(ask, MESSAGE)


def _occur_again(bodies: list[list[bytes]]) -> list[np.ndarray]:
    values = [np.frombuffer(b[0], np.uint32) for b in bodies]
    _, inverse, counts = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    return np.split(counts[inverse] > 1, np.cumsum([len(v) for v in values])[:-1])


def _shared_places(note: list[bytes], replies: dict[int, bytes], bucket_type: np.dtype) -> dict:
    ids, keys, owned, bucket = (np.frombuffer(b, t) for b, t in zip(note, (np.int64, np.int64, np.int64, bucket_type)))
    order, stretches = by_bucket(bucket)
    again = np.zeros(len(bucket), bool)
    for b, stretch in stretches:
        again[order[stretch]] = np.frombuffer(replies[b], bool)
    flags = np.split(again, np.cumsum(owned)[:-1])
    hit = [i for i, f in enumerate(flags) if f.any()]
    return {"doc_id": ids[hit], "key": keys[hit], "shared": pa.array([np.packbits(flags[i]).tobytes() for i in hit], pa.binary())}


def _packed(stretches: list[bytes]) -> bytes:
    """Stretches of bytes end to end, compressed: they are written once and moved once."""
    return pa.compress(b"".join(stretches), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, counts: bytes) -> bytes:
    """The stretches again; ``counts`` says how many strings start in each."""
    size = int(np.frombuffer(counts, np.uint8).sum(dtype=np.int64)) + len(counts) * (LENGTH - 1)
    return pa.decompress(packed, decompressed_size=size, codec="zstd", asbytes=True)


def _send_strings(docs: DataFrame, splitters: np.ndarray, buckets: int) -> DataFrame:
    # The sample gives some thousand ranges; a larger corpus splits each by the hash at the place.
    parts = max(1, buckets // (len(splitters) + 1))

    def ask(batches):
        for batch in batches:
            for part in slices(batch.sort_by("doc_id"), limit=_SLICE_BYTES):
                text = _Text(_texts(part.column("text")))
                at, first, last = text.places()
                owner = np.searchsorted(text.ends, at, side="right")
                flags = [np.unpackbits(np.frombuffer(f, np.uint8))[:n] for f, n in zip(part.column("shared").to_pylist(), np.bincount(owner, minlength=part.num_rows).tolist())]
                shared = np.concatenate(flags).astype(bool)
                at, first, last, owner = at[shared], first[shared], last[shared], owner[shared]
                ids, hashes = part.column("doc_id").to_numpy(), text.hashes()
                # The first and the last string cover everything between them.
                around = mix(hashes[first] * _PRIME[0] + hashes[last] * _PRIME[1] + (last - first).astype(np.uint64))
                _, one, which = np.unique(around, return_index=True, return_inverse=True)
                ranges = np.searchsorted(splitters, text.words[at[one]].byteswap(), side="right")
                order, stretches = by_bucket(ranges * parts + (text.grams[at[one]] % np.uint64(parts)).astype(np.int64))
                sent = one[order]
                number = np.empty(len(one), np.int32)
                number[order] = np.arange(len(one))
                begins, ends = first[sent].tolist(), (last[sent] + LENGTH).tolist()
                count, smallest = (last - first + 1).astype(np.uint8)[sent], ids[owner[sent]]
                share = (text.grams[at[sent]] >> np.uint64(40)).astype(np.uint8)
                bodies = [
                    (b, [_packed([text.data[x:y] for x, y in zip(begins[s], ends[s])]), count[s], smallest[s], share[s]]) for b, s in stretches
                ]
                note = [
                    ids, part.column("key").to_numpy(), owner.astype(np.int32), (first - text.begins[owner]).astype(np.int32),
                    number[which], smallest, count,
                ]
                yield messages(new_slice(), note, bodies)

    return docs.mapInArrow(ask, MESSAGE)


def _multikey_order(lead: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Order by ``lead``; only among its ties does ``rest`` decide."""
    order = np.argsort(lead)
    ranked = lead[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    tied = np.flatnonzero(same[1:] | same[:-1])
    group = np.cumsum(~same[:-1])[tied]
    order[tied] = order[tied][np.lexsort((rest[order[tied]], group))]
    return order


def _earlier_strings(bodies: list[list[bytes]]) -> list[np.ndarray]:
    """For each stretch of bytes its first and last string that a smaller document has (255: none)."""
    counts, docs, share = (np.concatenate([np.frombuffer(b[i], t) for b in bodies]) for i, t in ((1, np.uint8), (2, np.int64), (3, np.uint8)))
    counts, data = counts.astype(np.int64), np.frombuffer(b"".join(_unpacked(b[0], b[1]) for b in bodies), np.uint8)
    sizes = counts + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    found = np.empty((len(counts), 2), np.uint8)
    # Equal strings have equal places and so equal shares: one share at a time bounds the memory.
    turns = min(256, int(counts.sum()) // _SORTED + 1)
    for turn in range(turns):
        own = np.flatnonzero(share % turns == turn)
        if len(own):
            inner = np.arange(sizes[own].sum()) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
            found[own] = _earlier(data[np.repeat(begins[own], sizes[own]) + inner].tobytes(), counts[own], docs[own])
    return np.split(found, np.cumsum([len(b[1]) for b in bodies])[:-1])


def _earlier(data: bytes, counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    text = _Text([data])
    begins = np.cumsum(counts + LENGTH - 1) - counts - LENGTH + 1
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(begins, counts) + inner
    lead, rest, doc = text.words[start].byteswap(), text.hashes()[start], np.repeat(docs, counts)
    order = _multikey_order(lead, rest)
    new = np.flatnonzero(np.concatenate([[True], rest[order][1:] != rest[order][:-1]]))
    smallest = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.concatenate([new, [len(order)]])))
    earlier = np.zeros(len(order), bool)
    earlier[order] = smallest < doc[order]
    heads = np.cumsum(counts) - counts
    first = np.minimum.reduceat(np.where(earlier, inner, 255), heads)
    last = np.maximum.reduceat(np.where(earlier, inner, -1), heads)
    return np.stack([first, np.where(last < 0, 255, last)], 1).astype(np.uint8)


def _spans(note: list[bytes], replies: dict[int, bytes]) -> dict:
    kinds = (np.int64, np.int64, np.int32, np.int32, np.int32, np.int64, np.uint8)
    ids, keys, owner, begin, number, smallest, count = (np.frombuffer(b, t) for b, t in zip(note, kinds))
    found = np.frombuffer(b"".join(replies[b] for b in sorted(replies)), np.uint8).reshape(-1, 2)[number].astype(np.int64)
    copied = ids[owner] > smallest[number]  # an earlier document of the slice has all of it
    first, last = np.where(copied, 0, found[:, 0]), np.where(copied, count[number].astype(np.int64) - 1, found[:, 1])
    hit = first < 255
    owner, start, end = owner[hit], (begin + first)[hit], (begin + last + LENGTH)[hit]
    # Places come in order within a document, so a span goes on while starts stay within it.
    apart = np.ones(len(owner), bool)
    apart[1:] = (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
    heads = np.flatnonzero(apart)
    ends = np.maximum.reduceat(end, heads) if len(heads) else end
    docs, at = np.unique(owner[heads], return_index=True)
    pairs = np.stack([start[heads], ends], 1).astype(np.int64)
    return {"doc_id": ids[docs], "key": keys[docs], "spans": pa.array([p.tobytes() for p in np.split(pairs, at[1:])][: len(docs)], pa.binary())}


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, key, spans`` of the documents that repeat earlier ones.

    ``spans`` packs the start and end (64-bit integers) of every maximal run of bytes to
    remove; ``key`` is the hash of the text.
    """
    keyed, buckets = _keyed(small_batches(docs)), buckets_for(docs)
    counted = settle(_count_places(keyed, buckets), "repeats/places")
    use = partial(_shared_places, bucket_type=np.min_scalar_type(buckets))
    found = gathered(counted, answered(counted, _occur_again), "doc_id long, key long, shared binary", use)
    shared = settle(found.dropDuplicates(["doc_id", "key"]), "repeats/shared")
    # At most a thousand slices' samples, 32 keys each.
    sample = counted.where("bucket < 0").select(F.element_at("body", 5).alias("keys")).orderBy(F.xxhash64("keys")).limit(1000).collect()
    keys = np.sort(np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in sample] or [np.empty(0, np.uint64)]))
    splitters = np.unique(keys[len(keys) // buckets :: max(1, len(keys) // buckets)])
    sent = settle(_send_strings(attach(keyed, shared, ["doc_id", "key"], "inner"), splitters, buckets), "repeats/strings")
    found = gathered(sent, answered(sent, _earlier_strings), "doc_id long, key long, spans binary", _spans)
    return settle(found.dropDuplicates(["doc_id", "key"]), "repeats/spans")


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Add ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    A null text is an empty one.  A row without ``doc_id`` stays whole and removes nothing
    elsewhere; rows with the same id never remove from each other.  Other columns are kept.
    With ``as_text``, ``kept`` is text, without the characters that a cut went through.
    """
    spans = repeated_spans(docs).withColumnsRenamed({"doc_id": "_id", "key": "_key", "spans": "_spans"})
    rows = docs.withColumns({"_id": F.col("doc_id").cast("long"), "_key": F.xxhash64("text")})

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts, spans):
        import pandas as pd

        out = []
        for text, packed in zip(texts, spans):
            data = (text or "").encode()
            pairs = np.frombuffer(packed or b"", np.int64).reshape(-1, 2).tolist()
            edges = [0, *(x for pair in pairs for x in pair), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), len(data) - len(kept), len(pairs)))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = attach(rows, spans, ["_id", "_key"], "left")
    # Spark would cut once more for every filter on the result if it could take the function for a plain one.
    return joined.withColumn("_cut", cut.asNondeterministic()("text", "_spans")).select(*docs.columns, "_cut.*")
