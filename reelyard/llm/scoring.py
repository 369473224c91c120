"""Language-model scores of whole texts.

A text is its lower-cased words, then one end token.  The model knows how often the training
texts have each word, and each word after each other word.  A word's probability after another
is the share of its pair, smoothed with the word's own frequency.

Every distinct word and pair belongs to the bucket of its hash.  Each slice of documents sends a
bucket those that it has, with their counts in the training texts, so a bucket knows the whole
counts.  Words are counted exactly.  Counts of pairs go into a segment of a log-frequency Bloom
filter: a count is rounded to a level on a logarithmic scale, and the pair is entered once for
each level up to it; asking level after level until one is missing gives the count back.  A
segment is sized by what its bucket counted, and there are as many segments as the corpus needs.
A task holds one segment at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.exchange import MESSAGE, answered, buckets_for, gathered, messages, new_slice
from reelyard.llm.words import mix, slices, small_batches
from reelyard.llm.work import settle

#: How many observations a word's own frequency is worth beside the counts of its pairs.
STRENGTH = 1000.0
_STEP = math.log(1.2)
_PROBES = 6
_BITS_PER_ENTRY = 16
_SLICE_BYTES = 4 << 20
_END = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LogFrequencyFilter:
    """Rounded counts of numbered n-grams; never too low, and seldom too high."""

    bits: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> LogFrequencyFilter:
        levels = 1 + np.rint(np.log(counts) / _STEP).astype(np.int64)
        bits = np.zeros((1 << max(10, math.ceil(math.log2(_BITS_PER_ENTRY * max(1, levels.sum()))))) // 8, np.uint8)
        for level in range(int(levels.max(initial=0))):
            for places in cls._places(grams[levels > level], level, 8 * len(bits)):
                np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        return cls(bits)

    @staticmethod
    def _places(grams: np.ndarray, level: int, size: int):
        key = mix(grams.astype(np.uint64) * np.uint64(1024) + np.uint64(level + 1))
        for probe in range(_PROBES):
            yield mix(key + np.uint64(probe)) & np.uint64(size - 1)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram's count, 0 if it is missing, by one membership probe for each level."""
        found, asked, level = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
        while len(asked):
            held = np.ones(len(asked), bool)
            for places in self._places(grams[asked], level, 8 * len(self.bits)):
                held &= (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
            asked, level = asked[held], level + 1
            found[asked] = level
        return found

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return count_of(self.levels(grams))


def count_of(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for."""
    return np.where(levels > 0, np.exp((levels.astype(float) - 1) * _STEP), 0.0)


@dataclass
class _Slice:
    """Tokens of some documents: hashes of the distinct ones, and for each token its hash and document."""

    hashes: np.ndarray
    token: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Slice:
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
        flat = lists.flatten()
        filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[filled]
        encoded = flat.filter(pa.array(filled)).dictionary_encode()
        words = pd.util.hash_array(encoded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        ends = np.searchsorted(owner, np.arange(len(lists)), side="right")
        token = np.insert(encoded.indices.to_numpy().astype(np.int64), ends, len(words))
        return cls(np.append(words.astype(np.uint64), _END), token, np.insert(owner, ends, np.arange(len(lists))))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _pairs(self.token, len(self.hashes))


def _pairs(token: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of each distinct pair, and the pair that each token ends.

    The end token is the last word; a text begins after an end.
    """
    before = np.concatenate([[words - 1], token[:-1]])
    pairs, inverse = np.unique(before * words + token, return_inverse=True)
    return pairs // words, pairs % words, inverse


def _pair_buckets(first: np.ndarray, second: np.ndarray, buckets: int) -> np.ndarray:
    """A pair's bucket follows from those of its words, so a slice need not keep their hashes."""
    mixed = mix(first.astype(np.uint64) * np.uint64(buckets) + second.astype(np.uint64))
    return (mixed % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def _dealt(place: np.ndarray, buckets: int) -> tuple[np.ndarray, list[int]]:
    """The order that sorts by bucket, and where each bucket begins in it."""
    return np.argsort(place, kind="stable"), [0, *np.cumsum(np.bincount(place, minlength=buckets)).tolist()]


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all their lowest bytes first: the higher ones are mostly alike."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T.tobytes() if len(numbers) else b""
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], decompressed_size=int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _send(docs: DataFrame, buckets: int) -> DataFrame:
    def ask(batches):
        for batch in batches:
            for part in slices(batch, limit=_SLICE_BYTES):
                own = _Slice.of(part.column("text"))
                held = part.column("held_out").to_numpy(zero_copy_only=False)
                learned = ~held[own.owner]
                first, second, inverse = own.pairs()
                place = (own.hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
                word_order, word_at = _dealt(place, buckets)
                pair_order, pair_at = _dealt(_pair_buckets(place[first], place[second], buckets), buckets)
                # Inside a bucket 32 bits tell pairs apart far better than the filter does.
                pairs = (mix(own.hashes[first] * _END + own.hashes[second]) >> np.uint64(32)).astype(np.uint32)[pair_order]
                pair_seen = np.bincount(inverse[learned], minlength=len(first)).astype(np.uint32)[pair_order]
                words = own.hashes[word_order]
                word_seen = np.bincount(own.token[learned], minlength=len(words)).astype(np.uint32)[word_order]
                bodies = []
                for bucket in range(buckets):
                    w, p = slice(*word_at[bucket : bucket + 2]), slice(*pair_at[bucket : bucket + 2])
                    if w.start < w.stop or p.start < p.stop:
                        bodies.append((bucket, [words[w], _packed(word_seen[w]), pairs[p], _packed(pair_seen[p])]))
                ids = part.column("doc_id")
                note = [ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), held]
                yield messages(new_slice(), [*note, _packed(own.token.astype(np.uint32)), _packed(place.astype(np.uint32))], bodies)

    return docs.mapInArrow(ask, MESSAGE)


def _summed(keys: list[np.ndarray], seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their whole counts, and the place of every key among them."""
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(inverse, np.concatenate(seen), minlength=len(distinct)), inverse


def _counts(bodies: list[list[bytes]]) -> list[np.ndarray]:
    """Exact counts of each message's words and levels of its pairs.

    The first reply begins with the bucket's distinct words and tokens in the training texts, the
    others with zeros.
    """
    words, pairs = [np.frombuffer(b[0], np.uint64) for b in bodies], [np.frombuffer(b[2], np.uint32) for b in bodies]
    _, counts, word = _summed(words, [_unpacked(b[1], np.uint32) for b in bodies])
    distinct, pair_counts, pair = _summed(pairs, [_unpacked(b[3], np.uint32) for b in bodies])
    seen = pair_counts > 0
    levels = LogFrequencyFilter.of(distinct[seen], pair_counts[seen]).levels(distinct)
    out, w, p = [], 0, 0
    for own_words, own_pairs in zip(words, pairs):
        totals = [0, 0] if out else [np.count_nonzero(counts), counts.sum()]
        known = counts[word[w : w + len(own_words)]].astype(np.uint64)
        parts = [np.array(totals, ">i8").tobytes(), len(own_words).to_bytes(8, "little")]
        found = _packed(np.concatenate([known.view(np.uint8).reshape(-1, 8).T.ravel(), levels[pair[p : p + len(own_pairs)]]]))
        out.append(np.frombuffer(b"".join([*parts, found]), np.uint8))
        w, p = w + len(own_words), p + len(own_pairs)
    return out


def _read(reply: bytes) -> tuple[np.ndarray, np.ndarray]:
    size, found = 8 * int.from_bytes(reply[16:24], "little"), _unpacked(reply[24:], np.uint8)
    return np.ascontiguousarray(found[:size].reshape(8, -1).T).view(np.uint64).ravel().astype(float), found[size:]


def _scores(note: list[bytes], replies: dict[int, bytes], buckets: int, total: int, distinct: int) -> dict:
    ids, valid, held = (np.frombuffer(b, t) for b, t in zip(note, (np.int64, bool, bool)))
    token, place = _unpacked(note[3], np.uint32).astype(np.int64), _unpacked(note[4], np.uint32)
    first, second, inverse = _pairs(token, len(place))
    found = [_read(replies[bucket]) for bucket in sorted(replies)]
    counts, levels = np.empty(len(place)), np.empty(len(first), np.uint8)
    counts[np.argsort(place, kind="stable")] = np.concatenate([f[0] for f in found])
    levels[np.argsort(_pair_buckets(place[first], place[second], buckets), kind="stable")] = np.concatenate([f[1] for f in found])
    single = (counts + 1) / (total + distinct + 1)
    together = np.minimum(count_of(levels), np.minimum(counts[first], counts[second]))
    after = np.log10((together + STRENGTH * single[second]) / (counts[first] + STRENGTH))
    ends = token == len(place) - 1
    owner = np.cumsum(ends) - ends
    sums = [np.bincount(owner, v, minlength=len(ids)) for v in (None, counts[token] > 0, np.log10(single)[token], after[inverse])]
    return {
        "doc_id": pa.array(ids, mask=~valid), "held_out": held, "n_tokens": sums[0], "n_known": np.rint(sums[1]).astype(np.int64),
        "train_tokens": np.full(len(ids), total), "base_score": sums[2], "score": sums[3],
    }


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from the rows where that is
    false.  ``score`` is the model's log10 probability of the text, ``base_score`` that of its
    single words with one added to every count.  ``n_known`` counts tokens that the training texts
    have.  A null text is empty and consists of its end.  Without training texts no word is known.
    """
    rows = small_batches(docs).select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    buckets = buckets_for(rows)
    sent = settle(_send(rows, buckets), "scoring/counts")
    replies = settle(answered(sent, _counts), "scoring/replies")

    def stated(start: int):
        return F.sum(F.conv(F.hex(F.substring(F.col("body")[0], start, 8)), 16, 10).cast("long"))

    distinct, total = (n or 0 for n in replies.agg(stated(1), stated(9)).first())
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return gathered(sent, replies, schema, lambda note, found: _scores(note, found, buckets, total, distinct))
