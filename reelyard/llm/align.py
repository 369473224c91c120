"""Which tokens of one tokenizer stand for which tokens of another, over whole texts.

Both tokenizers cut the same bytes.  Where both have a cut, the text falls into parts that can be
aligned on their own.  So each text is divided at a shared cut near its middle, which is looked for by
bisection among the other tokenizer's cuts, and so are both halves, until a part has no shared cut
inside; such a part is a group.  All parts of a slice of documents are divided at the same time.

The last tokens of a group end together and are linked.  How often a pair is linked in the whole
corpus tells lasting correspondences from chance ones.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.encode import SharedTokenizer
from reelyard.llm.words import slices, small_batches
from reelyard.llm.work import attach, settle

_KEPT, _LONGEST_KEPT = 400_000, 64
_SECOND = 1 << 32
SCHEMA = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<pair:long,times:int>>"
)


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer, by id.

    Its vocabulary writes each byte as a letter: printable Latin-1 signs stand for themselves, all other
    bytes, in order, for the letters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return tokens


class PieceEncoder(dict):
    """Encodes texts with a sentence-piece model; holds the ids of known words.

    No piece reaches from a word over the blank behind it, so words are encoded one by one, each with
    the blanks before it.  A model that has such pieces gets whole texts.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        apart = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self._words = re.compile(r" +[^ ]*" if apart else r"(?s).+")
        # The model puts a blank before each text itself, but not before an empty one.
        self._blank = np.array([self._model.piece_to_id("▁")], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._model.encode(word[1:]), "<u4").tobytes() if word != " " else self._blank
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= _KEPT:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text that starts with a blank."""
        return b"".join(map(self.__getitem__, self._words.findall(text)))


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Numbers of the tokens of A that end groups, in order.

    ``ends_a`` and ``ends_b`` are ascending byte offsets.  Tokens ``first`` to ``last`` (exclusive) of A are
    a text, which ends where a token of B ends too.
    """
    shared = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
    ends, low, high = [last - 1], first, last - 1  # the cuts inside a part are those of tokens low to high (exclusive)
    while len(low):
        middle = (low + high) // 2
        cut, step = np.where((high > low) & shared[middle], middle, -1), 1
        left = np.flatnonzero((cut < 0) & (high - low > 1))
        while len(left):
            for at in (middle[left] - step, middle[left] + step):
                near = (at >= low[left]) & (at < high[left])
                near[near] = shared[at[near]]
                cut[left[near]] = at[near]
            step += 1
            left = left[(cut[left] < 0) & (middle[left] - step >= low[left])]
        split = cut >= 0
        ends.append(cut[split])
        low = np.stack([low[split], cut[split] + 1], 1).ravel()
        high = np.stack([cut[split], high[split]], 1).ravel()
    return np.sort(np.concatenate(ends))


class _Vocabulary:
    """Token bytes and written ids, for all tokens of a slice at once."""

    def __init__(self, tokens: list[bytes], inner: str, outer: str) -> None:
        self.tokens, self.sizes = pa.array(tokens, pa.large_binary()), np.array([len(t) for t in tokens])
        self.written = [f"{i}{mark}" for mark in (inner, outer) for i in range(len(tokens))]

    def spells(self, ids: list[np.ndarray], texts: list[bytes]) -> list[bool]:
        joined = self.tokens.take(pa.array(np.concatenate(ids))) if ids else self.tokens[:0]
        size = np.concatenate([[0], np.cumsum(self.sizes[np.concatenate(ids)])])[np.cumsum([0, *map(len, ids)])] if ids else np.zeros(1, int)
        data = joined.buffers()[2].to_pybytes() if len(joined) else b""
        return [len(t) == e - s and data[s:e] == t for t, s, e in zip(texts, size[:-1].tolist(), size[1:].tolist())]


def _aligned(ids_a: list[np.ndarray], ids_b: list[np.ndarray], a: _Vocabulary, b: _Vocabulary, written: pa.Array) -> tuple:
    """For texts with tokens: the number of groups of each, their written form, and the linked pairs in order."""
    count_a, count_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
    last_a, last_b = np.cumsum(count_a), np.cumsum(count_b)
    flat_a, flat_b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
    ends_a, ends_b = np.cumsum(a.sizes[flat_a]), np.cumsum(b.sizes[flat_b])
    group_a = shared_ends(ends_a, ends_b, last_a - count_a, last_a)
    group_b = np.searchsorted(ends_b, ends_a[group_a])
    text = np.searchsorted(last_a, group_a, side="right")

    # A group's tokens of A are written before its tokens of B.
    size_a, size_b = np.diff(group_a, prepend=-1), np.diff(group_b, prepend=-1)
    order = np.empty(len(flat_a) + len(flat_b), np.int64)
    mark_a, mark_b = np.zeros(len(flat_a), np.int64), np.zeros(len(flat_b), np.int64)
    mark_a[group_a], mark_b[group_b] = len(a.sizes), len(b.sizes)
    order[np.arange(len(flat_a)) + np.repeat(group_b + 1 - size_b, size_a)] = flat_a + mark_a
    order[np.arange(len(flat_b)) + np.repeat(group_a + 1, size_b)] = flat_b + mark_b + 2 * len(a.sizes)
    joined = written.take(pa.array(order))
    places = np.frombuffer(joined.buffers()[1], np.int64)[np.concatenate([[0], last_a + last_b])]
    data = joined.buffers()[2].to_pybytes()
    groups = [data[s : e - 1].decode() for s, e in zip(places[:-1].tolist(), places[1:].tolist())]

    return np.bincount(text, minlength=len(ids_a)), groups, flat_a[group_a] * _SECOND + flat_b[group_b]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How tokenizer A (byte level) and B (sentence pieces) cut every text, with a blank before it.

    Returns ``row, doc_id, n_a, n_b, n_groups, n_links, groups, links`` for each row of ``docs`` (``doc_id, text``):
    the tokens of each, the groups as ``a1,a2|b1;a3|b2,b3`` with ids in order, and each linked pair with the
    number of its links; a pair is A's id times 2**32 plus B's.  ``row`` numbers the rows, but only once they
    are written.  Null and empty texts have no tokens, nor do texts that the tokens don't spell exactly.
    """
    spark = docs.sparkSession
    shared = SharedTokenizer(spark, byte_level_file, _KEPT, plain=True)
    with open(piece_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def align(batches):
        encode, pieces = shared.encoder().encode, PieceEncoder(model.value)
        a, b = _Vocabulary(byte_level_tokens(shared.definition), ",", "|"), _Vocabulary(pieces.tokens, ",", ";")
        written = pa.array(a.written + b.written, pa.large_string())
        for batch in batches:
            for part in slices(batch):
                texts = [f" {text}" if text else "" for text in part.column("text").to_pylist()]
                data = [text.encode() for text in texts]
                ids_a = [np.frombuffer(ids, "<u4") for ids in encode(texts)]
                ids_b = [np.frombuffer(pieces.encode(text), "<u4") for text in texts]
                spelt = np.array([len(t) > 0 and x and y for t, x, y in zip(data, a.spells(ids_a, data), b.spells(ids_b, data))])
                n_a, n_b = (np.array([len(i) for i in ids]) * spelt for ids in (ids_a, ids_b))
                count, groups, pairs = np.zeros(len(texts), np.int64), np.full(len(texts), "", object), np.empty(0, np.int64)
                if spelt.any():
                    used = np.flatnonzero(spelt).tolist()
                    count[used], groups[used], pairs = _aligned([ids_a[i] for i in used], [ids_b[i] for i in used], a, b, written)
                each, number = np.unique(pairs, return_inverse=True)
                linked, times = np.unique(np.repeat(np.arange(len(texts)), count) * len(each) + number, return_counts=True)
                text, pair = np.divmod(linked, max(len(each), 1))
                links = pa.StructArray.from_arrays([pa.array(each[pair]), pa.array(times, pa.int32())], ["pair", "times"])
                places = np.searchsorted(text, np.arange(len(texts) + 1))
                columns = [part.column("row"), part.column("doc_id"), *map(pa.array, (n_a, n_b, count, count))]
                columns += [pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(places, pa.int32()), links)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    numbered = small_batches(docs).select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(align, SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: links of each pair in the whole corpus; ``best`` if no pair of its B id has more."""
    links = aligned.select(F.explode("links").alias("link"))
    counts = settle(links.groupBy(F.col("link.pair").alias("pair")).agg(F.sum("link.times").alias("count")), "alignment/pairs")
    second = F.col("pair") % _SECOND
    most = counts.groupBy(second.alias("b")).agg(F.max("count").alias("most"))
    return counts.withColumn("b", second).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """Adds to each row ``n_best``, its links with the best pair of their B id, and ``count_sum`` over its links.

    ``aligned`` is a written table of ``align_tokens``; ``row`` and ``links`` are left out.
    """
    counts = settle(pair_counts(aligned), "alignment/counts")
    each = attach(aligned.select("row", F.explode("links").alias("link")).select("row", "link.pair", "link.times"), counts, ["pair"], "inner")
    support = each.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    rows = aligned.drop("links").join(support, "row", "left").drop("row")
    return rows.withColumns({name: F.coalesce(name, F.lit(0)).cast("long") for name in ("n_best", "count_sum")})
