"""Periodic runs, token alignment and sharding on small made-up documents, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelyard.llm.align import align_tokens, byte_level_tokens, link_support
from reelyard.llm.jobs import run_digests
from reelyard.llm.periodic import periodic_runs
from reelyard.llm.sharding import deal_into_shards, place
from reelyard.llm.work import settle

# The last columns have the names that the operators use themselves.
SCHEMA = "doc_id long, text string, row long, runs string, size double, shard int, grp string, words int, links int, part string"


def frame(spark, texts):
    rows = [(doc_id, text, 1, "x", 0.5, 7, "y", 3, 2, "z") for doc_id, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def looping(draw):
    """Words with stretches that repeat, some inside others."""
    kinds, size = draw.choice([1, 2, 3, 20, 500]), draw.choice([1, 11, 12, 13, 40, 200, 500])
    words = [f"w{draw.randrange(kinds)}" for _ in range(size)]
    for _ in range(draw.randrange(4)):
        start = draw.randrange(size)
        period, end = 1 + draw.randrange((size - start) // 2 + 1), draw.randint(start, size)
        words[start:end] = [words[start + i % period] for i in range(end - start)]
    return draw.choice([" ", "\n", " \t "]).join(words)


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - at >= lag and end - at + lag >= 12:
                found.setdefault((at - lag, end), lag)
            at = end + 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def test_runs_match_every_lag(spark):
    draw = random.Random(5)
    texts = [(i, looping(draw)) for i in range(150)]
    texts += [(200, None), (201, ""), (202, " \n "), (None, "a " * 12), (203, "A a " * 6), (203, "b " * 11), (204, "ü x " * 30), (205, "a b " * 40_000)]
    expected = []
    for doc_id, text in texts[:-1]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in repeats)))
    expected.append((205, [(0, 80_000, 2)], "a b"))
    docs = frame(spark, texts)
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    for r in run_digests(docs).collect():
        if r.doc_id not in (None, 203):
            runs, left = next((runs, left) for doc_id, runs, left in expected if doc_id == r.doc_id)
            best = min(runs, key=lambda run: (-run[1], run[0], run[2])) if runs else (None,) * 3
            assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
            assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
            assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
            assert r.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert periodic_runs(frame(spark, [])).count() == 0


ODD_TEXTS = [
    None, "", " ", "   ", "a", " a  b  ", "▁x y", "<|endoftext|> </s> a<s>", "ﬁ é 日本語テキスト\n\n\tx 😀😀 é", "x y\x00z",
    "don't '''s 1234567 !!! a,b.", "tie tie tie", "tie tie tie", "日本語" * 300, "The thing of the things, the Thing.",
]


def test_alignment_matches_shared_byte_offsets(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    with open(a_file, encoding="utf-8") as file:
        a_bytes = byte_level_tokens(file.read())
    draw = random.Random(2)
    texts = [*enumerate(ODD_TEXTS), (3, "an id twice"), (None, "no id")]
    texts += [(100 + i, " ".join("".join(draw.choice("aeiouthsnß.") for _ in range(draw.randint(1, 9))) for _ in range(60))) for i in range(20)]

    def ends(tokens):
        found, at = {}, 0
        for i, token in enumerate(tokens):
            at += len(token)
            found[at] = i
        return found

    rows, counts = [], collections.Counter()
    for doc_id, text in texts:
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        spelt = text and b"".join(a_bytes[i] for i in ids_a) == b"".join(bytes_b) == f" {text}".encode()
        if not spelt:
            ids_a, ids_b, bytes_b = [], [], []
        ends_a, ends_b = ends([a_bytes[i] for i in ids_a]), ends(bytes_b)
        groups, links, from_a, from_b = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            to_a, to_b = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[from_a:to_a])) + "|" + ",".join(map(str, ids_b[from_b:to_b])))
            links.append((ids_a[to_a - 1], ids_b[to_b - 1]))
            from_a, from_b = to_a, to_b
        counts.update(links)
        rows.append((doc_id, len(ids_a), len(ids_b), len(groups), len(links), ";".join(groups), links))
    most = collections.Counter()
    for (_, second), count in counts.items():
        most[second] = max(most[second], count)
    expected = [(*row, sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links)) for *row, links in rows]
    aligned = settle(align_tokens(frame(spark, texts), a_file, b_file), "test/alignment")
    got = [tuple(r) for r in link_support(aligned).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(row[1] == 0 for row in expected) == 3  # null, empty and the text with a blank's sign
    nothing = settle(align_tokens(frame(spark, []), a_file, b_file), "test/alignment")
    assert link_support(nothing).count() == 0


def check_shards(texts, rows, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in texts
    )
    slots = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = collections.Counter()
    for r in rows:
        sizes[r.shard] += r.size
    return [sizes[s] for s in range(shards)]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    draw = random.Random(4)
    texts = [(i, "ä" * draw.choice([0, 5, 40, 300, 2000])) for i in range(10)]
    texts += [(10 + i, "".join(draw.choice("abc ß") for _ in range(draw.randint(1, 900)))) for i in range(1500)]
    texts += [(2000 + i, texts[20 + i % 60][1]) for i in range(200)] + [(3000, None), (3001, None), (3002, "")]
    rows = deal_into_shards(frame(spark, texts), 8).collect()
    sizes = check_shards(texts, rows, 8)
    assert max(sizes) <= 1.01 * min(sizes)
    text, home = dict(texts), collections.defaultdict(set)
    for r in rows:
        home[text[r.doc_id]].add(r.shard)
    assert {len(shards) for shards in home.values()} == {1}


def test_a_group_larger_than_a_shard_is_cut(spark):
    texts = [(i, "the same text again") for i in range(3000)] + [(5000 + i, f"text {i} " * 3) for i in range(3000)]
    sizes = check_shards(texts, deal_into_shards(frame(spark, texts), 8).collect(), 8)
    assert max(sizes) <= 1.1 * min(sizes)


@pytest.mark.parametrize("texts", [[], [(1, None)], [(1, "x"), (2, "x")]])
def test_few_documents_fill_few_shards(spark, texts):
    check_shards(texts, deal_into_shards(frame(spark, texts), 40).collect(), 40)


def test_large_vectors_go_where_they_are_lacking():
    vectors = np.array([[0.75, 0.125], [0.125, 0.75], [0.125, 0.75], [0.75, 0.125]])
    placed = place(vectors, 2)
    assert [vectors[placed == s].sum(0).tolist() for s in (0, 1)] == [[0.875, 0.875]] * 2
