"""Text operators on small made-up documents, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeated_passages, drop_near_copies, keep_good_texts, mix_to_weights
from reelyard.llm import repeats
from reelyard.llm.encode import ChunkEncoder
from reelyard.llm.licences import HINTS, SENTENCES, scan_licences
from reelyard.llm.mixing import taken_words
from reelyard.llm.near_dup import near_duplicates
from reelyard.llm.packing import pack_documents, plan_sequences
from reelyard.llm.quality import fit_quality, score_quality
from reelyard.llm.repeats import remove_repeats
from reelyard.llm.scoring import LogFrequencyFilter, score_texts
from reelyard.llm.token_files import decode_numbers, encode_numbers, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, source string, score double, node long, spans string"
DRAW = random.Random(3)
VOCABULARY = ["".join(DRAW.choice("abcdeéß") for _ in range(DRAW.randint(2, 8))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(DRAW.choice(VOCABULARY) for _ in range(words))


def made_up() -> list[tuple]:
    """Copies, near-copies, a shared passage, and odd texts; the last columns have clashing names."""
    base, passage = prose(120), prose(30)
    texts = [base, base, base + " end", "x " + base, passage + " " + prose(40), prose(50) + " " + passage, None, "", " \t\n", "One two", "one TWO", prose(9000)]
    texts += [prose(DRAW.randint(1, 80)) for _ in range(25)]
    return [(i, t, [None, "a", "b", "ü"][i % 4], 0.5, 1, "x") for i, t in enumerate(texts)]


ROWS = made_up()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for row in ROWS:
        w = words(row[1])
        sets[row[0]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if c == old else c for d, c in label.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_a_large_group_of_copies_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("reelyard.llm.near_dup.BLOCK", 8)
    base = prose(200).split()
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


@pytest.mark.parametrize("buckets", [8, 70_000])
def test_repeats_match_every_string_of_fifty_bytes(docs, empty, monkeypatch, buckets):
    monkeypatch.setattr(repeats, "buckets_for", lambda docs: buckets)
    seen, expected = {}, {}
    for doc_id, text, *_ in ROWS:
        data = (text or "").encode()
        marks = [False] * len(data)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], doc_id) < doc_id:
                marks[i : i + 50] = [True] * 50
        kept = bytes(b for b, gone in zip(data, marks) if not gone)
        runs = sum(gone and not before for gone, before in zip(marks, [False, *marks]))
        expected[doc_id] = (len(data), sum(marks), runs, kept)
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    assert got == expected
    assert remove_repeats(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    rows = taken_words(docs, block=16).collect()
    assert len(rows) == len(ROWS)
    by_source = collections.defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["size"] == len(words(ROWS[r["doc_id"]][1]))
        by_source[r["source"]] += r["taken"]
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    total, left = sum(s for _, s in targets.values()), dict(zip(["a", "b", "ü", None], (5, 2, 1, 5)))
    expected, rest = {}, total
    while left:  # give by weight, and set aside whoever gets more than three times its size
        share = rest / sum(left.values())
        above = [s for s in left if share * left[s] > 3 * targets[s][1]]
        for s in above or list(left):
            expected[s] = 3 * targets[s][1] if above else share * left[s]
            del left[s]
        rest = total - sum(expected.values())
    for source, target in expected.items():
        assert targets[source][0] == pytest.approx(target)
        assert abs(by_source[source] - target) <= 1
    assert sorted(map(str, taken_words(docs, block=16).collect())) == sorted(map(str, rows))
    assert taken_words(empty).count() == 0


def test_documents_without_an_id_stay_in_the_mix(spark):
    rows = [(None if i % 4 == 0 else i, prose(20 + i), "a") for i in range(40)] + [(None, "one and the same", "a")] * 3
    mixed = mix_to_weights(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert sorted(map(str, map(tuple, mixed.collect()))) == sorted(map(str, rows))


def test_scores_match_counts_and_beat_single_words(docs, empty):
    held = docs.withColumn("held_out", F.col("doc_id") % 5 == 2)
    counts = collections.Counter(w for r in ROWS if r[0] % 5 != 2 for w in [*words(r[1]), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(held).collect():
        tokens = [*words(ROWS[r["doc_id"]][1]), "\n"]
        assert (r["n_tokens"], r["train_tokens"]) == (len(tokens), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r["score"] < 0
    assert score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_pairs_of_rare_words_count(spark):
    # Made up: 3,000 rare words with one follower each, texts with the followers exchanged, and 1,100 common words.
    pairs = [f"first{i} second{i}" for i in range(3000)]
    exchanged = [f"first{i} second{(i + 1) % 3000}" for i in range(3000)]
    rows = [(i, " ".join(pairs[i % 30 :: 30]), False) for i in range(120)]
    rows += [(2000 + i, " ".join(f"common{k}" for k in range(1100)), False) for i in range(9)]
    rows += [(1000, " ".join(pairs[::30]), True), (1001, " ".join(exchanged[::30]), True)]
    got = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[1000]["base_score"] == pytest.approx(got[1001]["base_score"])
    assert got[1000]["score"] > got[1001]["score"] + 50


def test_filter_returns_counts_within_a_level():
    grams, counts = np.arange(5000), np.random.default_rng(1).integers(1, 10_000, 5000)
    held = LogFrequencyFilter.of(grams, counts)
    close = held.counts(grams) / counts
    assert close.min() > 0.9 and np.median(np.abs(np.log(close))) < 0.1
    assert (held.counts(np.arange(10_000, 20_000)) > 0).mean() < 0.02


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_encode_as_whole_texts(name):
    with open(tokenizer(name), encoding="utf-8") as file:
        ours = ChunkEncoder(file.read())
    theirs = Tokenizer.from_file(tokenizer(name))
    parts = [*"ab Zé'.,|$!\n\t \x1c\x85²½ß漢字İ̸<=-_09", "'s", "<|endoftext|>", "  ", "the ", " Word"]
    texts = ["".join(DRAW.choice(parts) for _ in range(DRAW.randint(0, 14))) for _ in range(3000)]
    for text, ids in zip(texts, ours.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids, repr(text)


def test_numbers_survive_the_coding():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for count in range(len(numbers) + 1):
        control, data = encode_numbers(numbers[:count])
        assert decode_numbers(control, data, count).tolist() == numbers[:count].tolist()


def test_token_files_hold_every_document_in_order(spark, docs, empty, tmp_path):
    write_token_files(docs, str(tmp_path / "files"), tokenizer("byte_bpe_50k.json"), 2)
    theirs, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    for doc_id, text, *_ in ROWS:
        ids = [*theirs.encode(text or "", add_special_tokens=False).ids, 2]
        assert found.pop(doc_id) == (start, ids)
        start += len(ids)
    assert not found
    write_token_files(empty, str(tmp_path / "none"), tokenizer("byte_bpe_50k.json"), 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_every_token_and_leaves_no_gap(docs, empty):
    theirs, sequences, pieces = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs, tokenizer("word_bpe_49k.json"), 1, capacity=256, with_ids=True).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
    for doc_id, text, *_ in ROWS:
        ids = np.array([*theirs.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(p for _, _, p in sorted(pieces[doc_id])) == ids.tobytes()
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    total = sum(length for places in sequences.values() for _, length in places)
    assert len(sequences) <= -(-total // 256) + 2
    assert pack_documents(empty, tokenizer("word_bpe_49k.json"), 1).count() == 0


def test_two_pieces_replace_one_that_fits_less_well():
    # Greedy fills 10 with 6 and 3; 2 and 2 fill the gap of 4 exactly.
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_quality_is_learned_from_the_text_alone(spark, empty):
    good = [(i, prose(40), 1) for i in range(60)]
    bad = [(100 + i, " | ".join(prose(40).split()), 0) for i in range(40)]
    rows = spark.createDataFrame([*good, *bad, (500, None, None), (501, "", 1)], "doc_id long, text string, quality int")
    model = fit_quality(rows.select("doc_id", "text"), rows.where("doc_id % 4 <> 2").select("doc_id", "quality"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(rows, model).collect()}
    assert all(scores[i] > 0.7 for i, _, _ in good if i % 4 == 2) and all(scores[i] < 0.5 for i, _, _ in bad if i % 4 == 2)
    assert scores[500] == scores[501] and 0 <= scores[500] <= 1
    assert score_quality(empty, fit_quality(empty, rows.select("doc_id", "quality"))).count() == 0


def test_licences_by_sentences_in_order(spark, empty):
    notice = "\n".join(" * " + SENTENCES[s] for s in ("apache-comply", "apache-copy", "apache-warranty", "apache-language"))
    bsd = ["bsd-grant", "bsd-source", "bsd-binary"]
    texts = {
        0: (notice, ["Apache-2.0"]),
        1: ("no stop before it\nReleased under the MIT License.\nmore", ["MIT"]),
        2: (" ".join(SENTENCES[s] for s in [*bsd, "bsd-names"]), ["BSD-3-Clause"]),
        3: (" ".join(SENTENCES[s] for s in reversed(bsd)), []),
        4: ("The licence of this text is unknown.", []),
        5: (None, []),
        6: ("", []),
        7: ("Licensed under CC BY-NC 4.0. Released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
    }
    df = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["licences"] for r in scan_licences(df).collect()} == {k: v for k, (_, v) in texts.items()}
    assert scan_licences(empty).count() == 0
    # A text without any hint is skipped, so every notice must hold one.
    assert all(re.search(HINTS, text) for text in SENTENCES.values())


def test_licences_with_names_of_holders_and_programs(spark):
    # Notices as projects print them; the holders and programs are made up.
    bsd = " ".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    rest = "may be used to endorse or promote products derived from this software without specific prior written permission."
    free = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
    later = "of the License, or (at your option) any later version."
    fsf = "as published by the Free Software Foundation"
    texts = [
        (f"{bsd} 3. Neither the name of Acme, Inc. nor the names of its contributors {rest}", ["BSD-3-Clause"]),
        (f"{bsd}\n * Neither the name of the University of\n * Acme nor the names of its contributors {rest}", ["BSD-3-Clause"]),
        (bsd, ["BSD-2-Clause"]),
        (f"Acme Tools {free} Lesser General Public License {fsf}; either version 2.1 {later}", ["LGPL-2.1-or-later"]),
        (f"This program {free} Affero General Public License {fsf}, either version 3 {later}", ["AGPL-3.0-or-later"]),
        (f"This program {free} General Public License {fsf}, either version 3 {later}", ["GPL-3.0-or-later"]),
        (SENTENCES["isc"], ["ISC"]),
        ("To the extent possible under law, Jo Acme has waived all copyright and related or neighboring rights to Acme Notes.", ["CC0-1.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        (SENTENCES["epl2"], ["EPL-2.0"]),
        ("This project is licensed under the terms of the MIT license.", ["MIT"]),
        ("// SPDX-License-Identifier: MPL-2.0\nint x;", ["MPL-2.0"]),
        ("This text is free software in no sense, and no licence is named.", []),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["licences"] for r in scan_licences(df).collect()} == {i: found for i, (_, found) in enumerate(texts)}


def test_kept_bytes_have_a_stable_digest(docs):
    digests = remove_repeats(docs).select("kept", F.sha2("kept", 256).alias("digest")).collect()
    assert all(hashlib.sha256(bytes(r["kept"])).hexdigest() == r["digest"] for r in digests)


# Openings and wrapping as published; holders are made up for the test.
LICENCE_FILES = {
    "MIT": """MIT License

Copyright (c) 2021 Some Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED.
""",
    "ISC": """ISC License

Copyright (c) 2021, Some Holder

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "BSD-3-Clause": """BSD 3-Clause License

Copyright (c) 2021, Some Holder
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    "Apache-2.0": """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.
""",
    "GPL-3.0-only": """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

    <one line to give the program's name and a brief idea of what it does.>
    Copyright (C) <year>  <name of author>

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
}


def test_published_licence_files_and_readme_lines(spark):
    texts = [(licence, text) for licence, text in LICENCE_FILES.items()]
    texts += [(licence, text.replace("\n", "\r\n")) for licence, text in texts]
    texts += [
        ("MIT", "This project is licensed under the MIT License - see the LICENSE.md file for details."),
        ("MIT", "## License\n\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details\n"),
        ("Apache-2.0", "The library is released under the Apache License 2.0. See the LICENSE file."),
    ]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["licences"] for r in scan_licences(df).collect()} == {i: [licence] for i, (licence, _) in enumerate(texts)}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_a_sign_is_encoded_alike(name):
    whole = Tokenizer.from_file(tokenizer(name))
    with open(tokenizer(name), encoding="utf-8") as file:
        encoder = ChunkEncoder(file.read())
    letters = [chr(i) for i in range(0x30000) if chr(i).isalpha() and not 0x3400 <= i < 0xD7A4 and not 0x17000 <= i < 0x18D00 and i < 0x20000]
    texts = [f"a{c}). {c}!" for c in letters]
    expected = [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [c for c, ids, right in zip(letters, encoder.encode(texts), expected) if ids != right] == []


def test_pipeline_stages_keep_all_columns(spark, tmp_path):
    """Made up for the test: columns with the names that operators add, a copy, a shared passage and odd rows."""
    passage, base = prose(40), prose(80)
    texts = [base, base, passage + " " + prose(20), prose(20) + " " + passage, None, "", prose(30), prose(25)]
    names = ["score", "kept", "n_removed", "n_bytes", "n_spans", "node", "size", "taken"]
    rows = [(i, text, "a", len(text or ""), *range(len(names))) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, " + ", ".join(f"{n} int" for n in names))
    spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (keep_good_texts, drop_near_copies, cut_repeated_passages, mix_to_weights):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        for r in left.collect():
            assert tuple(r)[4:] == tuple(range(len(names))) and r.n_chars == len(r.text or "")
    assert {r.doc_id for r in drop_near_copies(spark, docs, "").collect()} == {0, 2, 3, 4, 5, 6, 7}
    cut = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert 1 not in cut and passage in cut[2] and passage not in cut[3]
