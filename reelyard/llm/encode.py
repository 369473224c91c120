"""Encoding whole texts with a public tokenizer file, fast enough for large corpora.

A tokenizer never joins characters across certain places: where white space follows a
word, and where an ASCII sign follows a letter or digit.  Texts are cut there, and each
distinct chunk is encoded once per worker process and kept, up to ``KEPT`` chunks (about 200
bytes each).
A text that holds one of the tokenizer's added tokens is encoded in one go instead.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

KEPT = 600_000

# White space as the tokenizers' split patterns know it.
_SPACE = "\t-\r \x85\xa0  -     　"
# Letters that become a letter and a mark when they are lower-cased and composed, such as "İ" or U+0959.
# The mark joins the sign after it, so they end no word.
_SPLIT = "".join(
    c for c in map(chr, range(0xC0, sys.maxunicode)) if c.isalpha() and unicodedata.category(unicodedata.normalize("NFC", c.lower())[-1])[0] == "M"
)
# A word up to white space or a sign; blanks before the last one; anything else up to white space.
_CHUNK = re.compile(
    rf"[{_SPACE}]?[^\W_{_SPLIT}]++(?=[{_SPACE}!-&(-/:-@\[-`{{-~]|\Z)|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]?[^{_SPACE}]+|[{_SPACE}]+"
)

# The last Latin letter up to which no letter joins the one after it when a text is composed.
_LATIN = 0x24F
_NONE = "\0"

_encoders: dict[tuple[str, bool], ChunkEncoder] = {}


class _Letters(dict):
    """What stands for each letter inside a word, found when first needed.

    ``_NONE`` for letters after ``last`` and those that the tokenizer does not keep in a word.
    """

    def __init__(self, pieces: Callable[[str], list[str]], last: int) -> None:
        super().__init__()
        self._pieces, self._last = pieces, last

    def __missing__(self, code: int) -> str:
        found = self._pieces(f"a{chr(code)}a") if code <= self._last else []
        inside = len(found) == 1 and len(found[0]) > 2 and found[0][0] == found[0][-1] == "a"
        self[code] = found[0][1:-1] if inside else _NONE
        return self[code]


class ChunkEncoder(dict):
    """Encodes texts as little-endian unsigned 32-bit token ids; holds the ids of known chunks."""

    def __init__(self, definition: str, kept: int = KEPT, plain: bool = False) -> None:
        """``plain``: the strings of special tokens are ordinary text."""
        from tokenizers import Tokenizer

        super().__init__()
        self._kept = kept
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values() if not (plain and t.special)]
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.IGNORECASE)
        # Signs at the start of an added token are quick to look for and seldom there.
        self._marks = {re.match(r"\W*", token)[0] for token in added}
        self._ids = [np.array(i, "<u4").tobytes() for i in range(self._tokenizer.get_vocab_size())]
        self._tokenize = self._tokenizer.model.tokenize
        self._leads: dict[str, tuple[bytes, str] | None] = {}
        self._letters = _Letters(self._pieces, sys.maxunicode if self._tokenizer.normalizer is None else _LATIN)

    def _pieces(self, text: str) -> list[str]:
        """The pieces that the tokenizer's model gets for a text."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(normal)] if splitter else []

    def _lead(self, lead: str) -> tuple[bytes, str] | None:
        """The ids that ``lead`` gets before a word, and what it puts in front of the word's own piece.

        None if a word is not one piece there.
        """
        if lead not in self._leads:
            *before, word = self._pieces(lead + "aword") or [""]
            self._leads[lead] = (b"".join(map(self._model_ids, before)), word[:-5]) if word.endswith("aword") else None
        return self._leads[lead]

    def _model_ids(self, piece: str) -> bytes:
        return b"".join([self._ids[token.id] for token in self._tokenize(piece)])

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        """Most new chunks are plain words, which the model can have as they are."""
        word = chunk[1:] if chunk[0].isspace() else chunk
        piece = word.translate(self._letters) if word.isalpha() else _NONE
        lead = self._lead(chunk[: len(chunk) - len(word)]) if _NONE not in piece else None
        ids = self._whole(chunk) if lead is None else lead[0] + self._model_ids(lead[1] + piece)
        if len(self) >= self._kept:
            self.clear()
        self[chunk] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text is empty."""
        out = []
        for text in texts:
            if text and any(mark in text for mark in self._marks) and self._added.search(text):
                out.append(self._whole(text))
            else:
                out.append(b"".join(map(self.__getitem__, _CHUNK.findall(text or ""))))
        return out


class SharedTokenizer:
    """The tokenizer file at ``path``, read once and sent to every worker."""

    def __init__(self, spark: SparkSession, path: str, kept: int = KEPT, plain: bool = False) -> None:
        with open(path, encoding="utf-8") as file:
            self._definition = spark.sparkContext.broadcast(file.read())
        self._path, self._kept, self._plain = path, kept, plain

    @property
    def definition(self) -> str:
        return self._definition.value

    def encoder(self) -> ChunkEncoder:
        """This process's encoder, with the chunks that it already knows."""
        if (self._path, self._plain) not in _encoders:
            _encoders.clear()
            _encoders[self._path, self._plain] = ChunkEncoder(self._definition.value, self._kept, self._plain)
        return _encoders[self._path, self._plain]
