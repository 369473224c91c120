"""Stretches of a text that repeat with a period, such as loops of a model or stuck templates.

Words are compared with the words ``lag`` places before them.  Where they keep matching for at least
``lag`` words, the text repeats with that period.  A match of that length holds a whole aligned block
of about half of it, so a lag needs to be followed only from blocks that occurred that far before.
Match lengths then grow along these lags alone, and a run is given out where its match ends.

Blocks get exact names from the names of their halves, and only blocks that recur within their text
are kept from one size to the next.  The work per text is about n log n for n words, also if all words
are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.words import slices, small_batches

#: Words that a run has at least; it also has two periods.
LEAST = 12
_SHORT_LAGS = LEAST // 2
#: Words compared at once, and lags followed at once.
_STEP, _FOLLOWED = 64, 16_384

RUNS = "array<struct<start:long,length:long,period:long>>"


def _recurring(names: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a pair of blocks starts that also starts elsewhere; and names of these pairs by place.

    ``names`` has a number for the block at each place, or -1, and ``places`` are those with a number.
    """
    places = places[places + width < len(names)]
    places = places[names[places + width] >= 0]
    _, pair, count = np.unique(names[places] * (names.max(initial=0) + 1) + names[places + width], return_inverse=True, return_counts=True)
    again = count[pair] > 1
    named = np.full(len(names), -1)
    named[places[again]] = pair[again]
    return places[again], named


def _earlier_blocks(names: np.ndarray, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Aligned blocks and the lags, from ``2 * width - 1`` to ``4 * width - 2``, at which they occurred before."""
    size = len(names)
    listed = np.sort(names[places] * size + places)
    at = places[places % width == 0]
    base = names[at] * size
    first = np.searchsorted(listed, base + np.maximum(at - (4 * width - 2), 0))
    last = np.searchsorted(listed, base + at - (2 * width - 1), side="right")
    count = np.maximum(last - first, 0)
    found = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    at = np.repeat(at, count)
    return at, at - listed[found] % size


def _matching(words: np.ndarray, at: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
    """How many words from each place on, forwards or backwards, equal those ``lag`` places before."""
    length, going = np.zeros(len(at), np.int64), np.arange(len(at))
    ahead = step * np.arange(_STEP)
    while len(going):
        here = np.clip((at[going] + step * length[going])[:, None] + ahead, 0, len(words) - 1)
        same = words[here] == words[np.maximum(here - lag[going, None], 0)]
        whole = same.all(1)
        length[going] += np.where(whole, _STEP, same.argmin(1))
        going = going[whole]
    return length


def _smallest_periods(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Starts, ends and periods, each stretch once with its smallest period."""
    start, end, lag = (np.concatenate(c) for c in zip(*found)) if found else np.empty((3, 0), np.int64)
    order = np.lexsort((lag, end, start))
    start, end, lag = start[order], end[order], lag[order]
    first = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])[: len(start)]
    return start[first], end[first], lag[first]


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, by start and period.

    ``words`` has a number for each word; texts follow each other with one number that occurs nowhere
    else before each of them and after the last.  ``text`` has the number of each word's text.
    """
    found = []

    def keep(start: np.ndarray, end: np.ndarray, lag: np.ndarray) -> None:
        enough = end - start >= np.maximum(lag, LEAST - lag)
        found.append((start[enough] - lag[enough], end[enough], lag[enough]))

    for lag in range(1, min(_SHORT_LAGS, len(words) - 1) + 1):
        edges = np.diff(np.concatenate([[False], words[lag:] == words[:-lag], [False]]).astype(np.int8))
        start, end = np.flatnonzero(edges == 1) + lag, np.flatnonzero(edges == -1) + lag
        keep(start, end, np.full(len(start), lag))

    # For each word the last run found that covers it, to leave out multiples of its period.
    begun, ended, period = np.zeros((3, len(words)), np.int64)
    done, longest = 0, np.bincount(text).max(initial=0)
    spread = words + text * (words.max(initial=0) + 1)  # equal only for equal words of one text
    places, names = _recurring(np.unique(spread, return_inverse=True)[1], np.arange(len(words)), 1)
    width = 2
    while True:
        places, names = _recurring(names, places, width)
        width *= 2
        if not len(places) or longest < 4 * width - 2:
            break
        start, end, lag = _smallest_periods(found[done:])
        size = end - start
        cover = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        begun[cover], ended[cover], period[cover] = np.repeat(start, size), np.repeat(end, size), np.repeat(lag, size)
        done = len(found)
        at, lag = _earlier_blocks(names, places, width)
        known = (period[at] > 0) & (lag % np.maximum(period[at], 1) == 0) & (begun[at] <= at - lag) & (at + width <= ended[at])
        at, lag = at[~known], lag[~known]
        code = lag * len(words) + at
        new = ~np.isin(code - width, code)  # the block before it follows the same lag
        at, lag = at[new], lag[new]
        for part in range(0, len(at), _FOLLOWED):
            here, by = at[part : part + _FOLLOWED], lag[part : part + _FOLLOWED]
            keep(here - _matching(words, here - 1, by, -1), here + _matching(words, here, by, 1), by)

    start, end, lag = _smallest_periods(found)
    order = np.lexsort((lag, start))
    return start[order], end[order], lag[order]


def _runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and its words without repeated periods, joined by blanks."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    blank = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    if blank.any():
        flat, counts[blank] = flat.filter(pc.not_equal(flat, "")), 0

    encoded = flat.dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(counts)])
    rows = np.arange(len(counts))
    own = np.repeat(rows, counts)
    place = np.arange(len(flat)) + own + 1  # one number stands before each text
    words = len(encoded.dictionary) + np.arange(len(flat) + len(counts) + 1)
    words[place] = encoded.indices.to_numpy()
    text = np.concatenate([np.repeat(rows, counts + 1), [len(counts)]])
    start, end, period = find_runs(words, text)

    again = np.zeros(len(words) + 1, np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, end, -1)
    kept = np.cumsum(again)[place] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept))), " ")

    row = text[start]
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start - offsets[row] - row - 1, end - start, period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(counts) + 1)), pa.int32()), runs), collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    A run is a stretch of at least 12 words and two periods, as long as it can be, in which each word
    equals the one a period before; ``runs`` has their first word (from 0), length and smallest period,
    by start and period.  ``collapsed`` holds the text's words joined by blanks, without those that repeat
    the period before them.  Null and blank texts have no runs and collapse to an empty text.  Other
    columns are left out.
    """

    def find(batches):
        for batch in batches:
            for part in slices(batch):
                runs, collapsed = _runs_of_texts(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, collapsed], ["doc_id", "runs", "collapsed"])

    return small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def longest_run(runs: str = "runs") -> F.Column:
    """The longest run, of equal ones the first, then the one with the smallest period; null without runs."""
    keyed = F.transform(runs, lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(keyed)
    return F.when(best.isNotNull(), F.struct(best["start"].alias("start"), (-best["shorter"]).alias("length"), best["period"].alias("period")))
