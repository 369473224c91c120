"""A text-quality classifier: naive Bayes weights under a linear support vector machine.

A text's features say which byte n-grams it contains.  Each is scaled by the logarithm of how
much likelier it is in good texts than in bad ones, and a linear model with hinge loss is
fitted to them by dual coordinate descent.  Margins become scores between 0 and 1 by a
logistic curve, fitted to rows that the weights have not seen.

The model learns from a bounded sample, at most ``per_class`` rows of each label.  Scoring
reads every whole text once and moves no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.words import give_back, slices, small_batches

FEATURES = 1 << 18
ORDERS = (1, 2, 3)
_FOLDS = 5


def contained(texts: pa.Array) -> list[np.ndarray]:
    """The distinct byte n-grams of each text, hashed to ``FEATURES`` numbers, sorted."""
    data = pc.binary_join_element_wise(pc.cast(pc.fill_null(texts, ""), pa.binary()), b"\n", b"")
    sizes = pc.binary_length(data).to_numpy()
    joined = np.frombuffer(b"".join(data.to_pylist()), np.uint8).astype(np.uint32)
    ends = np.cumsum(sizes)
    codes, code = [], np.zeros(len(joined), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        code = (code[: len(joined) - n + 1] << np.uint32(8)) | joined[n - 1 :]
        if n in ORDERS:
            codes.append(((code + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - 18))
    seen, found = np.zeros(FEATURES, bool), []
    for end, size in zip(ends.tolist(), sizes.tolist()):
        for n, code in zip(ORDERS, codes):
            seen[code[end - size : max(end - size, end - n + 1)]] = True
        found.append(np.flatnonzero(seen).astype(np.int32))
        seen[found[-1]] = False
    return found


@dataclass
class QualityModel:
    weights: np.ndarray
    scale: np.ndarray
    slope: float
    offset: float

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum() / max(np.sqrt(self.scale[r].sum()), 1e-9) for r in rows])

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.offset, -35, 35)))


def _log_count_ratio(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    with_feature = [np.ones(FEATURES), np.ones(FEATURES)]
    for row, label in zip(rows, good.tolist()):
        with_feature[int(label)][row] += 1
    bad, fine = (counts / counts.sum() for counts in with_feature)
    return np.log(fine / bad)


def _descend(rows: list[np.ndarray], good: np.ndarray, cost: float, rounds: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Dual coordinate descent for the squared hinge loss; rows are scaled to length 1.

    Returns each feature's weight times its ratio, which is what a text's margin adds up, and the
    squared ratios.  No row's scaled values are kept: both are all that a step needs.
    """
    scale = _log_count_ratio(rows, good) ** 2
    length = [max(float(np.sqrt(scale[r].sum())), 1e-9) for r in rows]
    signs, weights, alpha = np.where(good, 1.0, -1.0), np.zeros(FEATURES), np.zeros(len(rows))
    # Both labels weigh the same, however rare one of them is.
    costs = cost * len(rows) / 2 / np.where(good, good.sum(), (~good).sum())
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)).tolist():
            row, diagonal = rows[i], 0.5 / costs[i]
            gradient = signs[i] * weights[row].sum() / length[i] - 1 + alpha[i] * diagonal
            moved = max(0.0, alpha[i] - gradient / (1 + diagonal))
            if moved != alpha[i]:
                weights[row] += (moved - alpha[i]) * signs[i] / length[i] * scale[row]
                alpha[i] = moved
    return weights, scale


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``margins``, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    high, low = (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    target, at = np.where(good, high, low), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -35, 35)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
        at += step
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def train(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 20, seed: int = 7) -> QualityModel:
    """Fit to feature rows and their labels.  Without both labels every score is the share of good ones."""
    if not good.any() or good.all():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    fold = np.empty(len(rows), int)
    for label in (False, True):
        fold[good == label] = np.arange((good == label).sum()) % _FOLDS
    unseen, margins, labels = range(_FOLDS), [], []
    for f in unseen:
        fit, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
        if len(rest) and good[fit].any() and not good[fit].all():
            part = QualityModel(*_descend([rows[i] for i in fit], good[fit], cost, rounds, seed), 1.0, 0.0)
            margins.append(part.margins([rows[i] for i in rest]))
            labels.append(good[rest])
    slope, offset = _logistic(np.concatenate(margins), np.concatenate(labels)) if margins else (1.0, 0.0)
    return QualityModel(*_descend(rows, good, cost, rounds, seed), slope, offset)


def fit_quality(docs: DataFrame, labelled: DataFrame, per_class: int = 3000) -> QualityModel:
    """Learn from ``labelled`` (``doc_id, quality``), at most ``per_class`` rows of each label.

    Rows are drawn by the hash of their id.  Labels other than 0 and 1 and ids without a
    document are left out.
    """
    sample = [
        labelled.where(F.col("quality") == label).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for label in (0, 1)
    ]

    def features(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.array(contained(part.column("text")), pa.list_(pa.int32()))],
                    ["doc_id", "quality", "features"],
                )

    drawn = F.broadcast(sample[0].unionByName(sample[1]))  # at most 2 * per_class rows
    rows = (
        small_batches(docs).select("doc_id", "text").join(drawn, "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
        .mapInArrow(features, "doc_id long, quality int, features array<int>")
        .toArrow()
    )
    # The rows' order is fixed without moving their features, which fill most of the table.
    order, features_of = np.argsort(rows.column("doc_id").to_numpy(), kind="stable"), rows.column("features")
    found = [features_of[i].values.to_numpy() for i in order.tolist()]
    model = train(found, rows.column("quality").to_numpy()[order] == 1)
    del found, features_of, rows
    give_back()  # the sample's features, which this process would keep
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every document, judged by its whole text alone.

    Null texts count as empty ones, which have a score too.  Columns of ``docs`` are kept; a
    column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        column = pa.array(texts, pa.string())
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        parts = [shared.value.scores(contained(part.column("text"))) for part in slices(batch)]
        import pandas as pd

        return pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return small_batches(docs).withColumn("score", score(F.col("text")))
