"""A quality classifier for texts: a generalised additive model with pairwise interactions.

Each text gives a few figures about its bytes and words. Shallow trees, boosted
in cycles over the features and then over the most useful pairs, add up to one
lookup table for each feature and pair. A score is a sum of table entries, so
each feature's part in it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierscope.llm.arrays import find_words, hash_spans, slices

#: The model is fitted on the driver, on at most this many labelled texts.
MAX_LABELLED = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
CYCLES, RATE, SMOOTHING = 60, 0.2, 5.0

_CODES = np.arange(256)
_CLASSES = {
    "capitals": (_CODES >= 65) & (_CODES <= 90),
    "digits": (_CODES >= 48) & (_CODES <= 57),
    "stops": np.isin(_CODES, list(b".,;:?!'\"-")),
    "symbols": np.isin(_CODES, list(b"#$%&*+/<=>@[\\]^_`{|}~()")),
    "exclamations": _CODES == ord("!"),
    "lines": _CODES == ord("\n"),
}
FEATURES = ("words", "word_bytes", *_CLASSES, "repeated_words", "symbol_words", "capital_words")


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text: its length, and shares of its bytes and words."""
    rows = [np.zeros((0, len(FEATURES)))]
    for _, data, offsets in slices(texts):
        starts, ends, first = find_words(data, offsets)
        sizes, words = np.maximum(np.diff(offsets), 1), np.diff(first)

        def total(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])

        hashes = hash_spans(data, starts, ends)
        same = np.zeros(len(starts), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        some = np.maximum(words, 1)
        heads, tails = data[starts], data[ends - 1]
        of_words = (same, _CLASSES["symbols"][heads] | _CLASSES["symbols"][tails], _CLASSES["capitals"][heads] & _CLASSES["capitals"][data[np.minimum(starts + 1, ends - 1)]])
        rows.append(np.stack([np.log1p(words), total(~np.isin(_CODES, (9, 10, 11, 12, 13, 32))[data], offsets) / some, *(total(x[data], offsets) / sizes for x in _CLASSES.values()), *(total(x, first) / some for x in of_words)], axis=1))
    return np.concatenate(rows)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow regression tree over ordered bins: the step for each bin."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + SMOOTHING) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SMOOTHING)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + SMOOTHING) + 1e-12:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(g), g[-1] / (w[-1] + SMOOTHING))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """One cut of the first feature and a tree over the second on either side; the steps and their gain."""
    best = (np.zeros_like(gradient), 0.0)
    for cut in range(1, len(gradient)):
        steps = np.empty_like(gradient)
        for side in (slice(0, cut), slice(cut, None)):
            steps[side] = _tree(gradient[side].sum(0), weight[side].sum(0), 1)
        gain = float((steps * gradient - steps**2 * weight / 2).sum())
        if gain > best[1]:
            best = steps, gain
    return best


@dataclass
class QualityModel:
    """Lookup tables over binned features; the score is the logistic function of their sum."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T, strict=True)])

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = self.start + sum(t[b] for t, b in zip(self.tables, bins, strict=True))
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in self.pairs.items():
            total = total + table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit a model for the chance that a label is 1. Without labels, it is 0.9 for every text."""
    chance = (labels.sum() + 0.9) / (len(labels) + 1)
    edges = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for x in features.T]
    model = QualityModel(float(np.log(chance / (1 - chance))), edges, [np.zeros(BINS) for _ in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    coarse = bins * PAIR_BINS // BINS
    total = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(CYCLES):
        for table, own in zip(model.tables, bins, strict=True):
            step = RATE * _tree(*(np.bincount(own, x, BINS) for x in slopes()), depth=2)
            table += step
            total += step[own]

    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(edges)), 2)}
    grid = lambda cell: (np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes())
    useful = sorted(cells, key=lambda pair: -_pair_tree(*grid(cells[pair]))[1])[:PAIRS]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in useful}
    for _ in range(CYCLES // 2):
        for pair, table in model.pairs.items():
            step = RATE * _pair_tree(*grid(cells[pair]))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_features(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["label"], pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))], names=["label", "features"])


def fit_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) what good texts look like.

    Takes the labelled documents whose hashed doc_id comes first, at most
    ``max_labelled``; null labels don't count, and of several labels for a
    document the lowest does. Only their features reach the driver.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = texts.mapInArrow(_features, "label double, features array<double>").toArrow()
    features = np.array(rows["features"].to_pylist(), float).reshape(len(rows), len(FEATURES))
    order = np.lexsort((*features.T, rows["label"].to_numpy()))
    return fit(features[order], rows["label"].to_numpy()[order])


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Score of each whole text, from 0 to 1; null and empty texts have one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return score(text)
