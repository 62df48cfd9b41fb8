"""Fingerprints that tell how much of a text another one holds.

A text is described by its least probable byte windows. How probable a window is
follows from its entropy: over the whole corpus, most windows have one of a few
common values. Windows that are the rarest in most of their neighbourhoods are
selected, which depends on nothing but the text around them. Each sets a few bits in a
Bloom filter, and a full filter is followed by the next one. Two fingerprints
are compared filter by filter: the bits that they share, beyond those that chance
explains, say how many windows are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.llm.arrays import hash_spans, slices, tidy

#: Bytes of a window. A shorter text is one window.
WINDOW = 16
#: Windows that compete with each other, and in how many such neighbourhoods a selected one is the rarest.
NEIGHBOURS, LEAST_WINS = 64, 16
#: Values of entropy that are told apart; those below the second number come from monotonous text and are used last.
LEVELS, MONOTONOUS = 1024, 256
#: Bits of a filter, bits that a window sets, and windows that fill a filter.
FILTER_BITS, WINDOW_BITS, FILTER_WINDOWS = 2048, 5, 160

#: Rows whose texts are worked on together.
ROWS = 500

_SHARES = np.round([n * np.log2(max(n, 1)) * (1 << 20) for n in range(WINDOW + 1)]).astype(np.int64)
_GAINS = np.diff(_SHARES)


def window_levels(data: np.ndarray) -> np.ndarray:
    """The level of entropy of each window of ``data``, of 0 to ``LEVELS`` - 1.

    A window's sum changes by what the byte that enters gains and the one that
    leaves takes away; both follow from how often that byte stands in the window.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    sums = np.empty(len(data) - WINDOW + 1, np.int64)
    sums[0] = _SHARES[np.unique(data[:WINDOW], return_counts=True)[1]].sum()
    sums[1:] = sums[0] + np.cumsum(_GAINS[before[WINDOW:]] - _GAINS[after[: -WINDOW]])
    return (_SHARES[WINDOW] - sums) * (LEVELS - 1) // _SHARES[WINDOW]


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every window and the text it belongs to."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - WINDOW + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][text], text


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LEVELS, np.int64)
    for batch in batches:
        for _, data, offsets in slices(batch["text"]):
            starts, text = _windows(offsets)
            whole = np.diff(offsets)[text] >= WINDOW
            total += np.bincount(window_levels(data)[starts[whole]], minlength=LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])


def level_ranks(documents: DataFrame, text: str = "text") -> list[int]:
    """The rank of each level of entropy: 0 for the one that fewest windows of all texts have.

    Fingerprints can be compared only if they were made with the same ranks, so keep them
    beside stored fingerprints. Without any windows, higher levels come first.
    """
    texts = documents.select(F.col(text).cast("string").alias("text"))
    counts = texts.mapInArrow(tidy(_count_levels), "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    n = {r.level: r.n for r in counts}
    order = sorted(range(LEVELS), key=lambda level: (level < MONOTONOUS, n.get(level, 0), -level))
    return np.argsort(order).tolist()


def select_windows(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows that describe each text: hash and text, in the order of their places, none twice in a text."""
    starts, text = _windows(offsets)
    levels = window_levels(data)
    rank = ranks[levels[np.minimum(starts, len(levels) - 1)]] if len(levels) else np.zeros(len(starts), np.int64)
    # Texts stand so far apart that no neighbourhood meets two of them.
    at = np.arange(len(starts)) + (text + 1) * (NEIGHBOURS - 1)
    rarest = np.full(len(starts) + (len(offsets) + 1) * (NEIGHBOURS - 1), np.iinfo(np.int64).max)
    rarest[at] = (rank << 40) | np.arange(len(starts))
    width = 1
    while width < NEIGHBOURS:
        rarest = np.minimum(rarest[:-width], rarest[width:])
        width *= 2
    winners = rarest[rarest < np.iinfo(np.int64).max] & ((1 << 40) - 1)
    chosen = np.flatnonzero(np.bincount(winners, minlength=len(starts)) >= LEAST_WINS)
    first, text = starts[chosen], text[chosen]
    hashes = hash_spans(data, first, np.minimum(first + WINDOW, offsets[1:][text]))
    order = np.lexsort((np.arange(len(text)), hashes, text))
    repeated = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])])[: len(order)]
    single = np.sort(order[~repeated])
    return hashes[single], text[single]


def make_filters(hashes: np.ndarray, text: np.ndarray, texts: int) -> list[bytes]:
    """One chain of filters per text; a text without windows has none."""
    counts = np.bincount(text, minlength=texts)
    chains = -(-counts // FILTER_WINDOWS)
    first = np.cumsum(chains) - chains
    place = first[text] + (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) // FILTER_WINDOWS
    bits = np.zeros((int(chains.sum()), FILTER_BITS), bool)
    for k in range(WINDOW_BITS):
        bits[place, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    filters = np.packbits(bits, axis=1)
    return [filters[a : a + n].tobytes() for a, n in zip(first.tolist(), chains.tolist(), strict=True)]


def _add_fingerprints(columns: list[str], ranks: list[int]):
    order = np.array(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, ROWS) for b in batches for start in range(0, b.num_rows, ROWS)):
            # Texts that stand in several columns or rows are worked on once.
            every = pa.concat_arrays([pc.fill_null(batch[c], "").cast(pa.large_string()) for c in columns]).dictionary_encode()
            found: list[bytes] = []
            for _, data, offsets in slices(every.dictionary):
                found += make_filters(*select_windows(data, offsets, order), len(offsets) - 1)
            filters = pa.array(found, pa.binary()).take(every.indices)
            made = [filters.slice(i * len(batch), len(batch)) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([batch["own"], *made], names=["own", *(f"f{i}" for i in range(len(columns)))])

    return work


def add_fingerprints(documents: DataFrame, columns: dict[str, str], ranks: list[int]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` gives each text column's new name.

    ``ranks`` comes from ``level_ranks``. All other columns are kept. Equal texts have equal
    fingerprints; an empty or null text has an empty one.
    """
    own = F.struct(*[c for c in documents.columns if c not in columns and c not in columns.values()])
    texts = documents.select(own.alias("own"), *[F.col(c).cast("string").alias(f"t{i}") for i, c in enumerate(columns)])
    names = [f"t{i}" for i in range(len(columns))]
    schema = T.StructType([texts.schema["own"], *[T.StructField(f"f{i}", T.BinaryType()) for i in range(len(columns))]])
    made = texts.mapInArrow(tidy(_add_fingerprints(names, ranks)), schema)
    return made.select("own.*", *[F.col(f"f{i}").alias(name) for i, name in enumerate(columns.values())])


def compare(one: bytes, other: bytes) -> float:
    """How much of the shorter fingerprint the other one holds, from 0 to 1; two empty ones are equal."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(x, np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for x in sorted((one, other), key=lambda x: (len(x), x)))
    own, others = a.sum(1), b.sum(1)
    chance = np.outer(own, others) / FILTER_BITS
    common = a @ b.T - chance
    overlap = np.where(common > 3 * np.sqrt(chance), common / np.maximum(np.minimum.outer(own, others) - chance, 1), 0)
    return float(np.clip(overlap.max(1) @ own / own.sum(), 0, 1))


def likeness(one: Column | str, other: Column | str) -> Column:
    """``compare`` for two columns of fingerprints; NULL counts as empty."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([compare(x or b"", y or b"") for x, y in zip(a, b, strict=True)], dtype=float)

    return compared(one, other)
