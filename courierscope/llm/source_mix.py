"""Mix sources to target weights by balanced sampling with the cube method.

A source that should give 1.4 times its words has every document taken once,
and again with a probability of 0.4. The cube method draws these extra copies
so that their words and their number come out as expected: the probabilities
move along directions that keep both totals, until each is 0 or 1. Blocks of
documents do so in parallel, each leaving at most two documents undecided;
these meet in the next round, and what a source has left at the end is decided
by trying every outcome.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierscope.llm.arrays import find_words, slices, whole_groups
from courierscope.workspace import checkpoint_root

#: Documents whose probabilities move together in one task.
BLOCK = 2000
_SURE = 1e-9


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(find_words(data, offsets)[2]) for _, data, offsets in slices(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], names=["doc_id", "source", "size"])


def flight(chances: list[float], sizes: list[int], draw: random.Random) -> list[int]:
    """Move ``chances`` in place until at most two are neither 0 nor 1; returns these.

    The sum of the chances and their sum weighted by size stay as they are.
    """
    waiting: list[int] = []
    for unit in range(len(chances)):
        waiting.append(unit)
        if len(waiting) < 3:
            continue
        a, b, c = waiting
        move = [sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b]]
        if not any(move):
            move = [1, -1, 0]
        limits = []
        for sign in (1, -1):
            limits.append(min(((1 - chances[u]) if sign * m > 0 else chances[u]) / abs(m) for u, m in zip(waiting, move, strict=True) if m))
        step = limits[0] if draw.random() * sum(limits) < limits[1] else -limits[1]
        for u, m in zip(waiting, move, strict=True):
            chances[u] = min(1.0, max(0.0, chances[u] + step * m))
            if min(chances[u], 1 - chances[u]) < _SURE:
                chances[u] = round(chances[u])
        waiting = [u for u in waiting if 0 < chances[u] < 1]
    return waiting


def land(chances: list[float], sizes: list[int], undecided: list[int]) -> None:
    """Decide the last few units so that the words taken come nearest to what was expected."""
    expected = sum(chances[u] * sizes[u] for u in undecided)
    best = min(product((0, 1), repeat=len(undecided)), key=lambda x: abs(sum(s * sizes[u] for s, u in zip(x, undecided, strict=True)) - expected))
    for u, chosen in zip(undecided, best, strict=True):
        chances[u] = chosen
    off = round(sum(c * sizes[u] for c, u in zip(best, undecided, strict=True)) - expected)
    # Exchange documents taken for others left out, or for none, as long as that makes up for more of the rest.
    while off:
        taken, left = (np.unique([0, *(s for s, c in zip(sizes, chances, strict=True) if c == x)]) for x in (1, 0))
        gain = taken[:, None] - left
        pick = np.unravel_index(np.argmin(abs(gain - off)), gain.shape)
        if abs(gain[pick] - off) >= abs(off):
            break
        for size, chosen in ((taken[pick[0]], 1), (left[pick[1]], 0)):
            if size:
                chances[next(u for u, c in enumerate(chances) if c == chosen and sizes[u] == size)] = 1 - chosen
        off -= int(gain[pick])


def _draw(seed: int):
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_groups(batches, "block"):
            moved = []
            for start, end in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
                block = table.slice(start, end - start)
                chances, sizes = block["chance"].to_pylist(), block["size"].to_pylist()
                undecided = flight(chances, sizes, random.Random(seed ^ block["block"][0].as_py()))
                if block["last"][0].as_py():
                    land(chances, sizes, undecided)
                moved += chances
            yield from table.set_column(table.column_names.index("chance"), "chance", pa.array(moved, pa.float64())).drop_columns(["block", "last"]).to_batches()

    return move


def _targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Share all words by weight; what exceeds ``most`` times a source's words is shared again by the others."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, None
    while True:
        limited = F.col("source_size") * most <= share * F.col("weight")
        n, taken, rest = weighed.agg(F.count_if(limited), F.sum(F.when(limited, F.col("source_size") * most)), F.sum(F.when(~limited, F.col("weight")))).first()
        if n == full or not rest:
            return weighed.withColumn("target", F.least(F.col("source_size") * most, share * F.col("weight"))).drop("weight")
        full, share = n, (total - (taken or 0)) / rest


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 1) -> DataFrame:
    """How often to take each document so that sources share the corpus by weight.

    ``documents`` has ``doc_id`` (a whole number, unique), ``text`` and ``source``;
    other columns are ignored. Sources in code-point order, a null source last,
    weigh ``weights`` in turn. Together they give as many words as the corpus has,
    none more than ``most`` times its own.

    Returns one row per document: ``doc_id``, ``size`` (its words; 0 for a null
    text), ``source_size``, ``target`` (of its source, in words), ``copies`` and
    ``taken`` (size times copies). Documents without words are never taken. The
    same rows and ``seed`` give the same result however they are partitioned.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"))
    sized = texts.mapInArrow(_sizes, "doc_id long, source string, size long").checkpoint()
    sources = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).withColumnRenamed("source", "name").checkpoint()
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rate = F.when(F.col("size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    rows = rows.withColumns({"copies": F.floor(rate), "chance": rate - F.floor(rate)}).checkpoint()

    open_rows, decided = rows.where("chance > 0"), rows.where("chance = 0")
    is_open = True
    while is_open:
        blocks = open_rows.groupBy(F.col("source").alias("name")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        dealt = open_rows.join(blocks, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        block = F.xxhash64("source", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        dealt = dealt.withColumns({"block": block, "last": F.col("blocks") == 1}).drop("blocks")
        placed = dealt.repartition("block").sortWithinPartitions("block", F.desc("size"), F.xxhash64("doc_id"), "doc_id")
        moved = placed.mapInArrow(_draw(seed), rows.schema).checkpoint()
        decided = decided.union(moved.where("chance in (0, 1)"))
        open_rows = moved.where("chance > 0 and chance < 1")
        is_open = not open_rows.isEmpty()
    copies = F.col("copies") + F.col("chance").cast("long")
    return decided.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))
