"""Exact top-k search by inner product, without random access to the vectors.

Each block of rows keeps one list per dimension, sorted by value. A query reads
all lists from the end that raises its score. What it has read bounds every
row's score from below and above; once rows outside the best k can't reach
them, the lists are read on for the remaining rows alone, until all their scores are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierscope.llm.arrays import list_column, whole_groups
from courierscope.workspace import checkpoint_root

#: Rows and queries that meet in one task.
ROWS, QUERIES = 16_384, 512
#: How far the lists are read before the bounds are looked at.
DEPTHS = (0.25, 0.75)
#: Values that are then read of each list at a time.
STEP = 512


class SortedLists:
    """One list per dimension: its values in falling order, and their rows."""

    def __init__(self, vectors: np.ndarray):
        self.n, self.dims = vectors.shape
        self.rows = np.argsort(-vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.rows, axis=1).astype(np.float64)

    def _read(self, query: np.ndarray, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and their parts of the score from ``start`` to ``end`` of each list, best first."""
        up = query > 0
        rows = np.empty((self.dims, end - start), np.int64)
        values = np.empty((self.dims, end - start))
        rows[up], values[up] = self.rows[up, start:end], self.values[up, start:end]
        back = slice(self.n - end, self.n - start)
        rows[~up], values[~up] = self.rows[~up, back], self.values[~up, back]
        return rows, values * query[:, None]

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows that may be among the best ``k``, ties included, with their exact scores."""
        query = query.astype(np.float64)
        score, read = np.zeros(self.n), 0
        least = np.where(query > 0, self.values[:, -1], self.values[:, 0]) * query
        alive = np.ones(self.n, bool)
        seen_rows = []
        for depth in DEPTHS:
            end = int(self.n * depth)
            if end <= read or self.n <= 4 * k:
                continue
            rows, parts = self._read(query, read, end)
            score += np.bincount(rows.ravel(), parts.ravel(), self.n)
            seen_rows.append(rows)
            read = end
            seen = np.concatenate(seen_rows, axis=1)
            # Unread parts lie between a list's last value and the value just reached, which is larger or equal.
            reached = np.where(query > 0, self.values[:, end - 1], self.values[:, self.n - end]) * query
            bound = lambda limit: score + limit.sum() - np.bincount(seen.ravel(), np.repeat(limit, seen.shape[1]), self.n)
            needed = np.partition(bound(least), self.n - k)[self.n - k]
            alive = bound(reached) >= needed - 0.5
            if alive.sum() <= 4 * k:
                break
        unknown = int(alive.sum()) * self.dims - sum(int(alive[rows].sum()) for rows in seen_rows)
        while unknown:
            rows, parts = self._read(query, read, min(read + STEP, self.n))
            wanted = alive[rows]
            score += np.bincount(rows[wanted], parts[wanted], self.n)
            read, unknown = read + STEP, unknown - int(wanted.sum())
        found = np.flatnonzero(alive)
        return found, np.rint(score[found]).astype(np.int64)


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_groups(batches, "pair"):
            ids, asks = table["vec_id"].to_numpy(), table["is_query"].to_numpy()
            values, offsets = list_column(table["vector"].combine_chunks())
            sizes = np.diff(offsets)
            for start, end in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
                found = []
                for size in np.unique(sizes[start:end]).tolist():
                    of_size = start + np.flatnonzero(sizes[start:end] == size)
                    queries, rows = of_size[asks[of_size]], of_size[~asks[of_size]]
                    if not len(queries) or not len(rows):
                        continue
                    lists = SortedLists(values[offsets[rows][:, None] + np.arange(size)])
                    for query in queries.tolist():
                        at, scores = lists.top(values[offsets[query] : offsets[query + 1]], min(k + 1, len(rows)))
                        others = ids[rows[at]] != ids[query]
                        at, scores = ids[rows[at]][others], scores[others]
                        best = np.lexsort((at, -scores))[:k]
                        found.append((np.full(len(best), ids[query]), at[best], scores[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    return search


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, itself left out.

    Both tables have ``vec_id`` (a whole number, unique) and ``vector`` (whole
    numbers); other columns are ignored. Null and empty vectors and those with null
    components take no part, and only vectors of a query's length are compared with
    it. Scores are exact while they stay below 2**53.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller vec_id. Blocks of queries meet blocks of rows, and the best of each
    block are merged.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.exists("vector", lambda x: x.isNotNull()) & ~F.exists("vector", lambda x: x.isNull())
    pick = lambda df, is_query: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), F.lit(is_query).alias("is_query")).where(usable)
    rows, asked = pick(vectors, False), pick(queries, True)
    row_blocks, query_blocks = 1 + rows.count() // ROWS, 1 + asked.count() // QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).alias("row_block"), every(query_blocks).alias("query_block"))
    asked = asked.select("*", every(row_blocks).alias("row_block"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block"))
    met = rows.unionByName(asked).withColumn("pair", F.col("row_block") * query_blocks + F.col("query_block")).drop("row_block", "query_block")
    found = met.repartition("pair").sortWithinPartitions("pair").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
