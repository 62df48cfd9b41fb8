"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

On the unit sphere a cosine fixes a Euclidean distance. Each of several tables
projects the normalised vectors on random directions and rounds the results
down to multiples of a width; close vectors fall in the same cell of at least
one table with a known probability. The pairs of a cell are then checked by
cosine in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierscope.llm.arrays import list_column, mix, whole_groups
from courierscope.llm.components import connected_components, local_roots
from courierscope.workspace import checkpoint_root

#: Width of the steps, and the directions of a table for ``FEW`` vectors; each doubling adds a direction.
WIDTH, DIRECTIONS, FEW = 1.5, 8, 500
#: Share of the pairs just at the wanted cosine that no table puts in one cell; closer pairs are missed far less often.
MISSED = 1 / 4000
#: Vectors of one cell or component that a task compares at once; larger ones are compared block by block.
BLOCK = 2048
#: Cells of so many vectors are compared together, step by step; larger ones by a matrix product each.
SMALL = 16


def layout(n: int, cosine: float) -> tuple[int, int]:
    """Tables, and directions of each, for ``n`` vectors."""
    directions = DIRECTIONS + max(0, math.ceil(math.log2(max(n, 1) / FEW)))
    steps = WIDTH / math.sqrt(max(2 - 2 * cosine, 1e-12))
    # The probability that a direction puts two vectors of this distance on one step.
    same = math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-(steps**2) / 2))
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min(same**directions, 1 - 1e-12)))), directions


def cells(tables: int, directions: int):
    """Makes one row for each vector and table: the cell that holds the vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = list_column(batch["embedding"])
            sizes = np.diff(offsets)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                vectors = values[offsets[rows][:, None] + np.arange(size)].astype(np.float64)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                ids = pa.array(batch["vec_id"].to_numpy()[rows])
                for table in range(tables):
                    draw = np.random.default_rng([size, table, 3])
                    steps = np.floor((vectors @ draw.standard_normal((size, directions)) + draw.uniform(0, WIDTH, directions)) / WIDTH)
                    cell = np.full(len(rows), size * tables + table, np.uint64)
                    for step in steps.astype(np.int64).view(np.uint64).T:
                        cell = mix(cell + step)
                    yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), ids], names=["cell", "vec_id"])

    return place


def _unit(column: pa.Array) -> np.ndarray:
    """Normalised vectors in double precision, zero-padded to one length."""
    values, offsets = list_column(column)
    sizes = np.diff(offsets)
    vectors = np.zeros((len(sizes), sizes.max()))
    vectors[np.arange(sizes.max()) < sizes[:, None]] = values
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _runs(table: pa.Table, runs: np.ndarray, over: int = 1) -> Iterator[tuple[int, int, np.ndarray]]:
    """Start and end of each group of more than ``over`` rows, with its vectors."""
    for start, end in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
        if end - start > over:
            yield start, end, _unit(table["embedding"].chunk(0).slice(start, end - start))


def _near_in_small_cells(ids: np.ndarray, column: pa.Array, runs: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within all cells of at most ``SMALL`` vectors at once: each vector with the next one, the one after it, and so on."""
    sizes = np.diff(runs)
    left = np.repeat(np.where(sizes <= SMALL, runs[1:], 0), sizes) - np.arange(len(ids)) - 1
    vectors, links = _unit(column), []
    for step in range(1, SMALL):
        first = np.flatnonzero(left >= step)
        if not len(first):
            break
        near = first[np.einsum("ij,ij->i", vectors[first], vectors[first + step]) >= cosine]
        links.append((ids[near], ids[near + step]))
    return links


def _near_in_cells(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_groups(batches, "cell"):
            ids = table["vec_id"].to_numpy()
            links = _near_in_small_cells(ids, table["embedding"].chunk(0), runs, cosine)
            for start, end, vectors in _runs(table, runs, SMALL):
                a, b = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
                if len(a):
                    node, root = local_roots(ids[start + a], ids[start + b])
                    links.append((node[node != root], root[node != root]))
            if links:
                node, root = local_roots(*(np.concatenate(x) for x in zip(*links, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], names=["a", "b"])

    return compare


def _count_links(cosine: float):
    """Count each vector's partners of the other block, or of its own for a block with itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_groups(batches, "cell"):
            ids, copies, side = (table[x].to_numpy() for x in ("vec_id", "copies", "side"))
            for start, end, vectors in _runs(table, runs):
                group = slice(start, end)
                near = vectors @ vectors.T >= cosine
                np.fill_diagonal(near, False)
                if side[group].any():
                    near &= side[group][:, None] != side[group]
                yield pa.RecordBatch.from_arrays([pa.array(ids[group]), pa.array(near @ copies[group])], names=["vec_id", "n"])

    return count


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal the rows of each group to pairs of blocks, so that every two rows meet.

    Adds ``cell``, the pair's key, and ``side``: 0 for the first block, 1 for the
    second, which only larger groups have.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    dealt = rows.join(sizes, group).withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = dealt.select("*", other)
    key = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return pairs.withColumns({"cell": key, "side": (F.col("block") > F.col("other")).cast("long")}).drop("n", "blocks", "block", "other", *({group} - {"cell"}))


def near_vector_components(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what is linked.

    ``embeddings`` has ``vec_id`` (a whole number, unique) and ``embedding`` (an
    array of numbers); other columns are ignored. Vectors that are null, empty,
    zero, or hold null or non-finite components link with nothing, and vectors
    of different lengths never link. Equal vectors are compared once.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id reachable over links) and
    ``kept`` (whether that is the vector itself).
    """
    checkpoint_root(embeddings.sparkSession)
    kind = "array<float>" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    groups = valid.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    vectors = groups.select(F.col("first_id").alias("vec_id"), "embedding", "copies")

    found = vectors.mapInArrow(cells(*layout(vectors.count(), cosine)), "cell long, vec_id long")
    placed = _in_blocks(found, "cell").select("cell", "vec_id").join(vectors, "vec_id").select("cell", "vec_id", "embedding").repartition("cell").sortWithinPartitions("cell")
    linked = connected_components(placed.mapInArrow(_near_in_cells(cosine), "a long, b long"))

    members = linked.select(F.col("node").alias("vec_id"), "component")
    blocks = _in_blocks(members, "component").join(vectors, "vec_id").select("cell", "vec_id", "embedding", "copies", "side")
    counted = blocks.repartition("cell").sortWithinPartitions("cell").mapInArrow(_count_links(cosine), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("others"))
    known = groups.join(counted.withColumnRenamed("vec_id", "first_id"), "first_id", "left").join(members.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
    known = known.select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    named = valid.join(known, "embedding").select("vec_id", "n_links", "component_id")
    rest = rows.where(~F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    return named.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
