"""Connected components of a distributed set of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierscope.workspace import checkpoint_root


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the given links and the smallest node it is connected to by them."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, root = local_roots(batch["a"].to_numpy(), batch["b"].to_numpy())
        moved = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(root[moved])], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it reaches.

    ``links`` has long columns ``a`` and ``b``, in either order, repeats
    allowed, nulls ignored. Returns ``node`` and ``component`` for each node
    with a link to another one; others have no row. Each round points all
    neighbours of a node to its smallest neighbour, first from larger to
    smaller nodes and then the other way, so the number of rounds follows the
    logarithm of the longest chain and no node's neighbours meet in one task.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a != b").mapInArrow(_contract, "a long, b long").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        links = smaller.select("a", F.col("low").alias("b")).union(smaller.where("b != low").select("b", "low")).distinct().checkpoint()
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.union(links.select("b", "b").distinct()).toDF("node", "component")
        state = now
