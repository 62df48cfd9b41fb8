"""A Merkle manifest of a dataset: a digest that changes with any row, and a proof for each row.

Rows are the leaves of one tree per group, and the groups' roots those of a last
tree. Each block of neighbouring leaves hashes its own subtree. The blocks then
exchange roots as in a butterfly network: in each round a block meets, from each of
the parent's other subtrees, the one block that stands at the same place as itself,
and all of them hash the parent for themselves. So every block knows the whole way
to the root after a number of rounds that follows the logarithm of their number,
and nothing is handed down the tree again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.llm.arrays import tidy, whole_groups
from courierscope.operators.lookups import broadcast_if_small
from courierscope.workspace import checkpoint_root

#: One entry per level up to the root: a node's place among its siblings, and the others' digests.
PROOF = T.ArrayType(T.StructType().add("place", T.IntegerType()).add("siblings", T.ArrayType(T.StringType())))
_PROOF = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row in lower-case hex: per value its length in UTF-8 bytes, a colon and its text; ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_siblings(proof: Column | str) -> Column:
    """All digests of a proof in one array, from the leaf's level to the root's."""
    return F.flatten(F.transform(proof, lambda step: step["siblings"]))


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from ``leaf`` and the siblings on its way up."""

    def parent(digest: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], 1, step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, F.size(step["siblings"]))
        return F.sha2(F.concat(F.array_join(before, ""), digest, F.array_join(after, "")), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``node``, a row's number from 0 in its tree by ``order``, and ``last``, the highest one there."""
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = sorted_rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)).checkpoint()
    runs = placed.groupBy(tree, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(tree)
    runs = runs.select(tree, "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), (F.sum("n").over(whole) - 1).alias("last"))
    return placed.join(broadcast_if_small(runs), [tree, "part"]).withColumn("node", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _subtree(digests: list[str], fanout: int, levels: int, alone: bool) -> tuple[str, list[list[dict]]]:
    """Root of neighbouring leaves, and each leaf's proof up to it."""
    proofs: list[list[dict]] = [[] for _ in digests]
    width = 1
    for _ in range(levels):
        if alone and len(digests) == 1:
            break
        runs = [digests[i : i + fanout] for i in range(0, len(digests), fanout)]
        steps = [{"place": place, "siblings": run[:place] + run[place + 1 :]} for run in runs for place in range(len(run))]
        for leaf, proof in enumerate(proofs):
            proof.append(steps[leaf // width])
        digests, width = [sha256("".join(run).encode()).hexdigest() for run in runs], width * fanout
    return digests[0], proofs


def _block_roots(fanout: int, levels: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_groups(batches, "run"):
            for start, end in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
                root, _ = _subtree(table["leaf"][start:end].to_pylist(), fanout, levels, table["last"][start].as_py() < fanout**levels)
                first = table.slice(start, 1).select(["tree", "block", "last"])
                yield from first.append_column("digest", pa.array([root])).to_batches()

    return work


def _leaf_proofs(fanout: int, levels: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_groups(batches, "run"):
            for start, end in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True):
                block = table.slice(start, end - start)
                way = block["way"][0].as_py()
                _, proofs = _subtree(block["leaf"].to_pylist(), fanout, levels, way["alone"])
                proven = block.select(["own"])
                for name in ("subroot", "root"):
                    proven = proven.append_column(name, pa.array([way[name]] * len(proofs)))
                yield from proven.append_column("proof", pa.array([p + way["proof"] for p in proofs], _PROOF)).combine_chunks().to_batches()

    return work


def _in_blocks(leaves: DataFrame) -> DataFrame:
    """Bring each block together, with its leaves in order; ``run`` tells neighbouring blocks apart."""
    return leaves.withColumn("run", F.xxhash64("tree", "block")).repartition("tree", "block").sortWithinPartitions("run", "tree", "block", "node")


def exchange(nodes: DataFrame, fanout: int) -> DataFrame:
    """Give every node of a forest its tree's root and the proof that leads there.

    ``nodes`` has ``tree``, ``node`` (numbered from 0), ``last`` (the tree's highest
    number) and ``digest``. Returns the same rows with ``digest`` now the root, and
    ``proof``. In a round nodes ``step`` apart meet in groups of at most ``fanout``.
    Where a group lacks a node because the tree ends earlier, the tree's last node
    takes its place, since it has the same ancestor.
    """
    state = nodes.withColumn("proof", F.array().cast(PROOF))
    highest, step = nodes.agg(F.max("last")).first()[0] or 0, 1
    while highest // step:
        ancestor, top = F.floor(F.col("node") / step), F.floor(F.col("last") / step)
        lane, place = F.col("node") % step, (ancestor % fanout).cast("int")
        stands_in = (F.col("node") == F.col("last")) & (place > 0)
        offers = state.withColumns({"place": place, "parent": F.floor(ancestor / fanout), "open": top > 0, "lane": F.explode(F.when(stands_in, F.sequence(lane, F.lit(step - 1))).otherwise(F.array(lane)))})
        run = F.sort_array(F.collect_list(F.struct("place", "digest")).over(Window.partitionBy("tree", "parent", "lane")))
        met = offers.withColumn("run", run).where(F.col("lane") == F.col("node") % step)
        siblings = F.transform(F.filter("run", lambda x: x["place"] != F.col("place")), lambda x: x["digest"])
        parent = F.sha2(F.array_join(F.transform("run", lambda x: x["digest"]), ""), 256)
        state = met.select(
            "tree",
            "node",
            "last",
            F.when(F.col("open"), parent).otherwise(F.col("digest")).alias("digest"),
            F.when(F.col("open"), F.concat("proof", F.array(F.struct("place", siblings.alias("siblings"))).cast(PROOF))).otherwise(F.col("proof")).alias("proof"),
        )
        step *= fanout
    return state


def add_proofs(leaves: DataFrame, group: str, order: str, fanout: int = 8, levels: int = 4) -> DataFrame:
    """Build the tree over ``leaves`` and give each row its proof.

    ``leaves`` has a digest per row in ``leaf`` (not NULL), the text column ``group`` and
    the column ``order``; all its columns are kept, except that ``subroot``, ``root`` and
    ``proof`` are replaced. Per group, rows ascend by ``order``, NULL first; rows equal
    in it ascend by ``leaf``, so repeated rows change nothing. Every ``fanout``
    neighbours become a node until one is left, the group's ``subroot``; subroots,
    NULL group first, others by their bytes, become ``root`` likewise. An empty table
    gives no rows. One task hashes ``fanout ** levels`` leaves at a time.
    """
    checkpoint_root(leaves.sparkSession)
    own = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(F.struct(*own).alias("own"), F.col(order).alias("order"), "leaf", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-")).alias("tree"))
    size = fanout**levels
    placed = _numbered(rows, "tree", ["order", "leaf"]).withColumn("block", F.floor(F.col("node") / size))
    hashed = _in_blocks(placed.select("tree", "block", "node", "last", "leaf")).mapInArrow(tidy(_block_roots(fanout, levels)), "tree string, block long, last long, digest string")
    blocks = exchange(hashed.select("tree", F.col("block").alias("node"), F.floor(F.col("last") / size).alias("last"), "digest"), fanout).checkpoint()

    groups = _numbered(blocks.where("node = 0").select(F.lit("").alias("all"), "tree", F.col("digest").alias("subroot")), "all", ["tree"])
    tops = exchange(groups.select(F.col("all").alias("tree"), "node", "last", F.col("subroot").alias("digest")), fanout)
    tops = groups.select("node", "tree", "subroot").join(tops.select("node", F.col("digest").alias("root"), F.col("proof").alias("top")), "node").drop("node").checkpoint()

    # The first leaf of each block brings the block's way to the root along.
    way = F.struct("subroot", "root", F.concat("proof", "top").alias("proof"), (F.col("last") == 0).alias("alone"))
    ways = blocks.join(broadcast_if_small(tops), "tree").select("tree", (F.col("node") * size).alias("node"), way.alias("way"))
    proven = _in_blocks(placed.join(broadcast_if_small(ways), ["tree", "node"], "left"))
    result = T.StructType([placed.schema["own"]]).add("subroot", T.StringType()).add("root", T.StringType()).add("proof", PROOF)
    return proven.mapInArrow(tidy(_leaf_proofs(fanout, levels)), result).select("own.*", "subroot", "root", "proof")
