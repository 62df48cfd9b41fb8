"""The Merkle manifest, against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courierscope.llm.merkle import add_proofs, proof_siblings, root_from_proof, row_digest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[tuple[str, list[int]]], siblings: dict[int, list[str]], fanout: int) -> str:
    """Root of ``nodes`` (digest, leaves below); appends to each leaf's siblings on the way."""
    while len(nodes) > 1:
        parents = []
        for i in range(0, len(nodes), fanout):
            run = nodes[i : i + fanout]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += [d for j, (d, _) in enumerate(run) if j != k]
            parents.append((h(*[d for d, _ in run]), [leaf for _, below in run for leaf in below]))
        nodes = parents
    return nodes[0][0]


def plain_tree(rows: list[tuple[int, str | None, str]], fanout: int):
    siblings: dict[int, list[str]] = {i: [] for i in range(len(rows))}
    groups: dict[str | None, list[int]] = {}
    for i in sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][2])):
        groups.setdefault(rows[i][1], []).append(i)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: climb([(rows[i][2], [i]) for i in groups[g]], siblings, fanout) for g in names}
    root = climb([(subroots[g], groups[g]) for g in names], siblings, fanout)
    return subroots, siblings, root


@pytest.mark.parametrize(("fanout", "levels", "sizes"), [
    (8, 4, {"en": 100, None: 1, "é": 9}),
    (2, 1, {"en": 37, "de": 16, None: 3, "fr": 1, "": 2}),
    (3, 1, {"en": 82}),
    (3, 2, {str(i): 1 + i * i % 50 for i in range(11)}),
])
def test_proofs_equal_those_of_a_plain_tree(spark, fanout, levels, sizes):
    rows = [(7 * i % 1000, group, h(str(group), str(i))) for group, n in sizes.items() for i in range(n)]
    rows += rows[:2]  # repeated rows are leaves of their own
    frame = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "id long, lang string, leaf string, tree string, node long")
    proven = add_proofs(frame, "lang", "id", fanout, levels)
    got = proven.select("id", "lang", "leaf", "tree", "subroot", "root", proof_siblings("proof").alias("siblings"), root_from_proof("leaf", "proof").alias("folded"),
                        root_from_proof(F.lit("0" * 64), "proof").alias("forged")).collect()
    subroots, siblings, root = plain_tree(rows, fanout)
    assert len(got) == len(rows)
    expected = sorted((repr(r), siblings[i]) for i, r in enumerate(rows))
    assert sorted((repr((r.id, r.lang, r.leaf)), r.siblings) for r in got) == expected
    for r in got:
        assert (r.tree, r.subroot, r.root, r.folded) == ("x", subroots[r.lang], root, root)
        assert r.forged != root


def test_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(12, None, "", "é")], "a long, b string, c string, d string")
    assert row.select(row_digest("a", "b", "c", "d").alias("x")).first().x == h("2:12", "-", "0:", "2:é")


def test_an_empty_table_has_no_proofs(spark):
    assert add_proofs(spark.createDataFrame([], "id long, lang string, leaf string"), "lang", "id").count() == 0
