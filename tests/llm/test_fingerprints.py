"""Fingerprints of texts: which windows they select, and what their likeness says."""

from __future__ import annotations

from collections import Counter

import numpy as np

from courierscope.llm import fingerprints
from courierscope.llm.fingerprints import WINDOW, add_fingerprints, compare, level_ranks, likeness, select_windows, window_levels
from tests.llm.odd_rows import DOCUMENTS, ODD_TEXTS, documents, text


def test_window_levels_follow_entropy():
    data = np.frombuffer((text(80, 1) + "a" * 40 + "abcd" * 9).encode(), np.uint8)
    expected = []
    for i in range(len(data) - WINDOW + 1):
        shares = np.array(list(Counter(data[i : i + WINDOW].tolist()).values())) / WINDOW
        expected.append(-(shares * np.log2(shares)).sum() / np.log2(WINDOW) * (fingerprints.LEVELS - 1))
    assert np.abs(window_levels(data) - np.array(expected)).max() <= 1.01


def test_windows_are_selected_by_their_neighbourhood_alone():
    ranks = np.random.default_rng(1).permutation(fingerprints.LEVELS)
    shared = text(300, 2)
    texts = [shared, text(50, 3) + shared + text(50, 4), "", "short", shared]
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    hashes, of = select_windows(np.concatenate(data), offsets, ranks)
    own = [set(hashes[of == i].tolist()) for i in range(5)]
    alone = select_windows(data[0], np.array([0, len(data[0])]), ranks)[0]
    assert own[0] == own[4] == set(alone.tolist())
    assert len(own[0] & own[1]) > 0.9 * len(own[0])
    assert (len(own[2]), len(own[3])) == (0, 1)


def test_likeness_is_the_share_of_text_that_two_documents_have_in_common(spark):
    base, other = text(1500, 5), text(1500, 6)
    texts = [base, base[: len(base) * 3 // 4] + other[: len(base) // 4], base[len(base) // 2 :], other, base, None, "", *ODD_TEXTS]
    ranks = level_ranks(documents(spark, texts))
    made = add_fingerprints(documents(spark, texts), {"text": "print"}, ranks)
    assert made.columns == ["doc_id", "lang", "source", "n_chars", "score", "component", "print"]
    prints = {r.doc_id: bytes(r["print"]) for r in made.collect()}
    like = [compare(prints[0], prints[i]) for i in range(7)]
    assert like[0] == like[4] == 1 and like[3] < 0.05 and like[5] == like[6] == 0
    assert 0.65 < like[1] < 0.85 and like[2] > 0.8
    assert prints[5] == prints[6] == b"" and compare(b"", b"") == 1
    assert all(compare(prints[i], prints[j]) == compare(prints[j], prints[i]) for i in prints for j in prints)
    pairs = spark.createDataFrame([(prints[0], prints[1]), (None, prints[1]), (None, None)], "a binary, b binary")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [like[1], 0, 1]


def test_an_empty_table_has_ranks_and_no_fingerprints(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert sorted(level_ranks(empty)) == list(range(fingerprints.LEVELS))
    assert add_fingerprints(empty, {"text": "print"}, level_ranks(empty)).count() == 0
