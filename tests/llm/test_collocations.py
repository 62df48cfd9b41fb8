"""Phrase counts and scores, against plain Python over small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from courierscope.llm import collocations
from courierscope.llm.collocations import Words, count_phrases, count_sorted, pack, permute, restore, score_phrases, unpack
from tests.llm.odd_rows import DOCUMENTS, ODD_TEXTS


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, most: int):
    f: Counter = Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            f[(lang or "und",)] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    covered = Counter()
    for p, a in phrases.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                covered[(p[0], *p[i : i + k])] = max(covered[(p[0], *p[i : i + k])], a)
    found: dict[str, list] = {}
    for p, a in phrases.items():
        if 100 * covered[p] < 80 * a:
            cuts = [(2_000_000 * a // (f[p[: k + 1]] + f[(p[0], *p[k + 1 :])]), k, f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, left, right = min(cuts)
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, i + 1, p.decode(), -a, left, right, f[(lang,)], -s) for lang, own in found.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:most]))


def corpus() -> list[tuple[str | None, str | None]]:
    """Made-up texts of a few words that repeat much, with fixed phrases and odd texts among them."""
    draw = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "é", "x\x00y", "漢字", "a", "b", "c", "d"]
    rows = []
    for i in range(400):
        words = draw.choices(vocabulary, k=40)
        words[10:14] = ["carte", "blanche", "for", "all"] if i % 3 else ["new", "York", "City,", "hall"]
        rows.append((" ".join(w + draw.choice(["", "", "", ".", "\t", "\n", "\r\n", ";"]) for w in words), [None, "en", "de", "und"][i % 4]))
    return rows + [(t, "en") for t in ODD_TEXTS]


@pytest.mark.parametrize(("filter_runs", "part_words"), [(1_000_000, 1 << 20), (500, 1 << 10)])
def test_phrases_equal_those_of_plain_counting(spark, monkeypatch, filter_runs, part_words):
    monkeypatch.setattr(collocations, "FILTER_RUNS", filter_runs)
    monkeypatch.setattr(collocations, "PART_WORDS", part_words)
    rows = corpus()
    documents = spark.createDataFrame([(i, t, lang, None, None, None, "x") for i, (t, lang) in enumerate(rows)], DOCUMENTS)
    got = score_phrases(count_phrases(documents, 30), 200)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 30, 200)


def test_words_that_spell_a_language_stay_in_their_own(spark):
    rows = [("mot en main", "de"), ("the de facto und und rule", "en"), ("und en de", None)] * 40  # made up for the test
    documents = spark.createDataFrame([(i, t, lang, None, None, None, "x") for i, (t, lang) in enumerate(rows)], DOCUMENTS)
    assert sorted(map(tuple, score_phrases(count_phrases(documents, 30), 200).collect())) == plain_phrases(rows, 30, 200)


@pytest.mark.parametrize("width", [2, 3, 4])
def test_filters_give_back_every_run_and_count(width):
    draw = np.random.default_rng(width)
    runs = draw.integers(0, 1 << collocations.WORD_BITS, (3000, width), dtype=np.uint64)
    assert (restore(permute(runs)) == runs).all()
    counts = draw.choice([1, 2, 254, 255, 256, 1 << 40], 3000)
    held, total = count_sorted(permute(np.concatenate([runs, runs[:100]])), np.concatenate([counts, counts[:100]]))
    back, again = unpack(pack(held, total))
    assert (back == held).all() and (again == total).all()
    expected = {tuple(r): int(c) * (2 if i < 100 else 1) for i, (r, c) in enumerate(zip(runs.tolist(), counts, strict=True))}
    assert {tuple(r): int(c) for r, c in zip(restore(back).tolist(), again, strict=True)} == expected


def test_words_that_share_a_hash_get_numbers_of_their_own():
    data, offsets, langs = np.frombuffer(b"New york new", np.uint8), np.array([0, 12]), np.array([5], np.uint64)
    plain = Words(data, offsets, langs, {}).numbers.tolist()
    own = 1 << (collocations.WORD_BITS - 1)
    assert plain[0] == plain[2] < own
    assert Words(data, offsets, langs, {(plain[0], 5, b"new"): own, (plain[1], 6, b"york"): own + 1}).numbers.tolist() == [own, plain[1], own]


def test_no_documents_have_no_phrases(spark):
    assert score_phrases(count_phrases(spark.createDataFrame([], DOCUMENTS))).count() == 0
