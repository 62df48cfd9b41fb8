"""Operators on texts, against plain Python over small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierscope.llm import jaccard_join
from courierscope.llm.jaccard_join import jaccard_components
from courierscope.llm.licenses import evaluate, scan_licenses
from courierscope.llm.packing import pack_documents, plan_best_fit
from courierscope.llm.quality import fit_quality, quality_score
from courierscope.llm.repeated_passages import cut_chunks, remove_repeated_passages
from courierscope.llm.source_mix import mix_sources
from tests.llm.odd_rows import DOCUMENTS, ODD_TEXTS, documents, text, words

WORD = rb"[^\x20\x09-\x0D]+"


def lower(value: str) -> bytes:
    return value.encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def brute_components(texts: list[str | None], size: int, percent: int) -> list[tuple[int, int]]:
    sets = []
    for value in texts:
        found = re.findall(WORD, lower(value or ""))
        sets.append({tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


def near_copies() -> list[str | None]:
    """Made-up groups: copies with a few words changed, chains of them, shared passages, short texts."""
    texts: list[str | None] = list(ODD_TEXTS)
    for group in range(12):
        base = words(120 + 40 * (group % 3), group)
        for copy in range(9):
            changed = list(base)
            for k in range(copy // 2):
                changed[(37 * copy + 11 * k * group) % len(base)] = f"new{copy}{k}"
            texts.append(" ".join(changed).upper() if copy == 3 else "  ".join(changed))
    shared = text(60, 999)
    texts += [f"{text(40, 100 + i)} {shared} {text(40, 200 + i)}" for i in range(30)]
    return texts + ["a b c", "A b  c", "a b", "a b c d"]


@pytest.mark.parametrize(("size", "percent", "region"), [(3, 90, None), (5, 80, None), (5, 80, 2_000)])
def test_similar_documents_are_grouped_exactly(spark, monkeypatch, size, percent, region):
    if region:
        monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region)
    texts = near_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(spark, texts), size, percent).collect()}
    assert [got[i] for i in range(len(texts))] == brute_components(texts, size, percent)


def test_frequent_shingles_bring_no_distant_documents_together(spark):
    draw = np.random.default_rng(8)
    values = [np.unique(draw.integers(0, 20_000, 400)).astype(np.uint64) for _ in range(2_000)]  # each value in 40 made-up sets
    values[7] = np.unique(np.append(values[3][20:], np.arange(10, dtype=np.uint64) + np.uint64(50_000)))
    signatures, ends, spare = jaccard_join.part_signatures(np.concatenate(values), np.concatenate([[0], np.cumsum([len(v) for v in values])]), 90)
    rows = [(i, [], signatures[ends[i] : ends[i + 1]].view(np.int64).tolist(), int(spare[i])) for i in range(len(values))]
    signed = spark.createDataFrame(rows, "doc_id long, first_shingles array<long>, parts array<long>, spare long")
    assert sorted(map(tuple, jaccard_join.find_regions(signed, signed.select("doc_id"), 90).collect())) == [(3, 3), (3, 7)]


@pytest.mark.parametrize("size", [32, 33, 47, 48, 60, 300, 2_000])
def test_similar_sets_share_more_parts_than_they_can_spare(size):
    draw = np.random.default_rng(size)
    for _ in range(50):
        a = np.unique(draw.integers(0, 1 << 60, size, dtype=np.uint64))
        b = draw.permutation(a)[draw.integers(0, size // 10 + 1) :]
        added = (10 * len(b) - 9 * size) // 9
        b = np.sort(np.append(b, draw.integers(0, 1 << 60, added, dtype=np.uint64)))
        if len(b) >= jaccard_join.PARTS_FROM:
            signatures, ends, spare = jaccard_join.part_signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 90)
            assert len(np.intersect1d(signatures[: ends[1]], signatures[ends[1] :])) > spare.max()


def test_a_region_with_distant_documents_is_split_by_pivots():
    sets = [np.arange(100 * (i % 20), 100 * (i % 20) + 60 + i // 20, dtype=np.uint64) for i in range(200)]
    region = jaccard_join._Region(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), 80)
    region.join(np.arange(200))
    assert region.root.tolist() == [i % 20 for i in range(200)]


def test_many_near_copies_in_one_region_are_joined_fast():
    draw = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = []
    for i in range(10_000):
        own = base.copy()
        own[draw.integers(0, 100, 4)] = 1000 + 4 * i + np.arange(4)
        sets.append(np.unique(own))
    region = jaccard_join._Region(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), 80)
    start = time.process_time()
    region.join(np.arange(len(sets)))
    assert (region.root == 0).all() and time.process_time() - start < 5


@pytest.mark.parametrize("seed", range(6))
def test_drifting_copies_are_joined_as_by_comparing_all(seed):
    draw = np.random.default_rng(seed)
    sets = [np.arange(60 + 10 * (seed % 3))]
    for i in range(250):
        own = sets[draw.integers(0, len(sets))].copy()
        own[draw.integers(0, len(own), draw.integers(1, 9))] = 1000 + 10 * i + draw.integers(0, 9)
        sets.append(np.unique(own))
    region = jaccard_join._Region(np.concatenate(sets).astype(np.uint64), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), 80)
    region.join(np.arange(len(sets)))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 5 * len(np.intersect1d(a, sets[j])) >= 4 * len(np.union1d(a, sets[j])):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert region.root.tolist() == label


def test_a_small_source_with_one_huge_document_meets_its_target(spark):
    texts = [text(4000, 1), *(text(20 + 7 * i, i) for i in range(30)), *(text(50, i) for i in range(60))]
    rows = mix_sources(documents(spark, texts, ["a"] * 31 + ["b"] * 60)).collect()
    own = [r for r in rows if r.doc_id < 31]
    assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target


def test_repeated_passages_are_cut_from_later_documents(spark):
    passage = text(60, 1)
    texts = [*ODD_TEXTS, f"{text(50, 2)} {passage} {text(50, 3)}", text(80, 4), f"{text(33, 5)} {passage}", text(90, 6), f"{passage} {text(44, 7)}", text(90, 6)]
    first = len(ODD_TEXTS)
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert set(got) == {first + 2, first + 4, first + 5}
    assert got[first + 5].text == "" and got[first + 5].kept_in == [first + 3]
    for row in (got[first + 2], got[first + 4]):
        assert row.kept_in == [first]
        raw = texts[row.doc_id].encode()
        cut = b"".join(raw[x.start : x.end] for x in row.removed).decode()
        assert cut.strip() in passage and len(cut.split()) >= 25
        own = texts[row.doc_id].replace(passage, "").strip()
        assert own.split()[5:-5] == [x for x in row.text.split() if x in own.split()][5:-5]


def test_a_passage_stands_in_one_earlier_document(spark):
    own = words(100, 1)
    pieces = [" ".join([*words(9, 100 + i), *own[i : i + 20], *words(9, 200 + i)]) for i in range(0, 100, 4)]
    assert remove_repeated_passages(documents(spark, [*pieces, " ".join(own)])).count() == 0


@pytest.mark.parametrize("letters", ["的一是不了人我在有他这中大来上国", "あいうえおかきくけこさしすせそ", "กขคงจฉชซญดตถทธนบปผ"])
def test_passages_without_spaces_are_cut_too(spark, letters):
    draw = random.Random(3)
    passage, *own = ("".join(draw.choices(letters, k=200)) for _ in range(4))
    texts = [own[0] + passage, own[1] + passage + own[2], own[1][:45] + own[2][:45]]
    (row,) = (r for r in remove_repeated_passages(documents(spark, texts[:2])).collect())
    assert row.doc_id == 1 and row.text.startswith(own[1]) and row.text.endswith(own[2]) and len(row.text) < 480
    assert remove_repeated_passages(documents(spark, [*own[:1], texts[2], own[1], own[2]])).count() == 0


def test_the_first_place_in_a_document_keeps_a_looped_passage(spark):
    passage, own = text(60, 1), text(50, 2)
    docs = documents(spark, [f"{own} {' '.join([passage] * 20)}", text(70, 3), f"{text(50, 4)} {passage} {passage}"])
    got = {r.doc_id: r for r in remove_repeated_passages(docs, within=True).collect()}
    assert set(got) == {0, 2} and got[0].kept_in == got[2].kept_in == [0]
    assert got[0].text.startswith(f"{own} {passage}") and len(got[0].text.split()) < 130
    assert len(got[2].text.split()) < 70


def test_cuts_of_a_text_depend_on_nothing_before_it():
    own = " ".join("a b c d e f g h i".split() * 9).encode()
    cuts = set()
    for i in range(50):
        before = text(5, i).encode()
        starts, first = cut_chunks(np.frombuffer(before + own, np.uint8), np.array([0, len(before), len(before + own)]))
        cuts.add(tuple(starts[first[1] :] - len(before)))
    assert len(cuts) == 1


def test_quality_is_learnt_from_labels(spark):
    good, bad = [text(60, i) for i in range(150)], [" ".join(f"{w}!!" for w in words(50, 1000 + i)).upper() for i in range(150)]
    docs = documents(spark, [*good, *bad, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, int(i < 150), None) for i in range(300) if i % 3] + [(4, None, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    rows = docs.select("doc_id", quality_score(fit_quality(docs, labels)).alias("s")).collect()
    assert len(rows) == 300 + len(ODD_TEXTS) and all(0 <= r.s <= 1 for r in rows)
    assert np.mean([(r.s >= 0.7) == (r.doc_id < 150) for r in rows if r.doc_id < 300 and r.doc_id % 3 == 0]) > 0.97
    assert docs.select(quality_score(fit_quality(docs, labels.limit(0))).alias("s")).agg(F.min("s")).first()[0] > 0.7


def test_the_mix_comes_near_its_targets(spark):
    sizes = [1 + 37 * i % 400 for i in range(900)]
    sources = [None if i % 9 == 0 else "abc"[i % 3] if i % 7 else "Z" for i in range(900)]
    texts = [text(n, i) if i % 50 else None for i, n in enumerate(sizes)]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    totals, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken == r.size * r.copies and r.copies <= 3
        totals[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(r.source_size == totals[sources[r.doc_id]] for r in rows) and len(rows) == 900
    weights = dict(zip(["Z", "a", "b", "c", None], [1, 2, 3, 1, 2], strict=True))
    want, full = {}, set()
    while len(want) < 5:
        share = (sum(totals.values()) - sum(3 * totals[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        above = {s for s, w in weights.items() if s not in full and share * w > 3 * totals[s]}
        full |= above
        if not above:
            want = {s: 3 * totals[s] if s in full else share * w for s, w in weights.items()}
    for source, words_wanted in want.items():
        assert target[source] == pytest.approx(words_wanted)
        assert taken[source] == pytest.approx(words_wanted, abs=3)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_licence_expressions():
    assert evaluate("(MIT OR GPL-2.0-only) AND BSD-3-Clause") == ({"mit", "gpl-2.0-only", "bsd-3-clause"}, 0.95)
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0 or Apache-2.0") == ({"gpl-2.0-only", "apache-2.0"}, 0.9)
    assert evaluate("MIT and more") == evaluate("MIT or see the file") == ({"mit"}, 0.95)
    assert evaluate("see the file") is None and evaluate("EPL-2.0 or LicenseRef-own.") == ({"epl-2.0", "licenseref-own"}, 0.3)
    assert evaluate("MIT */") == ({"mit"}, 0.95)
    assert evaluate("") is None and evaluate("(MIT") is None and evaluate("and MIT") is None


def test_long_and_wrapped_licence_expressions_are_read_whole(spark):
    names = [f"mit-{i}" for i in range(300)]
    texts = [f"SPDX-License-Identifier: {' AND '.join(names)} AND GPL-2.0-only\nAND isc", "# SPDX-License-Identifier: (MIT OR\r\n#   Apache-2.0) AND\tGPL-2.0-only\n# AND isc", "SPDX-License-Identifier:\nMIT"]
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: (",".join(sorted([*names, "gpl-2.0-only"])), 0.3), 1: ("apache-2.0,gpl-2.0-only,mit", 0.3), 2: ("", 1.0)}


def test_licence_phrases_stand_at_their_words(spark):
    texts = [*ODD_TEXTS, "All Rights, reserved? all rights-reserved. CC BY", "cc\nbyé cc by-nc", "x SPDX-License-Identifier: MIT OR Apache-2.0\nGeneral Public License", "no all rights", "reserved"]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in scan_licenses(documents(spark, texts)).collect():
        found = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id] or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.encode().split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(found), len(places), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places})) and 0 <= r.score <= 1
        if "SPDX" in (texts[r.doc_id] or ""):
            assert r.labels == "apache-2.0,gpl,mit"


def test_packed_pieces_hold_the_documents_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS[:6], *ODD_TEXTS[7:], "Don't <|endoftext|>it's 1234 §§!? ΣΑΣ İı ﬁ é x", *(text(5 + 13 * i % 300, i) for i in range(60))]
    own = tokenizers.Tokenizer.from_file(path)
    wanted = {i: [*own.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in pack_documents(documents(spark, texts), path, 256).collect():
        assert r.length == len(r.ids) and r.start == 256 * r.piece
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id][r.piece] = r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {d: [x for _, p in sorted(own.items()) for x in p] for d, own in pieces.items()} == wanted
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1 + 1.03 * sum(map(len, wanted.values())) / 256


def test_best_fit_plan_places_each_piece_once():
    counts = {7: 5, 10: 2, 3: 11, 1: 4, 6: 3}
    places = [(length, rank + i, sequence + i, offset) for length, rank, n, sequence, offset in plan_best_fit(counts, 10) for i in range(n)]
    assert {(length, rank) for length, rank, *_ in places} == {(length, i) for length, n in counts.items() for i in range(n)} and len(places) == 25
    used = Counter(cell for length, _, sequence, offset in places for cell in ((sequence, offset + i) for i in range(length)))
    assert max(used.values()) == 1 and len({s for s, _ in used}) == 11


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    for result in (jaccard_components(empty), remove_repeated_passages(empty), mix_sources(empty), scan_licenses(empty)):
        assert result.count() == 0
    if "TOKENIZER_DIR" in os.environ:
        assert pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
