"""The stages of the corpus pipeline on repeated rows and rows without an id, made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.odd_rows import DOCUMENTS, text


def table(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, None, "a", None if t is None else len(t), None, "x") for i, t in rows], DOCUMENTS)


PASSAGE = text(60, 1)
FIRST, SECOND, THIRD, NAMELESS = f"{text(70, 2)} {PASSAGE}", f"{PASSAGE} {text(80, 3)}", text(90, 4), text(75, 5)
ROWS = [(1, FIRST), (2, SECOND), (2, SECOND), (2, SECOND), (3, THIRD), (3, None), (None, NAMELESS), (None, NAMELESS), (None, THIRD)]


def test_one_row_stays_of_similar_and_repeated_ones(spark):
    rows = corpus_pipeline.keep_one_of_similar(spark, table(spark, ROWS), "").collect()
    assert sorted(r.text or "" for r in rows) == sorted([FIRST, SECOND, THIRD, NAMELESS, ""])
    ids = {r.text: r.doc_id for r in rows}
    assert (ids[FIRST], ids[SECOND], ids[THIRD]) == (1, 2, 3) and ids[NAMELESS] >= 1 << 62


def test_repeated_rows_are_not_multiplied(spark):
    rows = corpus_pipeline.cut_repeated_passages(spark, table(spark, ROWS), "").collect()
    assert sorted(r.doc_id for r in rows if r.doc_id < 1 << 62) == [1, 2, 3]
    assert {r.text for r in rows if r.doc_id >= 1 << 62} == {NAMELESS, None}
    second = next(r for r in rows if r.doc_id == 2)
    assert len(second.text) < len(SECOND) and second.n_chars == len(second.text)


@pytest.mark.parametrize("repeats", [1, 3])
def test_the_mix_takes_a_repeated_row_as_one_document(spark, repeats):
    rows = corpus_pipeline.mix_to_weights(spark, table(spark, [(1, FIRST), (None, THIRD)] * repeats), "").collect()
    assert sorted(r.text for r in rows) == sorted([FIRST, THIRD])


def test_different_texts_that_share_an_id_all_stay(spark):
    rows = corpus_pipeline.keep_one_of_similar(spark, table(spark, [(1, FIRST), (1, THIRD), (1, NAMELESS), (1, THIRD)]), "").collect()
    assert sorted(r.text for r in rows) == sorted([FIRST, THIRD, NAMELESS])
    assert len({r.doc_id for r in rows}) == 3 and min(r.doc_id for r in rows) == 1


CLASHING = "doc_id long, text string, source string, rest string, copies long, copy int, row string, made long, kept string, n long"


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_to_weights])
def test_stages_take_columns_of_any_name_and_no_character_count(spark, stage):
    rows = [(i, t, "a", "r", 7, 8, "w", 9, "k", 10) for i, t in [(1, FIRST), (2, THIRD), (2, NAMELESS)]]
    result = stage(spark, spark.createDataFrame(rows, CLASHING), "")
    assert result.columns == [c.split()[0] for c in CLASHING.split(", ")]
    assert sorted((r.text, *r[2:]) for r in result.collect()) == sorted((t, *rest) for _, t, *rest in rows)
    assert stage(spark, spark.createDataFrame([], CLASHING), "").count() == 0


def test_the_classifier_keeps_good_texts_and_all_columns(spark, tmp_path):
    good, bad = [text(60, i) + "." for i in range(40)], ["$$ " * (10 + i) for i in range(40)]
    rows = [(i, t, "a", "r", 7, 8, "w", 9, "k", 10) for i, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(80) if i % 4], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, CLASHING)
    kept = corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(40))
    assert corpus_pipeline.keep_good_texts(spark, docs.limit(0), str(tmp_path)).count() == 0
