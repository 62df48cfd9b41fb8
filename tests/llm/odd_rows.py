"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, component string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnoprstuvwäé", k=draw.randint(2, 9))) for _ in range(n)]


def text(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """One document per text; the last two columns clash with names that operators use."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None if t is None else len(t), None, "x") for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Null, empty, blank, one word, two words, a word repeated, a very long word, characters of several bytes, controls.
ODD_TEXTS = [None, "", " \n\t ", "Word", "two words", "so " * 400, "x" * 50_000, "é" * 30 + " 漢字   \U0001f600 ß", "a\x00b \x1c c\r\nd"]
