"""Find licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all phrases in a single pass over a text's
words. Behind an SPDX tag stands an expression such as ``(MIT OR GPL-2.0-only)
AND BSD-3-Clause``, which a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierscope.llm.arrays import LOWER, find_words, slices

#: Phrases that are always looked for, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, and the licence they name.
NOTICES = {
    "mit license": "mit", "permission is hereby granted free of charge": "mit",
    "apache license": "apache-2.0", "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl", "lesser general public license": "lgpl", "affero general public license": "agpl",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0": "cc0", "public domain": "public-domain",
}
_TAG = "spdx license identifier"
#: How freely a text may be reused under a licence whose name starts so; the longest start counts.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "mit": 0.95, "bsd": 0.95, "isc": 0.95, "apache": 0.9, "cc-by": 0.9,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.1, "cc-by-nc": 0.1, "reserved": 0.0,
}
_UNKNOWN = 0.3
#: What can stand in an SPDX expression: a name with a version, an exception, a reference, or one of the plain names.
_NAME = re.compile(
    r"[a-z][a-z0-9.+-]*-v?[0-9][a-z0-9.+-]*|[a-z0-9.+-]+-exception|licenseref-[a-z0-9.+-]+"
    r"|(mit|bsd|apache|mpl|a?gpl|lgpl|cc-by)(-[a-z0-9.+-]+|v?[0-9.]+\+?)?|cc0|isc|unlicense|zlib|wtfpl|ncsa|postgresql|curl|ruby|x11|libpng|openssl"
)
#: ASCII letters and digits and everything beyond ASCII make words.
_GAPS = np.array([not (48 <= b <= 57 or 97 <= b <= 122 or b >= 128) for b in range(256)])
_BINDS = {"or": 1, "and": 2, "with": 3}
#: A line break is a token together with the comment marks that lead the next line.
_TOKEN = re.compile(rb"[\r\n][\s#*/;%!-]*|[()]|[A-Za-z0-9.+-]+|\S")
_COLON = re.compile(rb"[: \t]*")


def freedom(licence: str) -> float:
    starts = [x for x in FREEDOM if licence.startswith(x)]
    return FREEDOM[max(starts, key=len)] if starts else _UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences an expression names and how freely it lets a text be reused.

    ``or`` leaves the choice to the reader, ``and`` binds to both sides, and
    ``with`` adds an exception, which doesn't change the licence. Reads as far as the
    expression goes, past line breaks only inside parentheses; a word that names no licence
    ends it. ``None`` if none starts here.
    """
    return _evaluate(_TOKEN.finditer(expression.encode()))


def _evaluate(tokens: Iterator[re.Match[bytes]]) -> tuple[set[str], float] | None:
    """``evaluate`` on tokens that are read only as far as the expression goes."""
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        (right, b), (left, a) = values.pop(), values.pop()
        name = waiting.pop()
        if name != "with":
            left |= right
            a = max(a, b) if name == "or" else min(a, b)
        values.append((left, a))

    operand = True
    for match in tokens:
        token = match.group().decode("latin-1").lower()
        if token[0] in "\r\n" and "(" in waiting:
            continue
        if operand and token == "(":
            waiting.append(token)
        elif operand and _NAME.fullmatch(name := token.rstrip(".")):
            values.append(({name}, freedom(name)))
            operand = False
        elif not operand and token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand and waiting and waiting[-1] in _BINDS:
        waiting.pop()  # the text went on with a plain "and" or "or"
    if not values or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    """Phrases between spaces; their UTF-8 bytes stand for one character each."""
    found = {_TAG: ("tag", "")} | {x: ("notice", y) for x, y in NOTICES.items()} | {x: ("base", y) for x, y in PHRASES.items()}
    automaton = ahocorasick.Automaton()
    for phrase, (kind, label) in found.items():
        own = phrase.encode().decode("latin-1")
        automaton.add_word(f" {own} ", (kind, label, len(own)))
    automaton.make_automaton()
    return automaton


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    for batch in batches:
        for row, raw, offsets in slices(batch["text"]):
            data = LOWER[raw]
            starts, ends, first = find_words(data, offsets, _GAPS)
            # Every word followed by one space, every text led by one: a phrase then can't cross texts.
            sizes = ends - starts
            at = np.cumsum(sizes + 1) - sizes - 1 + np.searchsorted(first[1:], np.arange(len(starts)), "right") * 2 + 1
            line = np.full(int((sizes + 1).sum()) + 2 * len(offsets), ord("\n"), np.uint8)
            line[np.arange(sizes.sum()) + np.repeat(at - (np.cumsum(sizes) - sizes), sizes)] = data[np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]
            line[at + sizes] = ord(" ")
            line[at[first[:-1][first[:-1] < first[1:]]] - 1] = ord(" ")
            places = [[] for _ in range(len(offsets) - 1)]
            for end, (kind, label, size) in automaton.iter(line.tobytes().decode("latin-1")):
                word = int(np.searchsorted(at, end - size))
                text = int(np.searchsorted(first, word, "right")) - 1
                places[text].append((word - int(first[text]), kind, label))
            rows = []
            for i, found in enumerate(places):
                base = [(word, label) for word, kind, label in found if kind == "base"]
                labels = {label for _, kind, label in found if kind != "tag"}
                scores = [1.0, *map(freedom, labels)]
                for word, kind, _ in found:
                    if kind == "tag":
                        start = int(ends[first[i] + word + 2])
                        end = int(offsets[i + 1])
                        if parsed := _evaluate(_TOKEN.finditer(raw, _COLON.match(raw, start, end).end(), end)):
                            labels |= parsed[0]
                            scores.append(parsed[1])
                words = [word for word, _ in base]
                rows.append((int(first[i + 1] - first[i]), len(base), min(words, default=None), max(words, default=None), ",".join(sorted({x for _, x in base})), ",".join(sorted(labels)), min(scores)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(rows)), *(pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True))], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence notices of each whole text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of letters and digits, A-Z lower-cased, and of characters beyond ASCII; a
    null or empty text has none.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_base`` (places of the
    fixed ``PHRASES``), ``first_word`` and ``last_word`` (their first and last place,
    counted in words from 0; null without any), ``base_labels`` (theirs), ``labels``
    (with those of ``NOTICES`` and of SPDX expressions), both distinct, sorted and
    comma-joined, and ``score``: how freely the text may be reused by its strictest
    notice, 1 without any.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
