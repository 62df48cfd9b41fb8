"""Remove passages that a document shares with an earlier one, or repeats itself.

Texts are cut into chunks where a gear rolling hash of the last few bytes has
a chosen pattern, so a cut depends on its surroundings alone and an insertion
moves no cut further on. At each cut a passage of a fixed number of words starts.
Passages are compared by digest over the whole corpus: a match stands in one
piece in another document, however common its chunks are by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierscope.llm.arrays import SPACES, find_words, hash_spans, list_column, slices, tidy

#: A random value for each byte; 16 shifts push a byte out of the 16-bit hash.
_GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, dtype=np.uint16)
#: One word start in four is a cut, one character in eight where no spaces are written, and one in 1024 anywhere.
_WORD_CUT, _SPACELESS_CUT, _ANY_CUT = np.uint16(0x0300), np.uint16(0x0380), np.uint16(0xFFC0)
#: So many bytes before a place decide whether it is a cut.
_HASHED_BYTES = 16

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = 2 h + gear[byte]`` after each byte, in 16 bits."""
    value = _GEAR[data]
    for span in (1, 2, 4, 8):
        older = value[:-span] << np.uint16(span)
        value[span:] += older
    return value


def find_spaceless(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces between words start: Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese."""
    lead = np.flatnonzero(data >= 0xE0)
    first, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    south = ((first == 0xE0) & (second >= 0xB8)) | ((first == 0xE1) & np.isin(second, [0x80, 0x81, 0x9E, 0x9F]))
    return lead[south | ((first >= 0xE3) & (first <= 0xE9)) | ((first == 0xF0) & (second >= 0xA0) & (second <= 0xAF))]


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each chunk starts, and the first chunk's number for each text (one more at the end).

    Each text starts a chunk; no cut splits a character. The next cut comes no
    sooner than the hash has left behind what stands before the text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    value = rolling_hash(data)
    before, space = value[:-1], SPACES[data]
    cut = np.ones(len(data), bool)
    cut[1:] = (~space[1:] & space[:-1] & ((before & _WORD_CUT) == 0)) | (((before & _ANY_CUT) == 0) & ((data[1:] & 0xC0) != 0x80))
    single = find_spaceless(data)
    cut[single[(value[single - 1] & _SPACELESS_CUT) == 0]] = True
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    for i in range(1, _HASHED_BYTES):
        cut[np.minimum(begins + i, len(data) - 1)] = False
    cut[begins] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


def find_passages(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of ``min_words`` words that start with a chunk, and the last one of each text.

    A character of a script without spaces counts as half a word. Returns where
    each starts, where the next word after it starts, its digest, and the first
    stretch's number for each text (one more at the end).
    """
    words, ends, _ = find_words(data, offsets)
    single = find_spaceless(data)
    units = np.union1d(words, single)
    ends = np.minimum(ends[np.searchsorted(words, units, "right") - 1], np.append(units[1:], len(data)))
    first = np.searchsorted(units, offsets)
    halves = np.full(len(units), 2)
    halves[np.searchsorted(units, single)] = 1
    total = np.concatenate([[0], np.cumsum(halves)])

    last = np.searchsorted(total, total[first[1:]] - 2 * min_words, "right") - 1
    starts = np.union1d(cut_chunks(data, offsets)[0], units[last[last >= first[:-1]]])
    text = np.searchsorted(offsets, starts, "right") - 1
    after = np.searchsorted(total, total[np.searchsorted(units, starts)] + 2 * min_words)
    fits = after <= first[text + 1]
    starts, text, after = starts[fits], text[fits], after[fits]
    stops = np.where(after < first[text + 1], np.append(units, 0)[after], offsets[text + 1])
    return starts, stops, hash_spans(data, starts, ends[after - 1]).view(np.int64), np.searchsorted(starts, offsets)


def first_places(digests: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each passage, the number of the first one in its text with the same digest."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((digests, text))
    new = np.ones(len(order), bool)
    new[1:] = (digests[order][1:] != digests[order][:-1]) | (text[order][1:] != text[order][:-1])
    places = np.empty(len(order), np.int64)
    places[order] = order[new][np.cumsum(new) - 1]
    return places


def _passages(min_words: int):
    """The distinct passages of each text, and whether it holds them again further on."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch["text"]):
                starts, stops, digests, first = find_passages(data, offsets, min_words)
                places = first_places(digests, first)
                again = np.zeros(len(starts), bool)
                again[places[starts >= stops[places]]] = True
                kept = np.flatnonzero(places == np.arange(len(places)))
                ids = batch["doc_id"].slice(row, len(offsets) - 1).take(pa.array(np.searchsorted(first, kept, "right") - 1))
                yield pa.RecordBatch.from_arrays([pa.array(digests[kept]), ids, pa.array(again[kept])], names=["digest", "doc_id", "again"])

    return find


def _cut_out(min_words: int):
    """Remove the passages whose digests were found in earlier documents or earlier in the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, bounds = list_column(batch["digests"])
            holders, _ = list_column(batch["holders"])
            ids = batch["doc_id"].to_numpy()
            for row, data, offsets in slices(batch["text"]):
                texts, spans, firsts = [], [], []
                starts, stops, digests, first = find_passages(data, offsets, min_words)
                later = starts >= stops[first_places(digests, first)]
                for i in range(len(offsets) - 1):
                    own = slice(first[i], first[i + 1])
                    theirs = slice(bounds[row + i], bounds[row + i + 1])
                    order = np.argsort(known[theirs])
                    at = order[np.minimum(np.searchsorted(known[theirs], digests[own], sorter=order), len(order) - 1)]
                    hit = (known[theirs][at] == digests[own]) & (later[own] | (holders[theirs][at] < ids[row + i]))
                    begins, ends = starts[own][hit], stops[own][hit]
                    apart = np.flatnonzero(begins[1:] > ends[:-1]) + 1
                    kept, removed, begin = [], [], int(offsets[i])
                    for a, b in zip([0, *apart.tolist()], [*apart.tolist(), len(begins)], strict=True):
                        if a < b:
                            start, end = int(begins[a]), int(ends[b - 1])
                            while start > offsets[i] and not SPACES[data[start - 1]] and SPACES[data[end - 1]]:
                                end -= 1  # the space still parts what stands around the passage
                            kept.append(data[begin:start].tobytes())
                            removed.append({"start": start - int(offsets[i]), "end": end - int(offsets[i])})
                            begin = end
                    texts.append(b"".join([*kept, data[begin : offsets[i + 1]].tobytes()]).decode("utf-8", "replace"))
                    spans.append(removed)
                    firsts.append(np.unique(holders[theirs][at[hit]]).tolist())
                columns = [batch["doc_id"].slice(row, len(texts)), pa.array(texts, pa.string()), pa.array(spans, _SPANS), pa.array(firsts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "removed", "kept_in"])

    return cut


def remove_repeated_passages(documents: DataFrame, min_words: int = 25, within: bool = False) -> DataFrame:
    """Find passages that stand in an earlier document too, and the texts without them.

    ``documents`` has ``doc_id`` (a whole number, unique) and ``text``; other
    columns are ignored. The document with the smallest doc_id keeps a passage.
    Every word removed belongs to ``min_words`` words or more that stand in one piece
    in an earlier document. Passages are compared from cut to cut, so a few shared
    words can remain at their edges. Where a script has no spaces between words, as in
    Chinese, Japanese or Thai, two characters count as a word.
    Repeats within one document are left alone unless ``within`` is set; then the
    first place in the corpus keeps a passage. Null or empty texts stay as they are.

    Returns one row per document that loses a passage: ``doc_id``, ``text`` (what
    remains), ``removed`` (byte spans of the UTF-8 text, in order) and ``kept_in``
    (the documents that keep what was removed).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    passages = texts.mapInArrow(tidy(_passages(min_words)), "digest long, doc_id long, again boolean")
    if not within:
        passages = passages.withColumn("again", F.lit(False))
    repeated = passages.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("n")).where("n > 1").drop("n")
    found = passages.join(repeated, "digest").where("holder < doc_id or again")
    by_document = found.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "holder")).alias("found"))
    joined = texts.join(by_document, "doc_id").select("doc_id", "text", F.col("found.digest").alias("digests"), F.col("found.holder").alias("holders"))
    cut = joined.mapInArrow(tidy(_cut_out(min_words)), "doc_id long, text string, removed array<struct<start:long,end:long>>, kept_in array<long>")
    return cut.where(F.size("removed") > 0)
