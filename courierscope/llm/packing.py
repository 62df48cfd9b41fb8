"""Tokenize documents and pack them into sequences of a fixed length, best fit first.

Packing is bulk-synchronous. Documents are ranked by length and sequences by
the gap they have left. In each step all documents of one length, longest
first, look for their successor among the gaps: the smallest one that holds
them. Where several want the same gap, rank decides who gets which sequence
and who looks on; then the gaps are updated. Equal lengths and equal gaps
behave alike, so the sweeps run over counts for each length, at most as many
as a sequence has tokens, and the ranking and placing of documents over Spark's
partitions.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courierscope.llm.arrays import find_words, hash_spans, slices, tidy
from courierscope.workspace import checkpoint_root

#: Distinct words whose ids a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_500_000
#: Documents of one length are ranked in groups of about this size.
RANKED_TOGETHER = 100_000
_PIECE_END, _WORD_END = "\n", " "


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values of all ranges one after another."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)]


class WordTokenizer:
    """Ids of texts by a word-end BPE tokenizer that drops white space, learnt once for each distinct word.

    ``source`` is the tokenizer's JSON text. A merge table with a closing
    character in place of the word-end suffix gives the same ids several times
    faster; words with special tokens or unusual white space go through the
    tokenizer itself.
    """

    def __init__(self, source: str):
        self.full = Tokenizer.from_str(source)
        spec = json.loads(source)
        self.special = tuple(x["content"] for x in spec["added_tokens"])
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split, suffix = regex.compile(split), model["end_of_word_suffix"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; others follow from 256 on
        others = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        end = _PIECE_END.encode()

        def raw(token: str) -> bytes:
            whole = token.endswith(suffix)
            return bytes(byte_of[c] for c in (token.removesuffix(suffix) if whole else token)) + end * whole

        merged = [raw("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        singles = [bytes([b]) for b in range(256)]
        ranks = {token: i for i, token in enumerate(dict.fromkeys([*singles, *(b + end for b in singles), *merged]))}
        ids = {raw(token): i for token, i in model["vocab"].items() if token not in self.special}
        self.ids = np.array([ids.get(token, 0) for token in ranks], np.uint32)
        self.word_end = ranks[_WORD_END.encode()]
        self.merges = tiktoken.Encoding("words", pat_str=rf"[^{_PIECE_END}{_WORD_END}]+{_PIECE_END}|{_WORD_END}", mergeable_ranks=ranks, special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.known, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.found: list[np.ndarray] = []
        self.n_found = 0

    def encode_words(self, words: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``n`` words, each followed by a space, and how many each word has."""
        text = words.decode("utf-8", "replace")
        normal = self.full.normalizer.normalize_str(text)
        if normal.count(_WORD_END) == n and not any(x in text for x in self.special):
            ranks = self.merges.encode_to_numpy(self.split.sub(rf"\g<0>{_PIECE_END}", normal), disallowed_special=())
            ends = np.flatnonzero(ranks == self.word_end)
            return self.ids[np.delete(ranks, ends)], np.diff(ends, prepend=-1) - 1
        found = [np.array(x.ids, np.uint32) for x in self.full.encode_batch(text.split(_WORD_END)[:n], add_special_tokens=False)]
        return np.concatenate(found), np.array([len(x) for x in found])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start."""
        starts, ends, first = find_words(data, offsets)
        distinct, example, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            begin, size = starts[example[new]], (ends - starts)[example[new]]
            spaced = np.full(int(size.sum()) + len(size), ord(_WORD_END), np.uint8)
            spaced[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = _gather(data, begin, size)
            ids, counts = self.encode_words(spaced.tobytes(), len(size))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.starts = np.insert(self.starts, at[new], self.n_found + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, at[new], counts)
            self.found = [np.concatenate([*self.found, ids])]
            self.n_found += len(ids)
            at = np.searchsorted(self.known, distinct)
        if not len(word):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        counts = self.counts[at][word]
        return _gather(self.found[0], self.starts[at][word], counts), np.concatenate([[0], np.cumsum(counts)])[first]


def _pieces(source, capacity: int, end_id: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(source.value)
        for batch in batches:
            for row, data, offsets in slices(batch["text"]):
                ids, bounds = tokenizer.encode(data, offsets)
                ended = np.full(len(ids) + len(offsets) - 1, end_id, np.uint32)
                ended[np.arange(len(ids)) + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))] = ids
                bounds = bounds + np.arange(len(offsets))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                document = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[document] - start, capacity)
                at = bounds[document] + start
                raw = ended.astype("<u4").tobytes()
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                columns = [batch["doc_id"].slice(row, len(sizes)).take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, bounds[-1]), pa.int32()), pa.array(ended.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces, given as a count for each length, into as few sequences as best fit can.

    Returns (length, first rank, how many, first sequence, offset): pieces of one
    length with consecutive ranks go to consecutive sequences at one offset.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []
    sequences: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in sequences:
                insort(gaps, gap)
            sequences.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            successor = bisect_left(gaps, length)
            if successor < len(gaps):
                gap = gaps[successor]
                first, n = sequences[gap].pop()
                taken = min(n, left)
                if taken < n:
                    sequences[gap].append((first + taken, n - taken))
                elif not sequences[gap]:
                    del sequences[gap], gaps[successor]
                plan.append((length, rank, taken, first, capacity - gap))
                leave(gap - length, first, taken)
                rank, left = rank + taken, left - taken
            else:
                deep = min(capacity // length, left)
                wide = left // deep
                for level in range(deep):
                    plan.append((length, rank, wide, opened, level * length))
                    rank += wide
                left -= deep * wide
                leave(capacity - deep * length, opened, wide)
                opened += wide
    return plan


def _place(plan: list[tuple[int, int, int, int, int]]):
    length, rank, _, sequence, offset = (np.array(x, np.int64) for x in zip(*sorted(plan), strict=True)) if plan else [np.zeros(1, np.int64)] * 5
    keys = length << 40 | rank

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = lengths.to_numpy() << 40 | ranks.to_numpy()
        at = np.searchsorted(keys, wanted, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[at] + wanted - keys[at]), pa.array(offset[at])], names=["sequence_id", "offset"])

    return place


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` (a whole number; repeated rows are packed as
    often as they stand) and ``text``; other columns are ignored. ``tokenizer`` is
    the path of a word-end BPE tokenizer file, read on the driver. A document is
    its text's ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Only longer documents are cut, into pieces of ``capacity`` tokens and a rest.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``ids`` if ``keep_ids``, ``sequence_id`` and
    ``offset`` (the place in its sequence; sequences have no gaps before their end).
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    with open(tokenizer, encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    pieces = texts.mapInArrow(tidy(_pieces(source, capacity, end_id, keep_ids)), schema).checkpoint()

    groups = 1 + pieces.count() // RANKED_TOGETHER
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = dealt.groupBy("length", "group").agg(F.count("*").alias("n")).checkpoint()
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("rank", within).join(before, ["length", "group"])
    placed = ranked.withColumn("place", _place(plan_best_fit(by_length, capacity))("length", (F.col("rank") + F.col("before")).cast("long")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
