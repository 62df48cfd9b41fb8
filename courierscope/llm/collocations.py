"""Phrases whose words stand together far more often than apart.

Word runs are counted in counting quotient filters. A run of words is packed as
the numbers of its words and permuted invertibly; the first bits, the quotient, say
where its counter lies, and all other bits are stored beside the counter. So
nothing is lost: a filter gives back each run with its exact count, in less
space than the words take. Tasks fill filters of their own, whose parts are
merged by quotient, each in order.

A phrase is never more frequent than a part of it. Therefore runs are counted only
where each of their words, later each of their word pairs, may be frequent by
a bit map of fixed size. It lets some rare runs through and holds no frequent one back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierscope.llm.arrays import LOWER, find_words, hash_spans, make_lists, mix, slices, tidy, whole_groups
from courierscope.operators.lookups import broadcast_if_small
from courierscope.workspace import checkpoint_root

#: Bytes that end a piece of text; no phrase goes across.
BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_SEPARATORS = BREAKS | np.isin(np.arange(256), [9, 32])
#: Bits of a word's number. Words that share a hash of one bit less get numbers of their own above all hashes.
WORD_BITS = 48
_WORD = np.uint64((1 << WORD_BITS) - 1)
#: Bits that tell which runs may be frequent: eight megabytes at any size.
MARKS = 1 << 26
#: Word runs that a task collects before it writes them as a filter.
FILTER_RUNS = 1_000_000
#: Words of the corpus for each part of the filters.
PART_WORDS = 1 << 20
#: Tasks that rank the phrases of one language.
SHARES = 64
#: Texts are worked on in slices of about this many bytes, so that repeated words meet.
SLICE_BYTES = 1 << 21
_QUOTIENT = 16


def _factors(width: int) -> np.ndarray:
    return 2 * np.random.default_rng(13).integers(1, 1 << 62, 8, dtype=np.uint64)[:width] + np.uint64(1)


def permute(runs: np.ndarray) -> np.ndarray:
    """Make each run's first number depend on all of them; ``restore`` undoes it."""
    return np.column_stack([(runs[:, 0] + mix((runs[:, 1:] * _factors(runs.shape[1] - 1)).sum(1, np.uint64))) & _WORD, runs[:, 1:]])


def restore(runs: np.ndarray) -> np.ndarray:
    """The runs that ``permute`` was given."""
    return np.column_stack([(runs[:, 0] - mix((runs[:, 1:] * _factors(runs.shape[1] - 1)).sum(1, np.uint64))) & _WORD, runs[:, 1:]])


def count_sorted(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort permuted runs and add up the counts of equal ones."""
    order = np.lexsort(runs.T[::-1])
    runs = runs[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(runs)), bool), (runs[1:] != runs[:-1]).any(1)]))
    return runs[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def pack(runs: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter part: for each quotient in use its number of runs, then all remainders, then all counters.

    Numbers are stored in as many bytes as they need; counters from 255 follow in full.
    """
    quotients, lengths = np.unique(runs[:, 0] >> np.uint64(WORD_BITS - _QUOTIENT), return_counts=True)
    head = np.array([len(quotients), len(runs), runs.shape[1]], np.uint32)
    own = runs.astype("<u8").view(np.uint8).reshape(len(runs), -1, 8)[:, :, : WORD_BITS // 8].reshape(len(runs), -1)
    rest = np.delete(own, slice((WORD_BITS - _QUOTIENT) // 8, WORD_BITS // 8), axis=1)
    large = counts[counts >= 255].astype(np.uint64)
    return b"".join(x.tobytes() for x in (head, quotients.astype(np.uint16), lengths.astype(np.uint32), rest, np.minimum(counts, 255).astype(np.uint8), large))


def unpack(part: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The permuted runs of a filter part, in order, and their counts."""
    used, n, width = np.frombuffer(part, np.uint32, 3).tolist()
    at = 12
    quotients, at = np.frombuffer(part, np.uint16, used, at), at + 2 * used
    lengths, at = np.frombuffer(part, np.uint32, used, at), at + 4 * used
    kept = width * (WORD_BITS // 8) - _QUOTIENT // 8
    rest, at = np.frombuffer(part, np.uint8, n * kept, at).reshape(n, kept), at + n * kept
    low = (WORD_BITS - _QUOTIENT) // 8
    own = np.zeros((n, width, 8), np.uint8)
    own[:, 0, :low] = rest[:, :low]
    own[:, 1:, : WORD_BITS // 8] = rest[:, low:].reshape(n, width - 1, -1)
    runs = own.reshape(n, -1).view("<u8").astype(np.uint64)
    runs[:, 0] |= np.repeat(quotients, lengths).astype(np.uint64) << np.uint64(WORD_BITS - _QUOTIENT)
    counts = np.frombuffer(part, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(part[at + n :], np.uint64)
    return runs, counts


class Words:
    """The words of a slice of texts, in order: bytes, language, number, and whether a new piece of text starts there."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, clashes: dict[tuple[int, int, bytes], int]):
        self.data = LOWER[data]
        self.starts, self.ends, first = find_words(self.data, offsets, _SEPARATORS)
        self.text = np.repeat(np.arange(len(langs)), np.diff(first))
        # The language is mixed once more, else the word "de" in "en" would equal "en" in "de".
        self.hashes = mix(hash_spans(self.data, self.starts, self.ends) + mix(langs)[self.text])
        self.numbers = self.hashes >> np.uint64(65 - WORD_BITS)
        if clashes:
            shared = np.unique(np.array([n for n, _, _ in clashes], np.uint64))
            for i in np.flatnonzero(np.isin(self.numbers, shared)).tolist():
                own = self.data[self.starts[i] : self.ends[i]].tobytes()
                self.numbers[i] = clashes.get((int(self.numbers[i]), int(langs[self.text[i]]), own), self.numbers[i])
        breaks = np.concatenate([[0], np.cumsum(BREAKS[self.data])])[self.starts]
        self.opens = np.ones(len(breaks), bool)
        self.opens[1:] = (breaks[1:] != breaks[:-1]) | (self.text[1:] != self.text[:-1])

    def runs(self, width: int, part: int, marks: np.ndarray) -> np.ndarray:
        """Packed runs of ``width`` words of one piece whose parts of ``part`` words are all marked."""
        n = len(self.numbers) - width + 1
        if n <= 0:
            return np.zeros((0, width), np.uint64)
        fits = np.ones(n, bool)
        for k in range(1, width):
            fits &= ~self.opens[k : k + n]
        parts = np.column_stack([self.numbers[k : len(self.numbers) - part + 1 + k] for k in range(part)])
        at = mark_of(parts)
        marked = (marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        for k in range(width - part + 1):
            fits &= marked[k : k + n]
        return np.column_stack([self.numbers[k : k + n][fits] for k in range(width)])


def mark_of(runs: np.ndarray) -> np.ndarray:
    """The bit that stands for each run in a bit map."""
    return (permute(runs)[:, 0] % np.uint64(MARKS)).astype(np.int64)


def _marks(runs: DataFrame) -> np.ndarray:
    """A bit map with the bits in column ``mark`` set."""
    value = F.col("mark") + 1
    parts = runs.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    marks = np.zeros((MARKS // (1 << 15), 1 << 12), np.uint8)
    for row in parts.collect():
        marks[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    hashes = [hash_spans(data, offsets[:-1], offsets[1:]) for _, data, offsets in slices(langs)]
    return np.concatenate([np.zeros(0, np.uint64), *hashes])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = _lang_hashes(batch["lang"])
        for row, data, offsets in slices(batch["text"], SLICE_BYTES):
            found = Words(data, offsets, langs[row : row + len(offsets) - 1], {})
            _, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
            lengths = found.ends[first] - found.starts[first]
            ends = np.cumsum(lengths)
            letters = found.data[np.arange(lengths.sum()) + np.repeat(found.starts[first] - (ends - lengths), lengths)]
            spelled = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(letters)])
            lang = batch["lang"].take(pa.array(row + found.text[first]))
            columns = [pa.array(found.numbers[first].view(np.int64)), lang, spelled, pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["number", "lang", "word", "n"])


def _fill_filters(widths: list[int], part: int, parts: int, room: int, marks, clashes: dict):
    """Count the runs of a task in filters, cut where another of ``parts`` begins."""
    bits = parts.bit_length() - 1

    def filters(runs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for width in widths:
            own = [r for r in runs if r.shape[1] == width]
            own, counts = count_sorted(permute(np.concatenate(own)), np.ones(sum(map(len, own)), np.int64))
            at = (own[:, 0] >> np.uint64(WORD_BITS - bits)).astype(np.int64)
            starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), at[1:] != at[:-1]])).tolist()
            for start, end in zip(starts, [*starts[1:], len(at)], strict=True):
                key = (width << 56) | int(at[start])
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([pack(own[start:end], counts[start:end])])], names=["part", "filter"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            langs = _lang_hashes(batch["lang"])
            for row, data, offsets in slices(batch["text"], SLICE_BYTES):
                found = Words(data, offsets, langs[row : row + len(offsets) - 1], clashes)
                held += [found.runs(width, part, marks.value) for width in widths]
                if sum(map(len, held)) > room:
                    yield from filters(held)
                    held = []
        if held:
            yield from filters(held)

    return fill


def _merge_filters(least: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "part"):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                runs, counts = zip(*(unpack(x.as_py()) for x in table["filter"][start:end]), strict=True)
                runs, counts = count_sorted(np.concatenate(runs), np.concatenate(counts))
                runs, counts = restore(runs[counts >= least]), counts[counts >= least]
                numbers = make_lists(runs.ravel().view(np.int64), np.arange(len(runs) + 1) * runs.shape[1], pa.int64())
                yield pa.RecordBatch.from_arrays([numbers, pa.array(counts), pa.array(mark_of(runs))], names=["numbers", "n", "mark"])

    return merge


def count_phrases(documents: DataFrame, least: int = 30) -> DataFrame:
    """All phrases of one to four words that occur at least ``least`` times in a language.

    ``documents`` has ``text`` and ``lang``; other columns are ignored. Letters A-Z are
    lower-cased. Words are separated by spaces and tabs, and no phrase goes across
    one of ``.,;:!?`` or a line break. A null text has no words, a null language is ``und``.
    Repeated rows count each time. Returns ``lang``, ``words`` and ``n``, the number of places,
    overlapping ones included, and for each language a row with no words whose
    ``n`` is the number of all its words.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    found = texts.mapInArrow(tidy(_count_words), "number long, lang string, word binary, n long")
    words = found.groupBy("number", "lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.array().cast("array<string>").alias("words"), "n")
    corpus = words.agg(F.sum("n")).first()[0] or 0
    parts = 1 << max(0, corpus // PART_WORDS).bit_length()

    # With billions of different words a few thousand share their hash; these get numbers above all hashes.
    shared = words.groupBy("number").agg(F.count("*").alias("sharing")).where("sharing > 1").select("number")
    shared = words.join(shared, "number").select("number", "lang", "word").orderBy("number", "lang", "word").collect()
    named = [(r.number, r.lang, r.word, (1 << (WORD_BITS - 1)) + i) for i, r in enumerate(shared)]
    clashes = {(n, int(_lang_hashes(pa.array([lang]))[0]), bytes(word)): own for n, lang, word, own in named}
    frequent = words.where(F.col("n") >= least)
    if named:
        other = spark.createDataFrame(named, "number long, lang string, word binary, own long")
        frequent = frequent.join(F.broadcast(other), ["number", "lang", "word"], "left").withColumn("number", F.coalesce("own", "number"))
    frequent = frequent.select("number", "lang", F.col("word").cast("string").alias("word"), "n", (F.col("number") % MARKS).alias("mark")).checkpoint()

    def count(widths: list[int], part: int, marked: DataFrame) -> DataFrame:
        marks = spark.sparkContext.broadcast(_marks(marked))
        filters = texts.mapInArrow(tidy(_fill_filters(widths, part, parts, FILTER_RUNS, marks, clashes)), "part long, filter binary")
        merged = filters.repartition("part").sortWithinPartitions("part").mapInArrow(tidy(_merge_filters(least)), "numbers array<long>, n long, mark long")
        return merged.checkpoint()

    pairs = count([2], 1, frequent)
    runs = pairs.union(count([3, 4], 2, pairs))
    spelled = runs.select("numbers", "n", F.posexplode("numbers").alias("at", "number")).join(frequent.select("number", "lang", "word"), "number")
    phrases = spelled.groupBy("numbers", "n").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    phrases = phrases.select("lang", F.transform("words", lambda x: x["word"]).alias("words"), "n")
    return totals.union(frequent.select("lang", F.array("word").alias("words"), "n")).union(phrases)


def score_phrases(phrases: DataFrame, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language, from the counts of ``count_phrases``.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r`` places,
    are most frequent beside it: its score is the whole part of 2,000,000 ``a`` / (``l`` + ``r``)
    at the cut that gives the lowest. A phrase is left out if a longer one that contains it has
    at least ``covered`` percent of its places. Ties go to the more frequent phrase, then to the
    smaller one by its bytes.
    """
    counts = phrases.withColumn("size", F.size("words")).checkpoint()
    several = counts.where("size > 1").select("lang", "words", "size", F.col("n").alias("a"))
    part = counts.where("size > 0").select("lang", F.col("words").alias("part"), F.col("n"))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("part", F.slice("words", 1, F.col("k"))).join(part.withColumnRenamed("n", "l"), ["lang", "part"])
    cuts = cuts.withColumn("part", F.slice("words", F.col("k") + 1, F.col("size"))).join(part.withColumnRenamed("n", "r"), ["lang", "part"])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = lambda m: F.transform(F.sequence(F.lit(1), F.col("size") - m + 1), lambda i: F.slice("words", i, m))
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), inner))
    longer = several.where("size > 2").select("lang", F.explode(parts).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "words"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    # A language's phrases are first ranked in shares, so that the last task gets no more than the best of each.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    named = kept.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("words"), F.lit(SHARES)).alias("share"))
    for group in (["lang", "share"], ["lang"]):
        named = named.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    ranked = named.drop("share")
    totals = counts.where("size = 0").select("lang", F.col("n"))
    return ranked.join(broadcast_if_small(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
