"""Exact similarity join of documents on their word shingles, in Jaccard's metric space.

Jaccard distance obeys the triangle inequality, so documents can be grouped
around pivots: two documents within ``radius`` of each other lie in the region
of a common pivot if each region also takes the boundary documents that are at
most two radii further from its pivot than from their own. Regions are joined
recursively until they are small or their pivots no longer tell documents
apart, as in a dense group of near copies; a leaf compares only documents that
share one of their rarest shingles and aren't connected yet.

Over a whole corpus most documents are as far as possible from each other, and
no fixed set of pivots would separate them. So the first level takes its pivots
from the data: two similar documents share some of the first shingles of each
set in any fixed order, and the smallest document with such a shingle is the
pivot of a region where the two meet. The order puts long
words first, as these are rarely shared by chance.

The more documents there are, the more single shingles they share by chance. Where
similar sets must be nearly equal, larger ones therefore meet at whole parts of
their sets, of several shingles each (``part_signatures``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierscope.llm.arrays import LOWER, find_words, hash_spans, list_column, make_lists, mix, shingle_windows, slices, tidy, whole_groups
from courierscope.llm.components import connected_components, local_roots
from courierscope.workspace import checkpoint_root

#: Shingles of a region that one task joins at once; larger regions are joined in parts.
REGION_SHINGLES = 4_000_000
#: Regions of up to this many documents are joined without further pivots.
LEAF_DOCUMENTS = 64
#: Bits that tell most documents without similar ones apart before their sets are moved; a megabyte at any size.
MARKS = 1 << 23
PIVOTS = 8
#: Sets from this size on meet at parts if at least ``PARTS_PERCENT`` of their shingles must be equal; others at single shingles.
PARTS_FROM = 32
PARTS_PERCENT = 88
#: Set sizes at which a level of sizes ends and the next begins; similar sets are on one level or on neighbouring ones.
LEVELS = np.array([PARTS_FROM * 3**i // 2**i for i in range(40)])


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct shingles of each text as sorted 64-bit values, a slice of texts at a time.

    Yields the slice's first row, its values and where each set starts. The top
    four bits fall as the shingle's words get longer, the rest is a hash.
    """
    for row, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, first = find_words(data, offsets)
        values, at, bounds = shingle_windows(hash_spans(data, starts, ends), first, words)
        lengths = np.concatenate([[0], np.cumsum(ends - starts)])
        last = np.minimum(at + words, np.repeat(first[1:], np.diff(bounds)))
        rare = (15 - np.minimum((lengths[last] - lengths[at]) // 3, 15)).astype(np.uint64)
        values = (rare << np.uint64(60)) | (values >> np.uint64(4))
        sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        yield row, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(x) for x in sets], dtype=np.int64)])


def _parts(level: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many parts the sets of a level are dealt into, and how many equal ones similar sets have beyond the first."""
    differing = 2 * (LEVELS[level] - 1) * (100 - percent) // (100 + percent)
    spare = differing // 6 + 2
    return differing + 1 + spare, spare


def part_signatures(values: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of parts of each set of at least ``PARTS_FROM`` shingles.

    Shingles are dealt by their hashes into more parts than similar sets have differences, so some
    parts of these are equal. The number of parts follows the level of the set's size; a set that may have similar
    ones on the next level is dealt for that too. The smallest parts say least and are left out, as far as similar sets still meet.

    Returns the signatures, where those of each set start, and how many similar sets share beyond the first.
    """
    sizes = np.diff(offsets)
    own = np.searchsorted(LEVELS, sizes, "right")
    higher = (own > 0) & (100 * sizes >= percent * LEVELS[own])
    owner = np.concatenate([np.flatnonzero(own > 0), np.flatnonzero(higher)])
    level = own[owner] + (np.arange(len(owner)) >= (own > 0).sum())
    order = np.argsort(owner, kind="stable")
    owner, level = owner[order], level[order]
    parts, spare = _parts(level, percent)
    first, ends = np.concatenate([[0], np.cumsum(parts)]), np.cumsum(sizes[owner])
    mixed = mix(values[np.arange(sizes[owner].sum()) + np.repeat(offsets[owner] - (ends - sizes[owner]), sizes[owner])])
    at = np.repeat(first[:-1], sizes[owner]) + (mixed % np.repeat(parts, sizes[owner]).astype(np.uint64)).astype(np.int64)
    sums = np.zeros(first[-1], np.uint64)
    np.add.at(sums, at, mix(mixed))
    dealt = np.repeat(np.arange(len(owner)), parts)
    place = (level[dealt] << 40) + np.arange(first[-1]) - first[dealt]
    held = np.bincount(at, minlength=first[-1])
    least = held[np.lexsort((held, dealt))][first[:-1] + spare // 2]
    kept = held >= least[dealt]
    counts = np.bincount(owner[dealt[kept]], minlength=len(sizes))
    spare = _parts(own, percent)[1]
    return mix(sums + mix(place.astype(np.uint64)))[kept], np.concatenate([[0], np.cumsum(counts)]), spare - spare // 2


def _signatures(words: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, offsets in shingle_sets(batch["text"], words):
                sizes = np.diff(offsets)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (values, mix(values))]
                digests = [pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums]
                differing = sizes - -(-percent * sizes // 100)  # at most so many shingles that a similar set lacks
                heads, spare = np.where(sizes > 0, differing + differing // 4 + 1, 0), differing // 4
                signatures, ends = np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
                if percent >= PARTS_PERCENT:
                    signatures, ends, equal = part_signatures(values, offsets, percent)
                    single = percent * sizes < 100 * PARTS_FROM  # may be similar to a set that has no parts
                    heads, spare = np.where(single, heads, 0), np.where(single, 0, equal)
                bounds = np.concatenate([[0], np.cumsum(heads)])
                picked = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], heads)
                first = make_lists(values[picked].view(np.int64), bounds, pa.int64())
                columns = [batch["doc_id"].slice(row, len(sizes)), pa.array(sizes, pa.int64()), *digests, first, make_lists(signatures.view(np.int64), ends, pa.int64()), pa.array(spare)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest_a", "digest_b", "first_shingles", "parts", "spare"])

    return sign


def _marked(ids: DataFrame) -> np.ndarray:
    """Which remainders of ``doc_id`` occur, in an array of a fixed size."""
    value = F.pmod("doc_id", F.lit(MARKS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    marks = np.zeros((MARKS // (1 << 15), 1 << 12), np.uint8)
    for row in parts.collect():
        marks[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def _sets(words: int, marks):
    """Shingle sets of the marked documents, and of a few others that share their marks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch["doc_id"]))
            mark = np.mod(batch["doc_id"].to_numpy(), MARKS)
            batch = batch.filter(pa.array((marks.value[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1))
            for row, values, offsets in shingle_sets(batch["text"], words):
                sets = make_lists(values.view(np.int64), offsets, pa.int64())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(sets)), sets], names=["doc_id", "shingles"])

    return build


class _Region:
    """The documents of one region; ``root`` names the smallest document each is connected to so far."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray, percent: int):
        _, terms, shared = np.unique(values, return_inverse=True, return_counts=True)
        self.offsets, self.sizes, self.percent = offsets, np.diff(offsets), percent
        order = np.empty(len(shared), np.int64)
        order[np.argsort(shared, kind="stable")] = np.arange(len(shared))
        self.terms, self.n_terms = order[terms], len(shared)
        self.alone = int((shared == 1).sum())  # terms below this number stand in one document only
        self.root = np.arange(len(self.sizes))

    def overlap(self, document: int, others: np.ndarray) -> np.ndarray:
        """Shingles that ``document`` shares with each of ``others``."""
        marked = np.zeros(self.n_terms, bool)
        marked[self.terms[self.offsets[document] : self.offsets[document + 1]]] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        found = marked[self.terms[np.arange(ends[-1]) + np.repeat(self.offsets[others] - (ends - sizes), sizes)]]
        return np.add.reduceat(found, ends - sizes, dtype=np.int64)

    def distance(self, document: int, others: np.ndarray) -> np.ndarray:
        common = self.overlap(document, others)
        return 1 - common / (self.sizes[document] + self.sizes[others] - common)

    def similar(self, document: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``others`` are similar enough, and their distances."""
        common = self.overlap(document, others)
        union = self.sizes[document] + self.sizes[others] - common
        return 100 * common >= self.percent * union, 1 - common / union

    def connect(self, roots: np.ndarray) -> None:
        self.root[np.isin(self.root, roots)] = roots.min()

    def gather(self, members: np.ndarray) -> np.ndarray:
        """Connect near copies around pivots; returns the documents that are similar to no pivot.

        All that is similar to a pivot is connected with it at once. What lies up to twice as far
        away may still be similar to one of these, but only to one that lies at least the
        difference from the pivot. One such document is enough, so they are tried a few at a time.
        """
        radius = 1 - self.percent / 100 + 1e-9
        while len(members) > LEAF_DOCUMENTS:
            pivot = members[0]
            near, distance = self.similar(pivot, members)
            if near.sum() < LEAF_DOCUMENTS // 4:
                break
            self.connect(np.unique(self.root[members[near]]))
            inner, depth = members[near], distance[near]
            order = np.argsort(-depth, kind="stable")
            inner, depth = inner[order], depth[order]
            for document, away in zip(members[~near & (distance <= 2 * radius)].tolist(), distance[~near & (distance <= 2 * radius)].tolist(), strict=True):
                if self.root[document] != self.root[pivot]:
                    far = np.searchsorted(-depth, radius - away, "right")
                    start, room = 0, 16
                    while start < far:
                        if self.similar(document, inner[start : min(far, start + room)])[0].any():
                            self.connect(self.root[[document, pivot]])
                            break
                        start, room = start + room, 2 * room
            members = members[~near]
        return members

    def join(self, members: np.ndarray) -> None:
        """Connect all documents of ``members`` that are similar enough."""
        members = self.gather(members)
        if len(members) > LEAF_DOCUMENTS:
            pivot, near, from_pivots = members[0], np.ones(len(members)), []
            for _ in range(PIVOTS):
                from_pivots.append(self.distance(pivot, members))
                near = np.minimum(near, from_pivots[-1])
                pivot = members[np.argmax(near)]
            window = near + 2 * (1 - self.percent / 100) + 1e-9
            regions = [members[x <= window] for x in from_pivots]
            if max(map(len, regions)) < 0.8 * len(members):
                for region in regions:
                    self.join(region)
                return
        self.join_leaf(members)

    def join_leaf(self, members: np.ndarray) -> None:
        seen: dict[int, list[int]] = {}
        for document in members.tolist():
            size = int(self.sizes[document])
            own = np.sort(self.terms[self.offsets[document] : self.offsets[document + 1]])[: size - -(-self.percent * size // 100) + 1]
            own = own[own >= self.alone].tolist()
            others = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.array(seen[t], np.int64) for t in own if t in seen)]))
            others = others[(self.root[others] != self.root[document]) & (100 * np.minimum(self.sizes[others], size) >= self.percent * np.maximum(self.sizes[others], size))]
            if len(others):
                common = self.overlap(document, others)
                linked = others[100 * common >= self.percent * (size + self.sizes[others] - common)]
                if len(linked):
                    joined = np.unique(np.append(self.root[linked], self.root[document]))
                    self.root[np.isin(self.root, joined)] = joined[0]
            for t in own:
                seen.setdefault(t, []).append(document)


def _join_regions(percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_groups(batches, "region"):
            documents = table["doc_id"].to_numpy()
            values, offsets = list_column(table["shingles"].combine_chunks())
            links = []
            for start, end in zip(runs[:-1], runs[1:], strict=True):
                if end - start > 1:
                    region = _Region(values[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start], percent)
                    region.join(np.arange(end - start))
                    moved = np.flatnonzero(region.root != np.arange(end - start))
                    links.append((documents[start + moved], documents[start + region.root[moved]]))
            if links:
                a, b = (np.concatenate(x) for x in zip(*links, strict=True))
                node, root = local_roots(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], names=["a", "b"])

    return join


def _links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each ``region`` of ``members`` (region, doc_id)."""
    marks = texts.sparkSession.sparkContext.broadcast(_marked(members))
    sets = texts.mapInArrow(tidy(_sets(words, marks)), "doc_id long, shingles array<long>")
    placed = members.join(sets, "doc_id").select("region", "doc_id", "shingles").repartition("region").sortWithinPartitions("region", "doc_id")
    return placed.mapInArrow(tidy(_join_regions(percent)), "a long, b long")


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``percent`` in their shingles.

    ``documents`` has ``doc_id`` (a whole number, unique) and ``text``; other
    columns are ignored. A set holds the distinct runs of ``words`` words,
    A-Z lower-cased; a text with fewer words has its whole sequence as its one
    shingle, a null or wordless text has none and is connected with nothing.
    Returns one row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(tidy(_signatures(words, percent)), "doc_id long, n_shingles long, digest_a long, digest_b long, first_shingles array<long>, parts array<long>, spare long").checkpoint()
    same = ["n_shingles", "digest_a", "digest_b"]
    groups = signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))
    members = find_regions(signed, groups.select(F.col("first_id").alias("doc_id")), percent)
    components = _join_in_parts(texts, members, signed.select("doc_id", "n_shingles"), words, percent)

    named = signed.join(groups, same, "left").join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def find_regions(signed: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """``region`` and ``doc_id`` of the ``chosen`` documents that may have similar ones; similar documents share a region."""
    # A document with a similar one shares more than `spare` of its first shingles or parts; few others do.
    shingles = signed.join(chosen, "doc_id").select("doc_id", F.explode(F.concat("first_shingles", "parts")).alias("shingle"))
    held_twice = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    shared = shingles.join(held_twice, "shingle").checkpoint()
    hopeful = shared.groupBy("doc_id").agg(F.count("*").alias("n")).join(signed.select("doc_id", "spare"), "doc_id").where("n > spare").select("doc_id", "spare")
    shared = shared.join(hopeful, "doc_id")
    pivots = shared.groupBy("shingle").agg(F.min("doc_id").alias("region"), F.max("doc_id").alias("last")).where("region < last").drop("last")
    # Similar documents meet at more than `spare` shingles, so each can leave out the regions where it has fewest of them:
    # both together leave out `spare` at most, also where one is as much smaller as similar documents can be.
    meetings = shared.join(pivots, "shingle").groupBy("doc_id", "region").agg(F.count("*").alias("n"), F.first("spare").alias("spare"))
    fewest = Window.partitionBy("doc_id").orderBy("n", F.desc("region"))
    left_out = F.sum("n").over(fewest) <= F.floor(F.col("spare") * (0.9 * percent / (100 + percent)))
    members = meetings.withColumn("left_out", left_out).where("not left_out").select("region", "doc_id").checkpoint()
    return members.join(members.groupBy("region").agg(F.count("*").alias("n")).where("n > 1"), "region").select("region", "doc_id").checkpoint()


def _join_in_parts(texts: DataFrame, members: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """Components over the links of all regions, none of which has to fit in one task.

    Each region is joined in parts of about ``REGION_SHINGLES`` that each also hold its
    pivot; most regions are one part. Of a region in several parts, what is then
    connected with the pivot needs no comparison among itself; all others of the
    region are compared with the whole region, part by part.
    """
    every = lambda column: F.explode(F.sequence(F.lit(0), F.col(column) - 1))
    sizes = members.join(sizes, "doc_id")
    regions = sizes.groupBy("region").agg(F.ceil(F.sum("n_shingles") / REGION_SHINGLES).alias("parts"))
    dealt = sizes.join(regions, "region").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).checkpoint()
    several = regions.where("parts > 1").checkpoint()
    shared = several.select(every("parts").alias("part"), "region").select(F.xxhash64("region", "part").alias("region"), F.col("region").alias("doc_id"))
    own = dealt.select(F.xxhash64("region", "part").alias("region"), "doc_id")
    links = _links(texts, own.union(shared).distinct().checkpoint(), words, percent).checkpoint()
    found = connected_components(links)

    label = lambda column: F.coalesce(column, F.col("doc_id"))
    named = dealt.where("parts > 1").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", label(F.col("component")))
    main = several.select("region", F.col("region").alias("doc_id")).join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("region", label(F.col("component")).alias("main"))
    rest = named.join(main, "region").where("component != main").select("region", "doc_id", "n_shingles", "parts").checkpoint()
    blocks = rest.groupBy("region").agg(F.ceil(F.sum("n_shingles") / REGION_SHINGLES).alias("blocks"))
    left = rest.join(blocks, "region").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).select("region", "doc_id", "block", every("parts").alias("part"))
    right = named.join(blocks, "region").select("region", "doc_id", every("blocks").alias("block"), "part")
    pairs = left.union(right).select(F.xxhash64("region", "block", "part").alias("region"), "doc_id").distinct().checkpoint()
    return connected_components(found.toDF("a", "b").union(_links(texts, pairs, words, percent)))
