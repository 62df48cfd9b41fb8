"""Records of CSV files whose quoted cells may hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it. Spark splits
a file between lines, so each split first counts its lines and quotes. Their
running sums say for every split at which line it starts and whether that is inside
a quoted cell. Each task then joins its own lines to records, and only the
records that go across splits are put together from their pieces afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierscope.workspace import checkpoint_root

#: A record this long in bytes comes from a quote that is never closed; it is cut, so that it can be set aside in pieces.
LONGEST_RECORD = 1 << 24

_PIECE = "file_name string, split long, line_no long, line string, place int"
#: Places of a piece in its split: a whole record, the end of one that began before the split, the start of one that goes on after it.
_WHOLE, _END, _START = 0, 1, 2


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))


class _Joiner:
    """Joins the lines of one split to records, batch by batch."""

    def __init__(self, file_name: str, split: int, line_no: int, inside: bool, returns: bool):
        self.file_name, self.split, self.line_no, self.returns = file_name, split, line_no, returns
        self.quotes = int(inside)
        self.place = _END if inside else _WHOLE
        self.held: list[str] = []
        self.size = 0

    def _rows(self, line_no: pa.Array, line: pa.Array, place: pa.Array) -> pa.RecordBatch:
        n = len(line)
        if self.returns:
            line = pc.replace_substring_regex(line, r"\r\z", "")
        columns = [pa.array([self.file_name] * n, pa.string()), pa.array(np.full(n, self.split)), line_no, line, place]
        return pa.RecordBatch.from_arrays(columns, names=["file_name", "split", "line_no", "line", "place"])

    def _held_rows(self, place: int) -> pa.RecordBatch:
        rows = self._rows(pa.array([self.line_no], pa.int64()), pa.array(["\n".join(self.held)], pa.string()), pa.array([place], pa.int32()))
        self.line_no += len(self.held)
        self.held, self.size = [], 0
        return rows

    def add(self, lines: pa.Array) -> Iterator[pa.RecordBatch]:
        quotes = self.quotes + np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))
        self.quotes = int(quotes[-1]) % 2
        ends = np.flatnonzero(quotes % 2 == 0) + 1
        first = 0
        if len(ends) and (self.held or self.place == _END):
            self.held += lines[: ends[0]].to_pylist()
            yield self._held_rows(self.place)
            self.place, first, ends = _WHOLE, int(ends[0]), ends[1:]
        if len(ends):
            starts = np.concatenate([[first], ends])
            records = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), lines), "\n")
            yield self._rows(pa.array(self.line_no + starts[:-1] - first), records, pa.array(np.full(len(ends), _WHOLE, np.int32)))
            self.line_no += int(ends[-1]) - first
            first = int(ends[-1])
        rest = lines[first:]
        self.held += rest.to_pylist()
        self.size += rest.nbytes
        if self.size > LONGEST_RECORD:
            self.place = _WHOLE
            yield self._held_rows(_WHOLE)

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.quotes:
            # A split without any end of a record continues the one before.
            yield self._held_rows(_END if self.place == _END else _START)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    joiner = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files, splits = batch["file_name"].dictionary_encode().indices.to_numpy(), batch["split"].to_numpy()
        cuts = np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            place = (batch["file_name"][start].as_py(), int(splits[start]))
            if joiner is None or (joiner.file_name, joiner.split) != place:
                if joiner:
                    yield from joiner.close()
                joiner = _Joiner(*place, batch["line_no"][start].as_py(), batch["inside"][start].as_py(), batch["returns"][start].as_py())
            yield from joiner.add(batch["line"][start:end])
    if joiner:
        yield from joiner.close()


def read_csv_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of the CSV files at ``path``, and their first lines.

    Both have ``file_name``, ``line_no`` (the record's first line, from 1) and ``line``: the
    record as it is written, quotes and line breaks included, without the line
    feed that ends it; in a file whose first line ends with a carriage return, that one goes too. Records are the same however the files are split. An
    unclosed quote takes in what follows, up to ``LONGEST_RECORD`` bytes at a time.

    The table of splits, one row of some hundred bytes for each (by default 128 MB
    of a file), is sent to all tasks, so that no line has to move.
    """
    checkpoint_root(spark)
    lines = _split_lines(spark, path)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counts = lines.withColumn("row", F.monotonically_increasing_id()).groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.sum(quotes).alias("quotes"), F.min_by(F.when(F.col("split") == 0, F.col("line")), "row").alias("first_line")
    )
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "file_name",
        "split",
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1).alias("line_no"),
        (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
        F.max(F.endswith("first_line", F.lit("\r"))).over(Window.partitionBy("file_name")).alias("returns"),
        F.regexp_replace("first_line", r"\r$", "").alias("first_line"),
    ).checkpoint()
    placed = lines.join(F.broadcast(starts.drop("first_line")), ["file_name", "split"]).select("file_name", "split", "line_no", "inside", "returns", "line")
    pieces = placed.mapInArrow(_join_lines, _PIECE)

    whole = pieces.where(F.col("place") == _WHOLE).select("file_name", "line_no", "line")
    # Of the pieces of a file, each start begins a record that the ends after it go on with.
    order = Window.partitionBy("file_name").orderBy("line_no", F.desc("place"))
    parted = pieces.where(F.col("place") != _WHOLE).withColumn("record", F.count_if(F.col("place") == _START).over(order))
    joined = parted.groupBy("file_name", "record").agg(F.min("line_no").alias("line_no"), F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    joined = joined.select("file_name", "line_no", F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("line"))
    first_lines = starts.where("split = 0").select("file_name", "line_no", F.col("first_line").alias("line"))
    return whole.union(joined), first_lines
