"""A topic stored as Parquet files, read as a stream by offsets.

The stream's position is the next offset of each partition, as with a broker.
So every batch is a range of offsets, a replayed batch holds the same records,
and a restart goes on where the checkpoint says, whatever files have come since.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from courierscope.columns import TOPIC_SCHEMA

FORMAT = "stored_topic"
_PLACE = ["topic", "partition", "offset"]
_RECORD = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)

#: The next offset of each partition, by topic and partition number: ``{"orders": {"0": 17}}``.
Offsets = dict[str, dict[str, int]]


@dataclass
class RowGroup(InputPartition):
    """A row group of a file and, per partition of the topic, the range of offsets to take from it."""

    file: str
    number: int
    ranges: list[tuple[str, int, int, int]]


def _held_ranges(parquet: pq.ParquetFile, number: int) -> list[tuple[str, int, int, int]]:
    """Topic, partition, lowest offset and the one after the highest, for each partition in a row group.

    The file's statistics tell, if the row group is of one partition; else the three columns are read.
    """
    group = parquet.metadata.row_group(number)
    by_name = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
    topic, partition, offset = (by_name[name] for name in _PLACE)
    if all(s is not None and s.has_min_max for s in (topic, partition, offset)) and topic.min == topic.max and partition.min == partition.max:
        return [(topic.min, partition.min, offset.min, offset.max + 1)]
    found = parquet.read_row_group(number, columns=_PLACE).group_by(["topic", "partition"]).aggregate([("offset", "min"), ("offset", "max")])
    return [(r["topic"], r["partition"], r["offset_min"], r["offset_max"] + 1) for r in found.to_pylist()]


class StoredTopicReader(DataSourceStreamReader):
    """Finds the newest offsets from the files' footers, and reads ranges of offsets in parallel.

    Files never change, and a partition's records arrive in the order of their offsets.
    """

    def __init__(self, options: dict):
        self.path = options["path"]
        self.start = options.get("startingOffsets", "earliest")
        self.end = json.loads(options.get("endingOffsets", "null"))
        self.known: dict[str, list[list[tuple[str, int, int, int]]]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _look(self) -> None:
        """Take note of the row groups of files that have come since the last look."""
        files, path = fs.FileSystem.from_uri(self.path) if "://" in self.path or self.path.startswith("file:") else (fs.LocalFileSystem(), self.path)
        place = files.get_file_info(path)
        found = [place] if place.is_file else files.get_file_info(fs.FileSelector(path, recursive=True))
        for file in found:
            inner = file.path[len(path) :].split("/")
            if not file.is_file or file.path in self.known or any(part.startswith(("_", ".")) for part in inner if part != ".parquet"):
                continue
            with files.open_input_file(file.path) as source:
                parquet = pq.ParquetFile(source)
                self.known[file.path] = [_held_ranges(parquet, i) for i in range(parquet.num_row_groups)]

    def initialOffset(self) -> Offsets:
        """Where a stream without a checkpoint starts: ``earliest``, ``latest`` or given offsets."""
        if self.start == "earliest":
            return {}
        return self.latestOffset() if self.start == "latest" else json.loads(self.start)

    def latestOffset(self) -> Offsets:
        """The next offset of each partition; no later than ``endingOffsets``, if given."""
        self._look()
        newest: Offsets = {}
        for topic, partition, _, end in (held for groups in self.known.values() for group in groups for held in group):
            if self.end is not None:
                end = min(end, self.end.get(topic, {}).get(str(partition), 0))
            partitions = newest.setdefault(topic, {})
            partitions[str(partition)] = max(end, partitions.get(str(partition), 0))
        return {topic: dict(sorted(partitions.items())) for topic, partitions in sorted(newest.items())}

    def partitions(self, start: Offsets, end: Offsets) -> list[RowGroup]:
        """The row groups that hold offsets from ``start`` up to before ``end``."""
        self._look()
        wanted = []
        for file, groups in self.known.items():
            for number, group in enumerate(groups):
                ranges = []
                for topic, partition, low, high in group:
                    first = max(low, start.get(topic, {}).get(str(partition), 0))
                    last = min(high, end.get(topic, {}).get(str(partition), 0))
                    if first < last:
                        ranges.append((topic, partition, first, last))
                if ranges:
                    wanted.append(RowGroup(file, number, ranges))
        return wanted

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        """The records of one row group in the wanted ranges, a batch at a time."""
        files = fs.FileSystem.from_uri(self.path)[0] if "://" in self.path else fs.LocalFileSystem()
        with files.open_input_file(partition.file) as source:
            for batch in pq.ParquetFile(source).iter_batches(4096, row_groups=[partition.number], columns=_RECORD.names):
                keep = pa.array([False] * len(batch))
                for topic, number, first, last in partition.ranges:
                    own = pc.and_(pc.equal(batch["topic"], topic), pc.equal(batch["partition"], number))
                    keep = pc.or_(keep, pc.and_(own, pc.and_(pc.greater_equal(batch["offset"], first), pc.less(batch["offset"], last))))
                kept = batch.filter(keep)
                if len(kept):
                    yield pa.RecordBatch.from_arrays([kept[f.name].cast(f.type) for f in _RECORD], schema=_RECORD)


class StoredTopic(DataSource):
    """The data source behind ``spark.readStream.format("stored_topic")``.

    Options: ``path`` of a file or folder, and ``startingOffsets`` and ``endingOffsets`` as for a broker.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return TOPIC_SCHEMA

    def streamReader(self, schema) -> StoredTopicReader:
        # Option names reach the source in lower case from some callers.
        named = {name.lower(): name for name in ("path", "startingOffsets", "endingOffsets")}
        return StoredTopicReader({named.get(k.lower(), k): v for k, v in self.options.items()})
