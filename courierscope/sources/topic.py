"""The order topic: reading it as a stream and publishing orders to it.

Production runs use Spark's Kafka connector. The same code reads any stored
table or folder of files with the Kafka column layout (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), which is
how topic snapshots are replayed and how the jobs are tested without a broker.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierscope.columns import TOPIC_SCHEMA
from courierscope.sources import stored_topic


def read_order_stream(spark: SparkSession, fmt: str, path: str | None = None, options: dict | None = None) -> DataFrame:
    """The order topic as a streaming DataFrame.

    ``fmt`` ``kafka`` takes the usual ``kafka.bootstrap.servers``, ``subscribe``
    and ``startingOffsets`` options (a first run starts where the options say;
    a restart resumes from its checkpoint). ``stored_topic`` reads Parquet files under
    ``path`` by offsets and takes the same options. Any other format reads files of the
    topic layout under ``path``, a file per trigger when ``maxFilesPerTrigger``
    is given; ``text`` takes each line of the files as a record's value.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.load()
    if fmt == stored_topic.FORMAT:
        spark.dataSource.register(stored_topic.StoredTopic)
        return reader.load(path)
    if fmt == "text":
        blank = {f.name: F.lit(None).cast(f.dataType) for f in TOPIC_SCHEMA.fields}
        columns = blank | {"value": F.col("value").cast("binary")}
        return reader.load(path).select(*[column.alias(name) for name, column in columns.items()])
    return reader.schema(TOPIC_SCHEMA).load(path)


def publish_orders(numbered: DataFrame, fmt: str, target: str, options: dict | None = None, message: Column | str = "value") -> None:
    """Publish the text ``message`` of each ``seq``-numbered row in ``seq`` order.

    An expression is evaluated after the rows are put in order, so that columns move and not texts.

    ``fmt`` ``kafka`` writes keyless records to topic ``target`` (options carry
    the brokers); each task publishes a contiguous, ordered range of ``seq``.
    Any other format writes text files under ``target``, one ordered range per
    file, file names following the ranges. The number of ranges follows
    ``spark.sql.shuffle.partitions``, so it grows with the cluster, and
    adaptive execution may merge neighbouring small ranges.
    """
    ranged = numbered.repartitionByRange("seq").sortWithinPartitions("seq").select((F.col(message) if isinstance(message, str) else message).alias("value"))
    if fmt == "kafka":
        (
            ranged.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .options(**(options or {}))
            .option("topic", target)
            .save()
        )
    else:
        ranged.write.mode("overwrite").format(fmt).options(**(options or {})).save(target)


def offset_ranges(topic: DataFrame, ranges: int) -> list[DataFrame]:
    """Split stored topic records into at most ``ranges`` consecutive ranges of offsets.

    Every record is in exactly one range. Within a partition of the topic no range
    holds a lower offset than an earlier one, whatever the timestamps say. The
    cuts are plain comparisons that reach the Parquet scan, so a topic stored in
    offset order is read about once for all ranges together.
    """
    probs = [i / ranges for i in range(1, ranges)]
    cuts = topic.agg(F.percentile_approx("offset", probs, 10_000)).first()[0] if probs else None
    bounds = sorted(set(cuts or []))
    offset = F.col("offset")
    parts = []
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        part = topic if low is None else topic.filter(offset >= low)
        parts.append(part if high is None else part.filter(offset < high))
    return parts


def offsets_after(topic: DataFrame, shares: list[float]) -> list[str]:
    """For each share of a stored topic, the offsets that end it in every partition, as ``endingOffsets`` takes them.

    Offsets have no gaps, so counts per partition tell; nothing is sorted or copied.
    """
    held = topic.groupBy("topic", "partition").agg(F.min("offset").alias("first"), (F.max("offset") + 1 - F.min("offset")).alias("records"))
    ends: list[dict] = [{} for _ in shares]
    for row in held.collect():
        for share, end in zip(shares, ends, strict=True):
            end.setdefault(row["topic"], {})[str(row["partition"])] = row["first"] + int(row["records"] * share)
    return [json.dumps(end) for end in ends]
