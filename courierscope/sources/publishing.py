"""Publish the clean order table so that each order is sent once, over any number of runs.

Each part of the table is numbered by order date and encoded once, and these messages
are kept. They are sent in ranges, one after another, and a ledger lists the ranges that
have arrived. A run that was stopped goes on with the first range that is not listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierscope.columns import TOPIC_SCHEMA
from courierscope.operators.messages import order_message
from courierscope.operators.ordering import number_rows
from courierscope.sources import tables

#: Messages sent by one task, which keeps them in order. About half a gigabyte.
RANGE = 1_000_000
_LEDGER = "run int, first long, last long"

#: Sends messages (``seq``, ``value``) whose first position is given.
Send = Callable[[DataFrame, int], None]


def _messages(orders: DataFrame) -> DataFrame:
    """Orders of one part as messages, numbered from 1 by order date, missing dates last."""
    numbered = number_rows(orders, "order_date", name="seq").repartitionByRange("seq").sortWithinPartitions("seq")
    return numbered.select("seq", order_message().alias("value"))


def to_kafka(topic: str, options: dict) -> Send:
    """Send keyless messages to a Kafka topic.

    If a run stops within a range, that range is sent again as a whole. Readers can tell
    such copies by their bytes (``streaming.distinct_totals``).
    """

    def send(messages: DataFrame, first: int) -> None:
        values = messages.select(F.col("value").cast("binary").alias("value"))
        values.write.format("kafka").options(**options).option("topic", topic).save()

    return send


def to_files(topic: str, folder: str) -> Send:
    """Write messages as a stored topic of one partition. A range that is sent again replaces itself."""

    def send(messages: DataFrame, first: int) -> None:
        record = {
            "value": F.col("value").cast("binary"),
            "topic": F.lit(topic),
            "partition": F.lit(0),
            "offset": F.col("seq") - 1,
            "timestamp": F.current_timestamp(),
            "timestampType": F.lit(0),
        }
        columns = [record.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA]
        tables.write_table(messages.select(columns), f"{folder.rstrip('/')}/from-{first:020d}")

    return send


def read_ledger(spark: SparkSession, place: str, topic: str) -> DataFrame:
    """Ranges of the table at ``place`` that ``topic`` has received: ``run``, ``first`` and ``last`` position."""
    try:
        return spark.read.schema(_LEDGER).json(f"{place.rstrip('/')}/published/{topic}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def publish_new_orders(spark: SparkSession, place: str, topic: str, send: Send, range_size: int = RANGE, max_ranges: int | None = None) -> int:
    """Send what ``topic`` has not yet received of the clean table at ``place``; returns the number of messages.

    Parts of the table follow each other as they were added, one run of positions each; within
    a part, messages go by order date. ``max_ranges`` ends the call early, for a
    later one to go on. One call at a time may publish to a topic.
    """
    parts = tables.version_parts(spark, place)
    stored = tables.read_summaries(spark, place, parts, "messages", _messages)
    sizes = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.max("seq").alias("n")).collect()}
    done = read_ledger(spark, place, topic).agg(F.coalesce(F.max("last"), F.lit(0))).first()[0]
    before = sent = ranges = 0
    for run, part in enumerate(parts, 1):
        end = before + sizes.get(part, 0)
        while done < end and (max_ranges is None or ranges < max_ranges):
            first, last = done + 1, min(done + range_size, end)
            own = stored.filter((F.col("part") == part) & F.col("seq").between(first - before, last - before))
            ordered = own.select((F.col("seq") + before).alias("seq"), "value").coalesce(1).sortWithinPartitions("seq")
            send(ordered, first)
            arrived = spark.range(1).select(F.lit(run).alias("run"), F.lit(first).alias("first"), F.lit(last).alias("last"))
            arrived.coalesce(1).write.mode("append").json(f"{place.rstrip('/')}/published/{topic}")
            done, sent, ranges = last, sent + last - done, ranges + 1
        before = end
    return sent
