"""Stateful and windowed streaming KPIs, and the decoded-orders landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courierscope.columns import EXTERNAL_NAMES, MESSAGE_SCHEMA
from courierscope.functions.json import decode_json
from courierscope.functions.measures import round_half_up
from courierscope.operators.messages import decode_fields, decode_orders
from courierscope.sources.tables import write_table

WINDOW = "10 minutes"
DEFAULT_LATENESS = "2 hours"


def start_cumulative_traffic(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running order count and time totals per traffic value since the stream began.

    Spark keeps one state row per traffic value in its state store, restored
    from the checkpoint on restart. Each micro-batch's changed rows are written
    to ``batch_id=N``, replacing a replayed batch's rows.
    """
    decoded = decode_fields(stream, ["traffic", "time_taken_min"])
    running = decoded.groupBy("traffic").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("time_taken_min").alias("time_sum"),
        F.count("time_taken_min").alias("time_count"),
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{out_dir}/batch_id={batch_id}")

    writer = running.writeStream.outputMode("update").foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_cumulative_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running values per traffic value, with the rounded mean time."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(out_dir)
    latest = rows.groupBy("traffic").agg(
        F.max_by(F.struct("order_count", "time_sum", "time_count"), "batch_id").alias("v")
    )
    return latest.select(
        "traffic", "v.order_count", round_half_up(F.col("v.time_sum") / F.col("v.time_count")).alias("avg_time")
    )


def windowed_counts(decoded: DataFrame) -> DataFrame:
    """Records, time sum and time count per ten-minute window of ``timestamp``."""
    return decoded.groupBy(F.window("timestamp", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("time_taken_min").alias("time_sum"),
        F.count("time_taken_min").alias("time_count"),
    )


def start_windowed_kpis(
    stream: DataFrame, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS, available_now: bool = True
) -> StreamingQuery:
    """Ten-minute window KPIs in append mode: a window is written once the watermark passes it.

    ``lateness`` is how far behind the newest message time a record may
    arrive and still count. The Parquet sink is exactly-once across restarts.
    """
    windows = windowed_counts(timed_times(stream.withWatermark("timestamp", lateness)))
    writer = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def timed_fields(topic: DataFrame, fields: list[str], keep: Sequence[Column | str] = ("timestamp",)) -> DataFrame:
    """The columns ``keep`` and the decoded ``fields`` of each record, parsing only those."""
    wanted = {EXTERNAL_NAMES[f]: f for f in fields}
    schema = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in wanted])
    decoded = topic.select(*keep, decode_json("value", schema).alias("m"))
    return decoded.select(*decoded.columns[:-1], *[F.col("m").getField(name).alias(f) for name, f in wanted.items()])


def timed_times(topic: DataFrame) -> DataFrame:
    """``timestamp`` and the decoded ``time_taken_min`` of each record."""
    return timed_fields(topic, ["time_taken_min"])


def window_rows(windows: DataFrame) -> DataFrame:
    """Window aggregates as result rows with the rounded mean time."""
    return windows.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "total_orders",
        round_half_up(F.col("time_sum") / F.col("time_count")).alias("avg_delivery_time"),
    )


def start_decoded_sink(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every decoded record to a Parquet table, exactly once across restarts."""
    writer = (
        decode_orders(stream).writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
