"""Streams that store sums per micro-batch and add them up when they are read.

A batch's sums go to ``batch_id=N`` under the job's folder and replace what an
interrupted run of the same batch left there. So the totals count every record
once, however the stream was cut into batches, in whatever order records
arrived and however late they were. No state is kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierscope.functions.measures import round_half_up
from courierscope.operators.lookups import broadcast_if_small
from courierscope.operators.messages import decode_fields
from courierscope.sources.tables import write_table
from courierscope.streaming.kpi_stream import KpiStreamJob, order_cells
from courierscope.streaming.running import WINDOW, timed_fields

DATE_SUMS = "order_date date, city string, traffic string, n long, t double, tn long"
PARTITION_SUMS = "topic string, partition int, first_offset long, last_offset long, orders long, time_sum double, time_count long"
PAIR_SUMS = "w struct<start:timestamp,end:timestamp>, traffic string, weather string, orders long, time_sum double"


def _read_sums(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_dir)


class DatedKpiJob(KpiStreamJob):
    """The KPI stream's handler, which also stores orders and time sums per order date, city and traffic."""

    def read_orders(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's sums and return them, so that its messages are read and parsed only once."""
        decoded = decode_fields(batch, ["order_date", "city", "traffic", "time_taken_min"])
        dated = decoded.withColumn("order_date", F.col("order_date").try_cast("date"))
        place = f"{self.out_dir}/dates/batch_id={batch_id}"
        write_table(order_cells(dated, ["order_date", "city", "traffic"]), place)
        return batch.sparkSession.read.schema(DATE_SUMS).parquet(place)


def time_by_date(spark: SparkSession, out_dir: str) -> DataFrame:
    """Orders and rounded mean delivery time per order date over all batches of a ``DatedKpiJob``."""
    return _read_sums(spark, f"{out_dir.rstrip('/')}/dates", DATE_SUMS).groupBy("order_date").agg(
        F.sum("n").alias("total_orders"),
        round_half_up(F.sum("t") / F.sum("tn")).alias("avg_delivery_time"),
    )


class PartitionKpiJob(KpiStreamJob):
    """The KPI stream's handler, which also stores what it read of each partition of the topic."""

    def write_outputs(self, batch: DataFrame, batch_id: int) -> None:
        super().write_outputs(batch, batch_id)
        times = timed_fields(batch, ["time_taken_min"], keep=["topic", "partition", "offset"])
        sums = times.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("time_taken_min").alias("time_sum"),
            F.count("time_taken_min").alias("time_count"),
        )
        write_table(sums, f"{self.out_dir}/partitions/batch_id={batch_id}")


def kpis_by_partition(spark: SparkSession, out_dir: str) -> DataFrame:
    """Offsets read, orders and rounded mean delivery time per partition over all batches of a ``PartitionKpiJob``."""
    return _read_sums(spark, f"{out_dir.rstrip('/')}/partitions", PARTITION_SUMS).groupBy("topic", "partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("orders").alias("total_orders"),
        round_half_up(F.sum("time_sum") / F.sum("time_count")).alias("avg_delivery_time"),
    )


def start_pair_windows(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Timed orders per ten-minute window of message time, traffic and weather, stored per micro-batch."""

    def land(batch: DataFrame, batch_id: int) -> None:
        timed = timed_fields(batch, ["traffic", "weather", "time_taken_min"]).filter(F.col("time_taken_min").isNotNull())
        sums = timed.groupBy(F.window("timestamp", WINDOW).alias("w"), "traffic", "weather").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("time_taken_min").alias("time_sum")
        )
        write_table(sums, f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def slowdown_windows(spark: SparkSession, out_dir: str, past: DataFrame) -> DataFrame:
    """Mean delivery time per window beside what ``past`` orders took in the same traffic and weather.

    Orders whose traffic and weather never occurred together before are left out;
    a missing value counts as a value of its own.
    """
    expected = past.groupBy(F.col("traffic").alias("past_traffic"), F.col("weather").alias("past_weather")).agg(
        F.avg("time_taken_min").alias("expected")
    )
    same = F.col("traffic").eqNullSafe(F.col("past_traffic")) & F.col("weather").eqNullSafe(F.col("past_weather"))
    compared = _read_sums(spark, out_dir, PAIR_SUMS).join(broadcast_if_small(expected), same)
    return compared.groupBy("w").agg(
        F.sum("orders").alias("compared_orders"),
        round_half_up(F.sum("time_sum") / F.sum("orders")).alias("avg_delivery_time"),
        round_half_up(F.sum(F.col("orders") * F.col("expected")) / F.sum("orders")).alias("expected_delivery_time"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "compared_orders", "avg_delivery_time", "expected_delivery_time")
