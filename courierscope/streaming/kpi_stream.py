"""The KPI stream: per micro-batch order count, mean delivery time and breakdowns.

Every micro-batch is summarised on its own (never a running total): a count
and rounded mean time, plus order counts by city and by traffic density. The
handler writes a snapshot document to ``snapshots/batch_id=N`` and a history
line to ``history/batch_id=N``, each replacing what was there. Spark commits a
batch only after the handler returns, and a restart re-runs an uncommitted
batch with the same id and records, so a replay replaces its outputs instead
of appending them twice. Readers take the highest complete batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierscope.functions.measures import round_half_up
from courierscope.operators.history import HISTORY_SCHEMA
from courierscope.operators.messages import decode_fields
from courierscope.operators.snapshots import SNAPSHOT_SCHEMA
from courierscope.sources.documents import write_document

DEFAULT_TRIGGER = "10 seconds"


def order_cells(decoded: DataFrame, by: list[str]) -> DataFrame:
    """Decoded orders counted in ``n``, with time sums ``t`` over ``tn`` times, per combination of the fields ``by``."""
    return decoded.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum("time_taken_min").alias("t"), F.count("time_taken_min").alias("tn"))


def batch_snapshot(orders: DataFrame, batch_id: int) -> DataFrame:
    """One snapshot row for a batch of decoded orders (``city``, ``traffic``, ``time_taken_min``), or for their ``order_cells``.

    One grouped aggregate over (city, traffic) reads the batch once; all else comes from its few rows.
    """
    totals = snapshot_of_cells(orders if "tn" in orders.columns else order_cells(orders, ["city", "traffic"]))
    return totals.select(F.lit(batch_id).cast("long").alias("batch_id"), *totals.columns)


def snapshot_of_cells(cells: DataFrame) -> DataFrame:
    """Totals and breakdowns of orders counted in ``n``, with time sums ``t`` over ``tn`` times, per ``city`` and ``traffic``.

    Breakdowns are ordered by count descending, then group ascending with NULL first.
    Without any orders the count is 0, the mean NULL and the arrays empty.
    """
    # Both breakdowns come from one pass over the cells.
    rows = cells.groupingSets([["city"], ["traffic"]], "city", "traffic").agg(
        F.when(F.grouping("city") == 0, "city").otherwise("traffic").alias("section"),
        F.sum("n").alias("n"),
        F.sum("t").alias("t"),
        F.sum("tn").alias("tn"),
    )

    def ordered(section: str, key: str, value) -> F.Column:
        item = F.when(F.col("section") == section, F.struct((-F.col("n")).alias("k1"), F.col(key).alias("k2"), value.alias("v")))
        return F.transform(F.sort_array(F.collect_list(item)), lambda e: e["v"])

    city_item = F.struct(F.col("city").alias("City"), F.col("n").alias("order_count"))
    traffic_item = F.struct(
        F.col("traffic").alias("Road_traffic_density"),
        F.col("n").alias("order_count"),
        round_half_up(F.col("t") / F.col("tn")).alias("avg_time"),
    )
    city_rows = F.col("section") == "city"
    traffic_rows = F.col("section") == "traffic"
    return rows.agg(
        F.coalesce(F.sum(F.when(city_rows, F.col("n"))), F.lit(0)).cast("long").alias("total_orders"),
        round_half_up(F.sum(F.when(traffic_rows, F.col("t"))) / F.sum(F.when(traffic_rows, F.col("tn")))).alias(
            "avg_delivery_time"
        ),
        ordered("city", "city", city_item).alias("by_city"),
        ordered("traffic", "traffic", traffic_item).alias("by_traffic"),
    )


class KpiStreamJob:
    """The per-batch handler of the KPI stream, writing under ``out_dir``."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def snapshot_dir(self, batch_id: int) -> str:
        return f"{self.out_dir}/snapshots/batch_id={batch_id}"

    def history_dir(self, batch_id: int) -> str:
        return f"{self.out_dir}/history/batch_id={batch_id}"

    def read_orders(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The orders of one micro-batch, as ``batch_snapshot`` takes them."""
        return decode_fields(batch, ["city", "traffic", "time_taken_min"])

    def write_outputs(self, batch: DataFrame, batch_id: int) -> None:
        """Summarise one micro-batch and replace its snapshot and history line."""
        snapshot = batch_snapshot(self.read_orders(batch, batch_id), batch_id).persist()
        try:
            write_document(snapshot, self.snapshot_dir(batch_id))
            write_document(snapshot.select("batch_id", "total_orders", "avg_delivery_time"), self.history_dir(batch_id))
        finally:
            snapshot.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_outputs(batch, batch_id)


def start_kpi_stream(
    stream: DataFrame,
    job: KpiStreamJob,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the KPI stream over a topic stream; a restart with the same checkpoint resumes."""
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_kpi_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """History rows written by the stream: one per completed batch."""
    return (
        spark.read.schema(HISTORY_SCHEMA)
        .option("recursiveFileLookup", "true")
        .json(f"{out_dir.rstrip('/')}/history")
    )


def read_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Snapshot documents written by the stream: one per completed batch.

    The stream may be running: documents that are cut short or vanish while they
    are being replaced are left out.
    """
    return (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("mode", "DROPMALFORMED")
        .option("ignoreMissingFiles", "true")
        .json(f"{out_dir.rstrip('/')}/snapshots")
    )


def newest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The complete snapshot document with the highest batch id."""
    return read_snapshots(spark, out_dir).orderBy(F.col("batch_id").desc()).limit(1)
