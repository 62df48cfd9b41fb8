"""Totals since a stream began that count a message once, however often it was sent.

The state store keeps a digest of every distinct message, without a time limit,
because a copy may arrive at any time. It is spread over the cluster by digest.
For long streams set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider, which keeps digests on disk. Each batch's sums replace those of
an interrupted run of the same batch, and are added up when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierscope.operators.messages import OUTCOME_VALID, outcome
from courierscope.sources.tables import write_table
from courierscope.streaming.kpi_stream import snapshot_of_cells
from courierscope.streaming.running import timed_fields

_SUMS = "city string, traffic string, n long, t double, tn long, received long"


def start_distinct_totals(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store, per micro-batch, how many valid messages came and the sums of those never seen before.

    Messages are the same if their bytes are. Both halves of the union read the same records,
    so counts of all messages and of new ones always belong together.
    """
    valid = stream.filter(outcome("value") == OUTCOME_VALID)
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    new = timed_fields(valid, ["city", "traffic", "time_taken_min"], keep=[digest]).dropDuplicates(["digest"]).drop("digest")
    received = valid.select(F.lit(1).alias("received"))
    both = new.withColumn("received", F.lit(0)).unionByName(received, allowMissingColumns=True)

    def land(batch: DataFrame, batch_id: int) -> None:
        is_new = F.col("received") == 0
        sums = batch.groupBy("city", "traffic").agg(
            F.count_if(is_new).alias("n"),
            F.sum("time_taken_min").alias("t"),
            F.count("time_taken_min").alias("tn"),
            F.sum("received").cast("long").alias("received"),
        )
        write_table(sums, f"{out_dir}/batch_id={batch_id}")

    writer = both.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_distinct_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: distinct orders, further copies of them, mean time, and the breakdowns by city and traffic."""
    stored = spark.read.schema(_SUMS).option("recursiveFileLookup", "true").parquet(out_dir)
    totals = snapshot_of_cells(stored.filter("n > 0"))
    received = stored.agg(F.coalesce(F.sum("received"), F.lit(0)).alias("received"))
    # Both sides are aggregates of one row.
    return totals.join(F.broadcast(received)).select(
        "total_orders", (F.col("received") - F.col("total_orders")).alias("resent_messages"), "avg_delivery_time", "by_city", "by_traffic"
    )
