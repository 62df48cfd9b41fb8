"""Streaming jobs over a stored snapshot of the order topic.

Jobs whose result does not depend on batch boundaries stream the stored table
where it lies. The KPI stream is about its batches: it reads the stored topic by
offsets, up to a later one in each run, and goes on from its checkpoint.
Each job returns what its sink holds. Against a live broker the
same start functions take ``sources.topic.read_order_stream(spark, "kafka", ...)``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierscope.plans.messages import PACKED, publish_clean_orders
from courierscope.plans.orders import _stored_clean
from courierscope.sources import tables, topic
from courierscope.streaming import batch_sums, distinct_totals, kpi_stream, running
from courierscope.workspace import new_work_dir

TOPIC_TABLE = "order_messages"
ARRIVALS = 4


def _stored_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic as a stream.

    The braces make the path a pattern with one match, which the file source
    takes for a table of a single file as well as for a folder.
    """
    return topic.read_order_stream(spark, "parquet", tables.table_path(folder, f"{{{TOPIC_TABLE}}}"))


def _run_by_offsets(spark: SparkSession, folder: str, shares: list[float], start: Callable[[DataFrame], StreamingQuery], first: str = "earliest") -> None:
    """Start a stream over the topic once for each of ``shares``, when that share of each partition has arrived."""
    for end in topic.offsets_after(tables.read_table(spark, folder, TOPIC_TABLE), shares):
        offsets = {"startingOffsets": first, "endingOffsets": end}
        start(topic.read_order_stream(spark, "stored_topic", tables.table_path(folder, TOPIC_TABLE), offsets)).awaitTermination()


def _run_kpis(spark: SparkSession, folder: str, arrivals: int = ARRIVALS) -> str:
    """Run the KPI stream after each arrival of records; returns its output folder."""
    base = new_work_dir(spark, "kpi_stream")
    job = kpi_stream.KpiStreamJob(f"{base}/out")
    shares = [i / arrivals for i in range(1, arrivals + 1)]
    _run_by_offsets(spark, folder, shares, lambda stream: kpi_stream.start_kpi_stream(stream, job, f"{base}/checkpoint", available_now=True))
    return job.out_dir


def stream_delivery_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI stream's history: one row per micro-batch."""
    return kpi_stream.read_kpi_history(spark, _run_kpis(spark, folder))


def stream_batch_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI stream's snapshot documents: one per micro-batch."""
    return kpi_stream.read_snapshots(spark, _run_kpis(spark, folder))


def newest_live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete snapshot that the KPI stream has written, as a live dashboard shows it."""
    return kpi_stream.newest_snapshot(spark, _run_kpis(spark, folder))


def resume_kpi_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI stream stopped after the older half of the topic and restarted for the rest.

    Both runs share one checkpoint and output folder; the restart continues
    after the last committed batch, so the final history has each batch once.
    """
    return kpi_stream.read_kpi_history(spark, _run_kpis(spark, folder, arrivals=2))


def stream_cumulative_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Running order count and mean time per traffic value after the whole topic."""
    base = new_work_dir(spark, "cumulative_stream")
    stream = _stored_stream(spark, folder)
    out = f"{base}/out"
    running.start_cumulative_traffic(stream, out, f"{base}/checkpoint").awaitTermination()
    return running.read_cumulative_traffic(spark, out)


def stream_windowed_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute window KPIs of message time.

    Windows the watermark has passed are written by the stream. The input is
    bounded, so at its end the windows still open are closed by aggregating
    the records newer than the final watermark.
    """
    base = new_work_dir(spark, "windowed_stream")
    stream = _stored_stream(spark, folder)
    sink = f"{base}/windows"
    query = running.start_windowed_kpis(stream, sink, f"{base}/checkpoint")
    query.awaitTermination()
    closed = running.window_rows(spark.read.parquet(sink))
    mark = _final_watermark(query)
    pending = tables.read_table(spark, folder, TOPIC_TABLE)
    if mark is not None:
        pending = pending.filter(F.col("timestamp") > F.lit(mark - timedelta(minutes=10)))
    still_open = running.window_rows(running.windowed_counts(running.timed_times(pending)))
    if mark is not None:
        still_open = still_open.filter(F.col("window_end") > F.lit(mark))
    return closed.unionByName(still_open)


def _final_watermark(query) -> datetime | None:
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return datetime.fromisoformat(mark.replace("Z", "+00:00"))


def stream_decoded_orders_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table of decoded order messages, written exactly once by the stream."""
    base = new_work_dir(spark, "decoded_sink")
    stream = _stored_stream(spark, folder)
    sink = f"{base}/orders"
    running.start_decoded_sink(stream, sink, f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(sink)


def replay_orders_live(spark: SparkSession, folder: str) -> DataFrame:
    """The whole live path: publish the clean orders, stream them back, and report them per order date."""
    base = new_work_dir(spark, "live_replay")
    publish_clean_orders(_stored_clean(spark, folder), "text", f"{base}/topic", PACKED)
    stream = topic.read_order_stream(spark, "text", f"{base}/topic")
    job = batch_sums.DatedKpiJob(f"{base}/out")
    kpi_stream.start_kpi_stream(stream, job, f"{base}/checkpoint", available_now=True).awaitTermination()
    return batch_sums.time_by_date(spark, job.out_dir)


def live_slowdown_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Whether live deliveries take longer than past orders did in the same traffic and weather, per window."""
    base = new_work_dir(spark, "slowdown")
    batch_sums.start_pair_windows(_stored_stream(spark, folder), f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return batch_sums.slowdown_windows(spark, f"{base}/out", _stored_clean(spark, folder))


def live_kpis_from_newest(spark: SparkSession, folder: str) -> DataFrame:
    """Live KPIs per partition from the newest message on: half the topic is there at the start and is never read.

    The stream stops once while messages still arrive, and goes on after the last one it read.
    """
    base = new_work_dir(spark, "kpis_from_newest")
    job = batch_sums.PartitionKpiJob(f"{base}/out")
    start = lambda stream: kpi_stream.start_kpi_stream(stream, job, f"{base}/checkpoint", available_now=True)
    _run_by_offsets(spark, folder, [0.5, 0.75, 1], start, first="latest")
    return batch_sums.kpis_by_partition(spark, job.out_dir)


def live_totals_without_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Totals since the stream began that count every order message once, even if it was sent again."""
    base = new_work_dir(spark, "totals_without_resends")
    start = lambda stream: distinct_totals.start_distinct_totals(stream, f"{base}/out", f"{base}/checkpoint")
    _run_by_offsets(spark, folder, [0.5, 1], start)
    return distinct_totals.read_distinct_totals(spark, f"{base}/out")
