"""Streaming jobs: batch-independent results against DuckDB, per-batch laws, restarts."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from courierscope.operators import messages
from courierscope.plans import streams, streams_sql
from courierscope.sources import tables, topic
from courierscope.streaming import batch_sums, kpi_stream, running
from tests.compare import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("name", ["stream_cumulative_kpis", "stream_windowed_kpis", "stream_decoded_orders_sink"])
def test_stream_matches_sql(spark, mid_dir, name):
    sql = getattr(streams_sql, name.upper() + "_SQL")
    assert_same(getattr(streams, name)(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("name", ["stream_delivery_kpis", "resume_kpi_stream"])
def test_history_laws(spark, mid_dir, name):
    history = getattr(streams, name)(spark, mid_dir).collect()
    ids = sorted(r["batch_id"] for r in history)
    assert ids == list(range(len(ids))) and len(ids) > 1
    total = tables.read_table(spark, mid_dir, "order_messages").count()
    assert sum(r["total_orders"] for r in history) == total


def test_snapshots_agree_with_history(spark, mid_dir):
    snaps = streams.stream_batch_snapshots(spark, mid_dir).collect()
    for s in snaps:
        assert sum(c["order_count"] for c in s["by_city"]) == s["total_orders"]
        assert sum(t["order_count"] for t in s["by_traffic"]) == s["total_orders"]
        counts = [c["order_count"] for c in s["by_city"]]
        assert counts == sorted(counts, reverse=True)


def test_single_batch_equals_whole_topic_kpis(spark, mid_dir):
    records = tables.read_table(spark, mid_dir, "order_messages")
    decoded = messages.decode_fields(records, ["city", "traffic", "time_taken_min"])
    snap = kpi_stream.batch_snapshot(decoded, 0).first()
    whole = messages.batch_kpis(decoded).first()
    assert (snap["total_orders"], snap["avg_delivery_time"]) == (whole["total_orders"], whole["avg_delivery_time"])


def test_empty_batch_snapshot(spark, mid_dir):
    records = tables.read_table(spark, mid_dir, "order_messages").limit(0)
    snap = kpi_stream.batch_snapshot(messages.decode_fields(records, ["city", "traffic", "time_taken_min"]), 7).first()
    assert snap["batch_id"] == 7 and snap["total_orders"] == 0 and snap["avg_delivery_time"] is None
    assert snap["by_city"] == [] and snap["by_traffic"] == []


def test_a_batch_is_read_once_for_all_that_is_stored_of_it(spark, tmp_path):
    # Messages made up for the test; two are equal, and some are cut short or lack fields.
    order = '{"Order_Date":"%s","City":%s,"Road_traffic_density":"Low","Time_taken (min)":%s}'
    texts = [order % ("2022-03-01", '"Urban"', 20), order % ("2022-03-01", '"Urban"', 20), order % ("2022-03-01", "null", 31), order % ("soon", '"Urban"', "null")]
    records = spark.createDataFrame([(t and bytearray(t, "utf-8"), 0, i) for i, t in enumerate([*texts, '{"City":"Ur', "{}", None])], "value binary, partition int, offset long")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    job = batch_sums.DatedKpiJob(str(tmp_path))
    job.write_outputs(records.mapInArrow(counted, records.schema), 0)
    assert read.value == 7
    snapshot = kpi_stream.read_snapshots(spark, job.out_dir).first()
    assert (snapshot["total_orders"], snapshot["avg_delivery_time"]) == (7, 23.67)
    assert [tuple(c) for c in snapshot["by_city"]] == [(None, 4), ("Urban", 3)]
    assert [tuple(t) for t in snapshot["by_traffic"]] == [("Low", 4, 23.67), (None, 3, None)]
    dates = {str(r["order_date"]): r[1:] for r in batch_sums.time_by_date(spark, job.out_dir).collect()}
    assert dates == {"2022-03-01": (3, 23.67), "None": (4, None)}


class CrashAfterWrite(kpi_stream.KpiStreamJob):
    """Writes a batch's outputs, then fails before the batch can be committed."""

    def __init__(self, out_dir, crash_batch):
        super().__init__(out_dir)
        self.crash_batch = crash_batch

    def __call__(self, batch, batch_id):
        self.write_outputs(batch, batch_id)
        if batch_id == self.crash_batch:
            raise RuntimeError("stopped on purpose after writing outputs")


def test_crash_between_write_and_commit_is_replayed_once(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="resume-")
    landing = os.path.join(base, "topic")
    records = tables.read_table(spark, mid_dir, "order_messages")
    out, checkpoint = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    first, second, *rest = topic.offset_ranges(records, 4)

    def start(job):
        stream = topic.read_order_stream(spark, "parquet", landing)
        return kpi_stream.start_kpi_stream(stream, job, checkpoint, available_now=True)

    first.write.parquet(landing)
    start(CrashAfterWrite(out, 1)).awaitTermination()
    second.write.mode("append").parquet(landing)
    with pytest.raises(Exception):
        start(CrashAfterWrite(out, 1)).awaitTermination()
    before = {r["batch_id"]: r for r in kpi_stream.read_kpi_history(spark, out).collect()}
    assert sorted(before) == [0, 1]
    start(kpi_stream.KpiStreamJob(out)).awaitTermination()
    for part in rest:
        part.write.mode("append").parquet(landing)
        start(kpi_stream.KpiStreamJob(out)).awaitTermination()
    after = kpi_stream.read_kpi_history(spark, out).collect()
    ids = sorted(r["batch_id"] for r in after)
    assert ids == [0, 1, 2, 3]
    assert sum(r["total_orders"] for r in after) == records.count()
    assert {r["batch_id"]: r for r in after}[0] == before[0]
    assert kpi_stream.newest_snapshot(spark, out).first()["batch_id"] == 3
    torn = os.path.join(out, "snapshots", "batch_id=4")
    os.makedirs(torn)
    with open(os.path.join(torn, "part-0.json"), "w", encoding="utf-8") as f:
        f.write('{"batch_id":4,"total_orders":')  # made up for the test: a document cut short
    assert kpi_stream.newest_snapshot(spark, out).first()["batch_id"] == 3


def test_decoded_sink_restart_adds_nothing_twice(spark, mid_dir):
    base = tempfile.mkdtemp(prefix="sink-")
    landing, sink, checkpoint = (os.path.join(base, p) for p in ("topic", "orders", "checkpoint"))
    records = tables.read_table(spark, mid_dir, "order_messages")
    first, rest = records.filter(F.col("offset") < 300), records.filter(F.col("offset") >= 300)
    for part in (*topic.offset_ranges(first, 2), *topic.offset_ranges(rest, 2)):
        part.write.mode("append").parquet(landing)
        stream = topic.read_order_stream(spark, "parquet", landing)
        running.start_decoded_sink(stream, sink, checkpoint).awaitTermination()
    landed = spark.read.parquet(sink)
    assert landed.count() == records.count()
    assert landed.select("partition", "offset").distinct().count() == records.count()
    assert rows_of_spark(landed) == rows_of_spark(messages.decode_orders(records))


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_windows_are_whole_in_any_time_zone(spark, small_dir, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        rows = streams.stream_windowed_kpis(spark, small_dir).collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert len({r[0] for r in rows}) == len(rows)
    assert sum(r["total_orders"] for r in rows) == tables.read_table(spark, small_dir, "order_messages").count()
