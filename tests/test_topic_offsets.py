"""The stored topic read by offsets, and live totals that count a message once."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from courierscope.functions.json import is_json_object
from courierscope.operators import messages
from courierscope.plans import streams
from courierscope.sources import tables, topic
from courierscope.streaming import kpi_stream
from courierscope.workspace import new_work_dir


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def close(a, b) -> bool:
    return a == b or (a is not None and b is not None and abs(a - b) <= 0.0100001)


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_totals_without_resends_equal_a_loop_over_distinct_messages(spark, folder):
    stored = tables.read_table(spark, folder, "order_messages")
    valid = stored.filter(messages.outcome("value") == "valid")
    distinct = messages.decode_fields(valid.dropDuplicates(["value"]), ["city", "traffic", "time_taken_min"]).collect()
    got = streams.live_totals_without_resends(spark, folder).collect()
    assert len(got) == 1
    got = got[0]
    assert (got["total_orders"], got["total_orders"] + got["resent_messages"]) == (len(distinct), valid.count())
    assert close(got["avg_delivery_time"], mean(r["time_taken_min"] for r in distinct))
    assert {c["City"]: c["order_count"] for c in got["by_city"]} == Counter(r["city"] for r in distinct)
    times = defaultdict(list)
    for r in distinct:
        times[r["traffic"]].append(r["time_taken_min"])
    assert {t["Road_traffic_density"]: t["order_count"] for t in got["by_traffic"]} == {k: len(v) for k, v in times.items()}
    assert all(close(t["avg_time"], mean(times[t["Road_traffic_density"]])) for t in got["by_traffic"])


def test_a_stream_from_the_newest_message_reads_only_what_comes_later(spark, small_dir):
    stored = tables.read_table(spark, small_dir, "order_messages")
    times = messages.decode_orders(stored).select("partition", "offset", "time_taken_min").collect()
    by_partition = defaultdict(list)
    for r in sorted(times, key=lambda r: r["offset"]):
        by_partition[r["partition"]].append(r)
    got = {r["partition"]: r for r in streams.live_kpis_from_newest(spark, small_dir).collect()}
    assert got.keys() == by_partition.keys()
    for partition, rows in by_partition.items():
        later = rows[len(rows) // 2 :]
        found = got[partition]
        assert (found["first_offset"], found["last_offset"], found["total_orders"]) == (later[0]["offset"], later[-1]["offset"], len(later))
        assert close(found["avg_delivery_time"], mean(r["time_taken_min"] for r in later))


def test_batches_follow_offsets_as_files_arrive(spark, small_dir):
    """Files of one partition, whose footers tell the offsets, and of several, whose columns must be read."""
    stored = tables.read_table(spark, small_dir, "order_messages")
    base = new_work_dir(spark, "offsets_test")
    read = []

    def run():
        stream = topic.read_order_stream(spark, "stored_topic", f"{base}/topic")
        keep = lambda batch, _: read.append([tuple(r) for r in batch.select("partition", "offset", "value", "timestamp").collect()])
        kpi_stream.start_kpi_stream(stream, keep, f"{base}/checkpoint", available_now=True).awaitTermination()

    first, second, *rest = topic.offset_ranges(stored, 4)
    first.repartition("partition").write.parquet(f"{base}/topic")
    run()
    run()
    second.coalesce(1).write.mode("append").parquet(f"{base}/topic")
    run()
    for part in rest:
        part.write.mode("append").parquet(f"{base}/topic")
    run()
    assert [len(r) for r in read if r] == [first.count(), second.count(), sum(part.count() for part in rest)]
    everything = [tuple(r) for r in stored.select("partition", "offset", "value", "timestamp").collect()]
    assert Counter(r for batch in read for r in batch) == Counter(everything)
    assert stored.filter(~is_json_object("value")).count() > 0
