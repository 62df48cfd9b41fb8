"""Jobs that join the batch and the live side: replay, slowdown windows, merged exports and predictions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from courierscope.columns import CLEAN_SCHEMA, ORDER_COLUMNS
from courierscope.operators import messages, reports
from courierscope.operators.forecast import predict_latest
from courierscope.plans import csv_exports, orders, streams
from courierscope.sources import tables, topic
from courierscope.streaming import batch_sums
from courierscope.workspace import new_work_dir


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def close(a, b) -> bool:
    return a == b or (a is not None and b is not None and abs(a - b) <= 0.0100001)


def test_replayed_orders_equal_the_clean_table(spark, folder):
    replayed = {r["order_date"]: r for r in streams.replay_orders_live(spark, folder).collect()}
    clean = orders.clean_delivery_orders(spark, folder).groupBy("order_date").agg(F.count("*").alias("n"), F.avg("time_taken_min").alias("t"))
    expected = {r["order_date"]: r for r in clean.collect()}
    assert replayed.keys() == expected.keys()
    for date, row in expected.items():
        assert replayed[date]["total_orders"] == row["n"]
        assert close(replayed[date]["avg_delivery_time"], row["t"])


def test_slowdown_windows_equal_a_loop_over_records(spark, folder):
    past = defaultdict(list)
    for r in orders.clean_delivery_orders(spark, folder).select("traffic", "weather", "time_taken_min").collect():
        past[r["traffic"], r["weather"]].append(r["time_taken_min"])
    live = tables.read_table(spark, folder, "order_messages").withColumn("at", F.unix_seconds("timestamp"))
    decoded = messages.decode_orders(live).join(live.select("partition", "offset", "at").distinct(), ["partition", "offset"])
    windows = defaultdict(list)
    for r in decoded.collect():
        if r["time_taken_min"] is not None and (r["traffic"], r["weather"]) in past:
            times = past[r["traffic"], r["weather"]]
            windows[r["at"] // 600 * 600].append((r["time_taken_min"], sum(times) / len(times)))
    found = streams.live_slowdown_windows(spark, folder).withColumn("at", F.unix_seconds("window_start")).collect()
    assert {r["at"]: r["compared_orders"] for r in found} == {at: len(rows) for at, rows in windows.items()}
    for r in found:
        actual, expected = (sum(x) / len(x) for x in zip(*windows[r["at"]], strict=True))
        assert close(r["avg_delivery_time"], actual)
        assert close(r["expected_delivery_time"], expected)


def test_slowdown_does_not_depend_on_batches(spark, small_dir):
    base = new_work_dir(spark, "slowdown_test")
    for part in topic.offset_ranges(tables.read_table(spark, small_dir, "order_messages"), 3):
        part.write.mode("append").parquet(f"{base}/topic")
        stream = topic.read_order_stream(spark, "parquet", f"{base}/topic")
        batch_sums.start_pair_windows(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    past = orders.clean_delivery_orders(spark, small_dir)
    in_parts = batch_sums.slowdown_windows(spark, f"{base}/out", past)
    assert sorted(r["compared_orders"] for r in in_parts.collect()) == sorted(r["compared_orders"] for r in streams.live_slowdown_windows(spark, small_dir).collect())


def test_merged_orders_keep_stored_rows_and_add_new_ones_once(spark, folder):
    merged = Counter(map(tuple, csv_exports.merge_new_exports(spark, folder).select(ORDER_COLUMNS).collect()))
    stored = set(map(tuple, orders.clean_delivery_orders(spark, folder).select(ORDER_COLUMNS).collect()))
    new = set(map(tuple, csv_exports.clean_orders_from_csv_files(spark, folder).select(ORDER_COLUMNS).collect()))
    assert set(merged) == stored | new
    assert set(merged.values()) == {1}


def test_merging_again_or_nothing_changes_nothing(spark, small_dir):
    place = new_work_dir(spark, "merge_test")
    clean = orders.clean_delivery_orders(spark, small_dir)
    tables.write_version(clean.filter("courier_age < 30"), place)
    new = clean.filter("courier_age >= 25 and courier_age < 35")
    once = csv_exports.merge_orders(spark, place, new)
    again = csv_exports.merge_orders(spark, place, new)
    nothing = csv_exports.merge_orders(spark, place, new.limit(0))
    assert once.count() == again.count() == nothing.count() == clean.filter("courier_age < 35").count()
    assert tables.read_newest(spark, place).exceptAll(once).isEmpty()
    assert spark.read.json(f"{place}/report").count() == 1


def test_a_merge_writes_new_rows_only_and_keeps_the_table_before_it(spark, small_dir):
    place = new_work_dir(spark, "merge_test")
    clean = orders.clean_delivery_orders(spark, small_dir)
    stored, new = clean.filter("courier_age < 30"), clean.filter("courier_age >= 25")
    # Orders made up to differ from a stored one only in where the missing cell is.
    one = stored.limit(1).withColumns({"time_ordered": F.lit("9:00"), "time_picked": F.lit(None).cast("string")})
    other = one.withColumns({"time_ordered": F.lit(None).cast("string"), "time_picked": F.lit("9:00")})
    tables.write_version(stored.union(one), place)
    csv_exports.merge_orders(spark, place, new.union(new).union(one).union(other))
    parts = tables.version_parts(spark, place)
    added = spark.read.parquet(f"{place}/data/{parts[1]}")
    assert len(parts) == 2 and added.count() == clean.filter("courier_age >= 30").count() + 1
    assert tables.read_newest(spark, place, back=1).count() == stored.count() + 1
    report = spark.read.schema(reports.REPORT_SCHEMA).json(f"{place}/report").first()
    assert report == reports.batch_report(tables.read_newest(spark, place)).select(report.__fields__).first()


def test_report_changes_equal_reports_before_and_after(spark, folder):
    before, merged = orders.clean_delivery_orders(spark, folder), csv_exports.merge_new_exports(spark, folder)
    found = csv_exports.report_changes_after_merge(spark, folder)
    assert found.columns == ["section", "level", "level_2", "orders_before", "orders_after", "avg_before", "avg_after"]
    rows = {tuple(r[:3]): r[3:] for r in found.collect()}
    expected = {}
    for section, keys in {"total": [], "traffic": ["traffic"], "weather": ["weather"], "city": ["city"], "courier": ["courier_id"], "traffic_weather": ["traffic", "weather"]}.items():
        for i, table in enumerate((before, merged)):
            for r in table.groupBy(*keys).agg(F.count("*").alias("n"), F.avg("time_taken_min").alias("t")).collect():
                place = (section, *r[: len(keys)], *[None] * (2 - len(keys)))
                expected.setdefault(place, [0, 0, None, None])[i] = r["n"]
                expected[place][2 + i] = r["t"]
    assert rows.keys() == expected.keys()
    for place, (n, m, t, u) in expected.items():
        assert rows[place][:2] == (n, m) and close(rows[place][2], t) and close(rows[place][3], u)


@pytest.mark.parametrize("scale", ["small_dir", "mid_dir"])
def test_predictions_beat_the_mean_per_traffic(spark, request, scale):
    clean = orders.clean_delivery_orders(spark, request.getfixturevalue(scale)).filter("order_date is not null")
    latest = clean.agg(F.max("order_date")).first()[0]
    test_days = F.col("order_date") > F.date_sub(F.lit(latest), 14)
    earlier = clean.filter(~test_days)
    rows = predict_latest(clean).collect()
    assert len(rows) == clean.filter(test_days).count()
    assert all(r["predicted_min"] is not None and math.isfinite(r["predicted_min"]) for r in rows)
    means = {r[0]: r[1] for r in earlier.groupBy("traffic").agg(F.avg("time_taken_min")).collect()}
    overall = earlier.agg(F.avg("time_taken_min")).first()[0]
    plain = [(r["time_taken_min"] - means.get(r["traffic"], overall)) ** 2 for r in clean.filter(test_days).collect()]
    error = [(r["time_taken_min"] - r["predicted_min"]) ** 2 for r in rows]
    ratio = math.sqrt(sum(error) / sum(plain))
    print(f"{scale}: {earlier.count()} earlier, {len(rows)} latest orders, error {ratio:.3f} of the plain means'")
    assert ratio <= 1.02


def test_predictions_ignore_the_latest_times_and_need_earlier_orders(spark, small_dir):
    clean = orders.clean_delivery_orders(spark, small_dir)
    latest = F.lit(clean.agg(F.max("order_date")).first()[0])
    recent = F.col("order_date") > F.date_sub(latest, 14)
    changed = clean.withColumn("time_taken_min", F.when(recent, F.lit(999.0)).otherwise(F.col("time_taken_min")))
    predicted = lambda frame: sorted((r["order_id"] or "", round(r["predicted_min"], 6)) for r in predict_latest(frame).collect())
    assert predicted(clean) == predicted(changed)
    alone = predict_latest(clean.filter(recent))
    assert alone.filter("predicted_min is not null").isEmpty() and not alone.isEmpty()
    assert predict_latest(spark.createDataFrame([], CLEAN_SCHEMA)).isEmpty()
