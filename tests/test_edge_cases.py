"""Hand-written inputs for the rules that are easy to get wrong.

All rows below are made up for the tests.
"""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.columns import CLEAN_SCHEMA, LINE_SCHEMA, ORDER_COLUMNS, RAW_SCHEMA, TOPIC_SCHEMA
from courierscope.functions import clock_hour, decode_json, is_json_object, parse_day_month_year, round_half_up, to_number
from courierscope.operators import cleaning, csv_lines, history, messages, ordering, reports, stats
from courierscope.plans import orders
from courierscope.sources import csv_files
from courierscope.sources.tables import read_raw_orders


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_numbers_from_text(spark):
    texts = [" 25 ", "25.0", "1e2", "abc", "1d", "", None, "NaN", "+5", "-0.5", "Infinity", ".5", "1.", "\t7\n"]
    got = [r[0] for r in _one_col(spark, texts).select(to_number("v")).collect()]
    assert got == [25.0, 25.0, 100.0, None, None, None, None, None, 5.0, -0.5, None, 0.5, 1.0, 7.0]


def test_day_month_year_dates(spark):
    texts = ["05-03-2022", "5-3-2022", "31-02-2022", "2022-03-05", "NaN", None, "5-3-22", " 5-3-2022"]
    got = [r[0] for r in _one_col(spark, texts).select(parse_day_month_year("v")).collect()]
    assert got == [dt.date(2022, 3, 5), dt.date(2022, 3, 5), None, None, None, None, None, None]


def test_interpolated_quartiles_and_inclusive_fences(spark):
    df = _one_col(spark, [1.0, 2.0, 3.0, 10.0, None], "double")
    f = stats.iqr_fences(df, "v")
    assert (f.q1, f.q3, f.lower, f.upper) == (1.75, 4.75, -2.75, 9.25)
    kept, _ = cleaning.filter_iqr(df, F.col("v"))
    assert sorted(r[0] for r in kept.collect()) == [1.0, 2.0, 3.0]


def test_zero_iqr_keeps_the_repeated_value(spark):
    kept, f = cleaning.filter_iqr(_one_col(spark, [5.0, 5.0, 5.0, 5.0, 6.0], "double"), F.col("v"))
    assert (f.lower, f.upper) == (5.0, 5.0)
    assert [r[0] for r in kept.collect()] == [5.0] * 4


def test_quantiles_do_not_depend_on_partitions_or_brackets(spark, monkeypatch):
    rng = random.Random(7)
    values = [round(rng.uniform(-50, 50), 4) for _ in range(3000)] + [1.5] * 1000 + [0.0, -0.0, 1e-300, 1e300, None]
    probs, found = [0.0, 0.25, 0.5, 0.75, 0.9, 0.9999], set()
    for few, cells, partitions in ((1 << 14, 1 << 14, 1), (2, 3, 7), (0, 50, 3)):
        monkeypatch.setattr(stats, "FEW_VALUES", few)
        monkeypatch.setattr(stats, "BRACKET_CELLS", cells)
        df = _one_col(spark, values, "double").repartition(partitions)
        found.add(stats.quantiles(df, ["v"], probs)["v"].values)
    assert len(found) == 1
    assert np.allclose(found.pop(), np.quantile(np.array(values[:-1]), probs))


def test_infinite_values_take_part_in_quantiles(spark):
    values = [float("-inf"), 1.0, 2.0, float("inf"), float("inf")]
    got = stats.quantiles(_one_col(spark, values, "double"), ["v"], [0.0, 0.25, 0.5, 1.0])["v"].values
    assert got == (float("-inf"), 1.0, 2.0, float("inf"))


def test_cleaning_is_planned_in_few_jobs(spark, small_dir):
    raw = read_raw_orders(spark, small_dir)
    spark.sparkContext.setJobGroup("plan", "plan the cleaning")
    try:
        cleaning.plan_cleaning(raw)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("plan")) <= 8
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_text_that_closes_a_bracket_early_is_no_json_object(spark):
    texts = ['{"ID": "o1"}] tail', '{"batch_id": 7, "total_orders": 3}] {"batch_id": 8', '{"n": 1}]', '{"n": "]"}', '{"n": [1, 2]}', "{}", '{"n": 1},']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [False, False, False, True, True, True, False]
    lines = df.select(F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), F.col("t").alias("line"))
    assert [r.batch_id for r in history.read_history(lines).collect()] == [None] * 3


def test_only_single_complete_json_objects_are_decoded(spark):
    texts = ['{"n": 1}', ' {"n": 2} ', '{"n": 3}{"n": 4}', '{"n": 5} tail', '{"n": 6},{"n": 7}', '{"n": "NaN"}', "[1]", '{"n": 8', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    schema = T.StructType([T.StructField("n", T.DoubleType())])
    rows = df.select(is_json_object("t").alias("ok"), decode_json("t", schema).alias("v")).collect()
    assert [r.ok for r in rows] == [True, True, False, False, False, True, False, False, False, False]
    assert [r.v.n for r in rows] == [1.0, 2.0] + [None] * 8


@pytest.mark.parametrize("fields", [3_000, 100_000])
def test_long_csv_lines_with_stray_quotes_are_set_aside(spark, fields):
    header = csv_lines.EXPECTED_HEADER
    start = "a," * fields
    lines = [(1, header), (2, start + '"x"y'), (3, start + '"open'), (4, start + "b")]
    df = spark.createDataFrame([("f", n, line) for n, line in lines], "file_name string, line_no long, line string")
    got = {r.line_no: r.reason for r in csv_lines.quarantine(csv_lines.classify_lines(df)).collect()}
    assert got == {2: "field_count", 3: "bad_quote", 4: "field_count"}


def test_approximate_quartiles_are_actual_values_near_the_rank(spark):
    values = [float(i % 97) for i in range(5000)]
    got = stats.quantiles(_one_col(spark, values, "double"), ["v"], [0.25, 0.75], "approx")["v"].values
    ordered = sorted(values)
    for p, q in zip([0.25, 0.75], got):
        assert q in values
        ranks = [i for i, v in enumerate(ordered) if v == q]
        assert min(abs(r - (len(values) - 1) * p) for r in ranks) <= 0.01 * len(values)


def test_nan_rating_never_passes(spark):
    rows = [(str(i), "C1", "30", r, "1", "1", "1", "1", "1-1-2023", "1", "1", "Sunny", "Low", "1", "Meal", "bike", "0", "No", "Urban", "20")
            for i, r in enumerate(["NaN", "0", "4.5", "6"])]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    typed = cleaning.typed_orders(raw, 0.0)
    assert sorted(r["courier_rating"] for r in typed.filter(cleaning.valid_ranges()).collect()) == [4.5, 6.0]


def test_mode_ties_pick_the_smallest(spark):
    assert stats.column_mode(_one_col(spark, [2.0, 2.0, 1.0, 1.0, None, None, None], "double"), "v") == (1.0, 2)
    assert stats.column_mode(_one_col(spark, [None, None], "double"), "v") == (None, 0)


def test_half_up_rounding(spark):
    values = [40.0] * 29 + [41.0] * 171
    mean = _one_col(spark, values, "double").agg(round_half_up(F.avg("v"))).first()[0]
    assert sum(values) == 8171 and mean == 40.86
    got = [r[0] for r in _one_col(spark, [2.675, 1.005, -1.005, None], "double").select(round_half_up("v")).collect()]
    assert got == [2.68, 1.01, -1.01, None]


def _clean_rows(spark, rows):
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def _order(i, courier, traffic="Low", weather="Sunny", city="Urban", time=20.0):
    return (f"o{i}", courier, 30.0, 4.5, 1.0, 1.0, 1.0, 1.0, dt.date(2023, 1, 1), "10:00", "10:10",
            weather, traffic, 1.0, "Meal", "bike", 0.0, "No", city, time)


def test_leaderboard_cuts_ties_by_id(spark):
    rows = [_order(f"{c}-{k}", f"C{c:02d}") for c in range(21) for k in range(3)] + [_order("x", "C20")]
    top = reports.top_couriers(reports.courier_stats(_clean_rows(spark, rows))).collect()
    assert [r["courier_id"] for r in top] == ["C20"] + [f"C{c:02d}" for c in range(19)]
    assert [r["rank"] for r in top] == list(range(1, 21))


def test_batch_report_orders_sections_and_keeps_null_groups(spark):
    rows = [_order(1, "A", traffic=None, time=30.0), _order(2, "A", traffic="Jam", time=30.0),
            _order(3, "B", traffic="Low", time=10.0), _order(4, "B", traffic="Low", city=None, time=None)]
    report = reports.batch_report(_clean_rows(spark, rows)).first()
    assert report["total_orders"] == 4
    assert [(t["Road_traffic_density"], t["avg_delivery_time_min"], t["total_orders"]) for t in report["by_traffic"]] == [
        (None, 30.0, 1), ("Jam", 30.0, 1), ("Low", 10.0, 2)]
    assert [c["City"] for c in report["by_city"]] == ["Urban", None]
    assert [(h["Road_traffic_density"], h["Weather_conditions"]) for h in report["heatmap"]] == [
        (None, "Sunny"), ("Jam", "Sunny"), ("Low", "Sunny")]
    assert [p["Delivery_person_ID"] for p in report["by_person"]] == ["A", "B"]


def test_batch_report_of_nothing(spark):
    report = reports.batch_report(_clean_rows(spark, [])).first()
    assert report["total_orders"] == 0 and report["by_traffic"] == [] and report["by_person"] == []


def test_numbering_is_gap_free_and_follows_dates(spark):
    days = [dt.date(2023, 1, 1 + (i * 7) % 5) if i % 6 else None for i in range(200)]
    rows = [_order(i, "A")[:8] + (d,) + _order(i, "A")[9:] for i, d in enumerate(days)]
    path = tempfile.mkdtemp(prefix="numbering-")
    _clean_rows(spark, rows).repartition(5).write.mode("overwrite").parquet(path)
    numbered = ordering.number_rows(spark.read.parquet(path), "order_date").collect()
    positions = sorted(r["position"] for r in numbered)
    assert positions == list(range(1, 201))
    by_pos = sorted(numbered, key=lambda r: r["position"])
    keys = [(r["order_date"] is None, r["order_date"] or dt.date.min) for r in by_pos]
    assert keys == sorted(keys)


def test_dedup_treats_null_as_equal_and_keeps_same_id_rows(spark):
    a = _order(1, "A", city=None)
    b = a[:18] + ("Urban",) + a[19:]
    assert _clean_rows(spark, [a, a, b]).dropDuplicates().count() == 2


def test_missing_deliveries_drop_and_junk_stay(spark):
    base = ["o", "C1", "30", "4.5", "1", "1", "1", "1", "1-1-2023", "1", "1", "Sunny", "Low", "1", "Meal", "bike", "0", "No", "Urban", "20"]
    rows = [tuple(base[:16] + [md] + base[17:]) for md in [None, "x", "NaN", "2"]]
    plan = cleaning.plan_cleaning(spark.createDataFrame(rows, RAW_SCHEMA))
    assert sorted((r["multiple_deliveries"] is None) for r in plan.typed.collect()) == [False, True]


def test_empty_tables_do_not_fail(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert stats.table_shape(empty).first() == (0, 20)
    assert stats.missing_profile(empty).count() == 0
    plan = cleaning.plan_cleaning(empty)
    assert [s[2] for s in plan.funnel()] == [0] * 6


def test_decoding_keeps_malformed_records(spark):
    valid = b'{"ID": "o1", "Time_taken (min)": 31.0, "Vehicle_condition": 2.0, "Delivery_person_Age": 32.0}'
    rows = [(None, valid, "t", 0, 0, dt.datetime(2023, 5, 1), 0),
            (None, b"{broken", "t", 0, 1, dt.datetime(2023, 5, 1), 0),
            (None, b'{"unknown": 1}', "t", 0, 2, dt.datetime(2023, 5, 1), 0),
            (None, None, "t", 0, 3, dt.datetime(2023, 5, 1), 0)]
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    decoded = {r["offset"]: r for r in messages.decode_orders(topic).collect()}
    assert len(decoded) == 4
    assert decoded[0]["order_id"] == "o1" and decoded[0]["time_taken_min"] == 31.0
    assert decoded[0]["vehicle_condition"] is None and decoded[0]["courier_age"] == "32.0"
    assert all(decoded[k][c] is None for k in (1, 2, 3) for c in ORDER_COLUMNS)
    audit = {r["outcome"]: r["messages"] for r in messages.decode_audit(topic).collect()}
    assert audit == {"valid": 1, "malformed": 2, "no_known_fields": 1}


def test_encoding_round_trips_through_decoding(spark):
    row = _order(1, "A, \"quoted\" é", traffic=None)
    clean = _clean_rows(spark, [row])
    value = messages.encode_orders(clean).first()["value"]
    topic = spark.createDataFrame([(None, value.encode("utf-8"), "t", 0, 0, dt.datetime(2023, 5, 1), 0)], TOPIC_SCHEMA)
    back = messages.decode_orders(topic).first()
    assert back["courier_id"] == "A, \"quoted\" é" and back["traffic"] is None
    assert back["order_date"] == "2023-01-01" and back["time_taken_min"] == 20.0
    assert value.count("null") == 1


def test_history_skips_blank_and_cut_lines(spark):
    lines = [("h/run/history.jsonl", 1, '{"batch_id": 0, "total_orders": 3, "avg_delivery_time": 1.5}'),
             ("h/run/history.jsonl", 2, ""),
             ("h/run/history.jsonl", 3, "   "),
             ("h/run/history.jsonl", 4, '{"batch_id": 1, "total_orders": 2, "avg_del'),
             ("h/run/history.jsonl", 5, '{"batch_id": 0, "total_orders": 4, "avg_delivery_time": null}')]
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    assert [r["line_no"] for r in history.read_history(df).orderBy("line_no").collect()] == [1, 5]
    audit = history.line_audit(df).first()
    assert (audit["lines"], audit["blank_lines"], audit["unparsable_lines"], audit["batches"], audit["repeated_batches"]) == (5, 2, 1, 1, 1)


def test_clean_csv_round_trip_keeps_text_exactly(spark):
    rows = [_order(1, "A,B", weather=' "Fog" ', city="Ürban ")[:9] + ("21:55",) + _order(1, "A")[10:],
            _order(2, None, traffic=None, time=None)]
    clean = _clean_rows(spark, rows)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "clean")
    csv_files.write_clean_csv(clean, path)
    back = csv_files.read_clean_csv(spark, path)
    assert sorted(back.collect(), key=str) == sorted(clean.collect(), key=str)


def test_csv_header_mismatch_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bad")
    spark.createDataFrame([("x",)], "wrong string").write.option("header", "true").csv(path)
    with pytest.raises(Exception):
        csv_files.read_clean_csv(spark, path).collect()


def test_clock_hours_from_times_and_day_fractions(spark):
    texts = ["9:05", "21:55", " 07:30:15 ", "23:59", "24:00", "12:60", "0.458333333", "0.9999",
             "0", "1", "-0.1", "NaN", "noon", "", None]
    got = [r[0] for r in _one_col(spark, texts).select(clock_hour("v")).collect()]
    assert got == [9, 21, 7, 23, None, None, 11, None, 0, None, None, None, None, None, None]


def test_hour_report_counts_every_order_once(spark):
    def at(clock, *args, **kwargs):
        order = _order(*args, **kwargs)
        return order[:9] + (clock,) + order[10:]

    rows = [at("9:10", 1, "A", time=10.0), at("9:50", 2, "B", time=20.0), at("bad", 3, "C", time=30.0)]
    got = reports.time_by_order_hour(_clean_rows(spark, rows)).collect()
    assert [(r["order_hour"], r["avg_delivery_time_min"], r["total_orders"]) for r in got] == [(None, 30.0, 1), (9, 15.0, 2)]


def test_pickup_delays_cross_midnight(spark):
    rows = [("Jam", None, "23:55", "00:05"), ("Jam", None, "9:10", "9:10"), ("Jam", None, "0.4583", "10:00"), ("Jam", None, "24:00", "10:00"), ("Low", "Urban", None, "1:00")]
    df = spark.createDataFrame(rows, "traffic string, city string, time_ordered string, time_picked string")
    assert {tuple(r) for r in reports.pickup_delays(df).collect()} == {("Jam", None, 4, 2, 5.0), ("Low", "Urban", 1, 0, None)}


def test_pickup_delay_report_counts_every_clean_order(spark, small_dir):
    rows = orders.pickup_delay_report(spark, small_dir).collect()
    assert sum(r.total_orders for r in rows) == orders.clean_delivery_orders(spark, small_dir).count()


def test_equal_rows_are_removed_by_as_many_tasks_as_there_are_rows_for(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 10)
    rows = [(str(i % 40), None if i % 3 else "x") for i in range(240)]  # made up for the test
    distinct = cleaning.distinct_rows(spark.createDataFrame(rows, "a string, b string"), len(rows))
    assert distinct.rdd.getNumPartitions() == 24
    assert sorted(map(repr, map(tuple, distinct.collect()))) == sorted(map(repr, set(rows)))
