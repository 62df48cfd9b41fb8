"""Jobs without a fixed answer in SQL: error bounds of estimates, and documents against their reports."""

import json

import pytest
from pyspark.sql import functions as F

from courierscope.columns import EXTERNAL_NAMES, NUMERIC_COLUMNS
from courierscope.functions.text import to_number
from courierscope.operators import cleaning, reports
from courierscope.plans import messages, orders


def _near_rank(values, value, share):
    """Whether ``value`` is one of ``values`` with a rank within 1% of the exact percentile's."""
    ordered = sorted(values)
    exact = 1 + share * (len(ordered) - 1)
    first = ordered.index(value) + 1
    last = first + ordered.count(value) - 1
    return first - 0.01 * len(ordered) <= exact <= last + 0.01 * len(ordered)


def test_approximate_fences_are_near(spark, mid_dir):
    rows = {r["column_name"]: r for r in orders.approx_iqr_fences(spark, mid_dir).collect()}
    kept = orders.drop_missing_multiple_deliveries(spark, mid_dir).select(to_number("courier_age").alias("a"), to_number("time_taken_min").alias("t")).collect()
    age, time = rows["courier_age"], rows["time_taken_min"]
    survivors = [r for r in kept if r["a"] is not None and age["lower_fence"] <= r["a"] <= age["upper_fence"]]
    for row, values in ((age, [r["a"] for r in kept]), (time, [r["t"] for r in survivors])):
        known = [v for v in values if v is not None]
        assert _near_rank(known, row["q1"], 0.25) and _near_rank(known, row["q3"], 0.75)
        spread = row["q3"] - row["q1"]
        assert (row["lower_fence"], row["upper_fence"]) == (row["q1"] - 1.5 * spread, row["q3"] + 1.5 * spread)


def test_approximate_summary_is_near(spark, mid_dir):
    exact = {r["column_name"]: r for r in orders.describe_clean_columns(spark, mid_dir).collect()}
    clean = orders.clean_delivery_orders(spark, mid_dir).select(NUMERIC_COLUMNS).toPandas()
    for row in orders.approx_describe_clean_columns(spark, mid_dir).collect():
        name = row["column_name"]
        assert [row[c] for c in ("count", "min", "max")] == [exact[name][c] for c in ("count", "min", "max")]
        assert [row["mean"], row["std"]] == pytest.approx([exact[name]["mean"], exact[name]["std"]], rel=1e-9)
        values = clean[name].dropna().tolist()
        assert all(_near_rank(values, row[c], share) for c, share in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)))


def test_courier_estimate_is_near(spark, mid_dir):
    exact = orders.distinct_couriers(spark, mid_dir).first()[0]
    assert abs(orders.approx_distinct_couriers(spark, mid_dir).first()[0] - exact) <= 0.05 * exact


def test_approximate_cleaning_follows_its_own_fences(spark, mid_dir):
    fences = {r["column_name"]: r for r in orders.approx_iqr_fences(spark, mid_dir).collect()}
    clean = orders.approx_clean_delivery_orders(spark, mid_dir)
    outside = [~F.col(c).between(f["lower_fence"], f["upper_fence"]) for c, f in fences.items()]
    assert clean.count() == clean.distinct().count() > 0
    assert clean.filter(outside[0] | outside[1] | ~cleaning.valid_ranges()).count() == 0


def test_batch_report_holds_the_single_reports(spark, small_dir):
    report = orders.delivery_batch_report(spark, small_dir).first()
    assert report["total_orders"] == orders.clean_delivery_orders(spark, small_dir).count()
    for section, job in (("by_traffic", orders.time_by_traffic), ("by_weather", orders.time_by_weather), ("by_city", orders.time_by_city)):
        rows = [tuple(r) for r in report[section]]
        single = {r[0]: r for r in job(spark, small_dir).collect()}
        assert {r[0]: r[1:] for r in rows} == {k: (r["avg_delivery_time_min"], r["total_orders"]) for k, r in single.items()}
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
        assert sum(r[2] for r in rows) == report["total_orders"]
    assert [r["Delivery_person_ID"] for r in report["by_person"]] == [r["courier_id"] for r in orders.top_couriers(spark, small_dir).orderBy("rank").collect()]


def test_encoded_orders_hold_every_field(spark, small_dir):
    sent = [json.loads(r["value"]) for r in messages.encode_order_json(spark, small_dir).collect()]
    clean = orders.clean_delivery_orders(spark, small_dir).collect()
    as_text = lambda v: v.isoformat() if hasattr(v, "isoformat") else v
    wanted = [{EXTERNAL_NAMES[k]: as_text(v) for k, v in r.asDict().items()} for r in clean]
    assert all(list(x) == list(EXTERNAL_NAMES.values()) for x in sent)
    assert sorted(map(repr, (sorted(x.items()) for x in wanted))) == sorted(map(repr, (sorted(x.items()) for x in sent)))


def test_trip_speed_leaves_out_missing_points(spark):
    fields = "traffic string, vehicle_type string, time_taken_min double, restaurant_lat double, restaurant_lon double, delivery_lat double, delivery_lon double"
    rows = [("Low", None, 60.0, 10.0, 0.0, 11.0, 0.0), ("Low", None, 30.0, 0.0, 0.0, 11.0, 0.0), ("Jam", "bike", 30.0, 95.0, 1.0, 11.0, None)]
    got = {r["traffic"]: r for r in reports.trip_speed_report(spark.createDataFrame(rows, fields)).collect()}
    assert (got["Low"]["total_orders"], got["Low"]["measured_orders"]) == (2, 1)
    assert got["Low"]["median_distance_km"] == pytest.approx(111.195, abs=0.001) == got["Low"]["median_speed_kmh"]
    assert (got["Jam"]["measured_orders"], got["Jam"]["median_distance_km"], got["Jam"]["median_speed_kmh"]) == (0, None, None)


def test_factors_of_nothing(spark, small_dir):
    rows = reports.delay_factor_ranking(orders.clean_delivery_orders(spark, small_dir).limit(0)).collect()
    assert len(rows) == 10 and {(r["levels"], r["explained_pct"]) for r in rows} == {(0, None)}
