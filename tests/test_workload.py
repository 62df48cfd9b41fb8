"""Couriers' peak load and joint effects against loops and a dense least-squares fit."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from courierscope.columns import CLEAN_SCHEMA, ORDER_COLUMNS
from courierscope.operators.workload import FACTORS, courier_peaks, joint_effects
from courierscope.plans import orders


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def peaks_by_loop(rows) -> dict:
    spans = defaultdict(list)
    for r in rows:
        if r["order_date"] and re.fullmatch("([01]?[0-9]|2[0-3]):[0-5][0-9]", r["time_ordered"] or ""):
            hour, minute = map(int, r["time_ordered"].split(":"))
            start = datetime(r["order_date"].year, r["order_date"].month, r["order_date"].day, hour, minute)
            spans[r["courier_id"]].append((start, start + timedelta(minutes=r["time_taken_min"])))
    peaks = {}
    for courier, own in spans.items():
        loads = [(-sum(a <= at < b for a, b in own), at) for at, _ in own]
        peaks[courier] = (len(own), -min(loads)[0], min(loads)[1])
    return peaks


def test_peak_load_equals_a_loop(spark, folder):
    got = {r[0]: (r[1], r[2], r[3].replace(tzinfo=None)) for r in orders.courier_peak_load(spark, folder).selectExpr("courier_id", "measured_orders", "peak_orders", "peak_start").collect()}
    assert got == peaks_by_loop(orders.clean_delivery_orders(spark, folder).collect())


def test_orders_that_touch_or_pass_midnight(spark):
    made_up = [("a", date(2023, 3, 1), "23:50", 20.0), ("a", date(2023, 3, 2), "0:10", 30.0), ("a", date(2023, 3, 2), "00:05", 5.0), (None, date(2023, 3, 1), "10:00", 60.0), (None, date(2023, 3, 1), "10:59", 61.5), (None, date(2023, 3, 1), "11:00", 1.0), ("b", None, "10:00", 5.0)]
    names = ["courier_id", "order_date", "time_ordered", "time_taken_min"]
    clean = spark.createDataFrame([tuple(dict(zip(names, r, strict=True)).get(c) for c in ORDER_COLUMNS) for r in made_up], CLEAN_SCHEMA)
    got = {r[0]: (r[1], r[2], r[3]) for r in courier_peaks(clean).collect()}
    assert got == peaks_by_loop(clean.collect())


def test_joint_effects_equal_a_dense_fit(spark, folder):
    clean = orders.clean_delivery_orders(spark, folder)
    rows = clean.select(*[clean[c].cast("string") for c in FACTORS], "time_taken_min").collect()
    levels = sorted({(f, r[f]) for r in rows for f in FACTORS}, key=str)
    design = np.array([[r[f] == level for f, level in levels] for r in rows], float)
    times = np.array([r["time_taken_min"] for r in rows])
    constants = np.linalg.lstsq(design, times, rcond=None)[0]
    got = {(r[0], r[1]): tuple(r[2:]) for r in joint_effects(clean).collect()}
    assert got.keys() == set(levels)
    explained = (design @ constants).mean()
    for i, (factor, level) in enumerate(levels):
        own = design[:, i] == 1
        usual = sum(constants[j] * design[:, j].mean() for j, (f, _) in enumerate(levels) if f == factor)
        assert got[factor, level] == pytest.approx((own.sum(), times[own].mean(), explained - usual + constants[i]), abs=1e-6)
