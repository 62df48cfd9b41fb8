"""Contradictory records, category spellings and courier sketches against loops over the clean table."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from courierscope.columns import CLEAN_SCHEMA, ORDER_COLUMNS
from courierscope.operators import consistency, courier_days
from courierscope.plans import orders


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_conflicting_records_equal_a_loop(spark, folder):
    by_id = defaultdict(list)
    for r in orders.clean_delivery_orders(spark, folder).collect():
        by_id[r["order_id"]].append(r)
    expected = {}
    for order_id, rows in by_id.items():
        if order_id is not None and len(rows) > 1:
            times = [r["time_taken_min"] for r in rows]
            expected[order_id] = (len(rows), [c for c in ORDER_COLUMNS if len({r[c] for r in rows}) > 1], min(times), max(times))
    got = {r[0]: tuple(r[1:]) for r in orders.conflicting_order_records(spark, folder).collect()}
    assert got == expected
    assert all(row[1] for row in got.values())


def test_spellings_are_unified_and_nothing_else_changes(spark, folder):
    clean = orders.clean_delivery_orders(spark, folder)
    unified = orders.unify_category_spellings(spark, folder)
    others = [c for c in ORDER_COLUMNS if c not in consistency.CATEGORIES]
    assert Counter(clean.select(others).collect()) == Counter(unified.select(others).collect())
    for c in consistency.CATEGORIES:
        left = [r[0] for r in unified.select(c).distinct().collect() if r[0] is not None]
        assert len({text.strip().casefold() for text in left}) == len(left)
    assert consistency.spelling_replacements(unified).count() == 0


def test_the_most_frequent_spelling_wins(spark):
    made_up = ["Low", "low", "low ", " LOW", "Jam", "JAM", " NaN ", None, "Éa", "éA", "éA"]
    rows = [tuple(text if c == "traffic" else None for c in ORDER_COLUMNS) for text in made_up]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    unified = consistency.replace_spellings(clean, consistency.spelling_replacements(clean))
    assert Counter(r["traffic"] for r in unified.collect()) == {"low": 4, "JAM": 2, None: 2, "éA": 3}


def test_returning_couriers_are_near_the_exact_counts(spark, mid_dir):
    months = defaultdict(set)
    for r in orders.clean_delivery_orders(spark, mid_dir).select("order_date", "courier_id").collect():
        if r["order_date"] and r["courier_id"] is not None:
            months[r["order_date"].replace(day=1)].add(r["courier_id"])
    got = {(r[0], r[1]): tuple(r[2:]) for r in orders.returning_couriers(spark, mid_dir).collect()}
    assert got.keys() == set(combinations(sorted(months), 2))
    for (first, second), counts in got.items():
        one, two = months[first], months[second]
        for count, exact in zip(counts, (len(one), len(two), len(one & two)), strict=True):
            assert abs(count - exact) <= max(0.05 * exact, 0.01 * len(one | two))


def test_sketches_of_many_couriers_stay_near(spark):
    """60,000 made-up couriers in one month, of whom a third also deliver in the next but one."""
    made = spark.range(80_000).selectExpr(
        "if(id < 60000, date'2023-01-05' + int(id % 20), date'2023-03-01') as order_date", "concat('c', if(id < 60000, id, id - 60000)) as courier_id"
    )
    [row] = courier_days.returning_couriers(courier_days.courier_days(made)).collect()
    for got, exact in zip(row[2:], (60_000, 20_000, 20_000), strict=True):
        assert abs(got - exact) <= 0.05 * exact
