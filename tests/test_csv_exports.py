"""CSV-line ingest against DuckDB, plus hand-made files with broken headers and quotes."""

import pytest
from pyspark.sql import functions as F

from courierscope.columns import LINE_SCHEMA
from courierscope.operators import csv_lines
from courierscope.plans import csv_exports, csv_exports_sql
from tests.compare import assert_same, duck

JOBS = ["ingest_order_csv", "malformed_csv_lines", "clean_orders_from_csv_files"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    sql = getattr(csv_exports_sql, name.upper() + "_SQL")
    assert_same(getattr(csv_exports, name)(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_odd(spark, odd_dir, name):
    sql = getattr(csv_exports_sql, name.upper() + "_SQL")
    assert_same(getattr(csv_exports, name)(spark, odd_dir), duck(odd_dir), sql)


def _order_line(**overrides):
    cells = ["0x1", "AB01DEL01", "30", "4.5", "1.0", "2.0", "3.0", "4.0", "5-3-2023", "10:00", "10:10",
             "Sunny", "Low", "1", "Snack", "scooter", "0", "No", "Urban", "25"]
    for i, v in overrides.items():
        cells[int(i[1:])] = v
    return ",".join(cells)


def test_hand_made_files(spark):
    header = csv_lines.EXPECTED_HEADER
    rows = [
        ("good.csv", 1, "﻿" + header),
        ("good.csv", 2, _order_line(c14='"Snack ""combo"""')),
        ("good.csv", 3, _order_line(c14='"Meal, family size"')),
        ("good.csv", 4, ""),
        ("good.csv", 5, "   "),
        ("good.csv", 6, _order_line(c14='"never closed')),
        ("good.csv", 7, _order_line() + ",extra"),
        ("good.csv", 8, _order_line(c11=" Sunny ", c12="NaN", c18="")),
        ("bad.csv", 1, header.replace("City", "Town")),
        ("bad.csv", 2, _order_line()),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    classified = csv_lines.classify_lines(lines)
    orders = {r["line_no"]: r for r in csv_lines.order_rows(classified).collect()}
    assert sorted(orders) == [2, 3, 8]
    assert orders[2]["order_type"] == 'Snack "combo"'
    assert orders[3]["order_type"] == "Meal, family size"
    assert orders[8]["weather"] == " Sunny " and orders[8]["traffic"] is None and orders[8]["city"] is None
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_lines.quarantine(classified).collect()}
    assert bad == {
        ("good.csv", 6): "bad_quote",
        ("good.csv", 7): "field_count",
        ("bad.csv", 1): "bad_header",
        ("bad.csv", 2): "bad_header",
    }


def test_long_quoted_field_does_not_overflow(spark):
    long_text = '"' + ("word, " * 20000) + '"'
    lines = spark.createDataFrame(
        [("f.csv", 1, csv_lines.EXPECTED_HEADER), ("f.csv", 2, _order_line(c14=long_text))], LINE_SCHEMA
    )
    got = csv_lines.order_rows(csv_lines.classify_lines(lines)).select(F.length("order_type")).first()[0]
    assert got == len(long_text) - 2
