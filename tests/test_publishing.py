"""Publishing with a ledger: each order once, in date order, whatever stops a run."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from courierscope.columns import TOPIC_SCHEMA
from courierscope.operators import messages
from courierscope.plans import csv_exports, orders
from courierscope.plans import messages as plans_messages
from courierscope.sources import publishing, tables
from courierscope.workspace import new_work_dir


def dates_in_order(rows) -> bool:
    dates = [r["d"] or "9999" for r in rows]
    return dates == sorted(dates)


def test_a_stop_and_new_exports_leave_each_order_once(spark, small_dir):
    sent = csv_exports.publish_orders_once(spark, small_dir).withColumn("d", F.get_json_object("value", "$.Order_Date")).orderBy("seq").collect()
    assert [r["seq"] for r in sent] == list(range(1, len(sent) + 1))
    assert [r["run"] for r in sent] == sorted(r["run"] for r in sent)
    by_run = {run: [r for r in sent if r["run"] == run] for run in (1, 2)}
    texts = lambda table: Counter(r["value"] for r in messages.encode_orders(table).collect())
    assert Counter(r["value"] for r in by_run[1]) == texts(orders.clean_delivery_orders(spark, small_dir))
    assert Counter(r["value"] for r in sent) == texts(csv_exports.merge_new_exports(spark, small_dir))
    assert all(dates_in_order(rows) and rows for rows in by_run.values())


def test_a_range_that_failed_before_it_was_listed_is_sent_again(spark, small_dir):
    base = new_work_dir(spark, "publishing_test")
    clean = orders.clean_delivery_orders(spark, small_dir)
    tables.write_version(clean, f"{base}/orders")
    to_files = publishing.to_files("orders", f"{base}/topic")
    firsts = []

    def failing(rows, first):
        to_files(rows, first)
        firsts.append(first)
        if len(firsts) == 2:
            raise RuntimeError("stopped on purpose after sending a range")

    with pytest.raises(RuntimeError):
        publishing.publish_new_orders(spark, f"{base}/orders", "orders", failing, range_size=500)
    total = clean.count()
    assert publishing.publish_new_orders(spark, f"{base}/orders", "orders", failing, range_size=500) == total - 500
    assert firsts[:3] == [1, 501, 501]
    assert publishing.publish_new_orders(spark, f"{base}/orders", "orders", failing, range_size=500) == 0
    found = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/topic")
    assert sorted(r["offset"] for r in found.collect()) == list(range(total))


def test_orders_are_put_in_order_before_they_become_texts(spark, small_dir):
    target = new_work_dir(spark, "published_texts")
    sent = plans_messages.publish_clean_orders(orders.clean_delivery_orders(spark, small_dir), "text", target, plans_messages.PACKED)
    assert Counter(r["value"] for r in spark.read.text(target).collect()) == Counter(r["value"] for r in sent.collect())
    assert "Exchange" not in sent._jdf.queryExecution().executedPlan().toString()
    assert all(name.endswith(".gz") for name in spark.read.text(target).inputFiles())
