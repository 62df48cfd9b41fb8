"""Readers and writers at the edges: CSV exports, JSON documents, Parquet tables, the topic.

All rows and files below are made up for the tests.
"""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.columns import EXTERNAL_NAMES, ORDER_COLUMNS
from courierscope.functions.lookup import fill_default, map_category
from courierscope.plans import messages, orders
from courierscope.sources import csv_files, documents, tables, topic


def _scratch(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def _write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _raw_csv(rows):
    header = ",".join(EXTERNAL_NAMES[c] for c in ORDER_COLUMNS)
    return "\n".join([header, *rows]) + "\n"


_RAW_ROW = '0x1,C1,NaN ,4.5,1.0,2.0,3.0,4.0,01-02-2022,10:00,10:05,"Sunny, hot",High ,2,Snack ,bike ,NaN,No ,Urban ,(min) 25'


def test_raw_csv_keeps_text_and_marks_exact_missing_tokens(spark):
    folder = _scratch("raw-csv-")
    second = '0x2,C2,NaN,,1.0,2.0,3.0,4.0,,NA,N/A,"say ""hi""",,,,,,,,'
    _write_text(os.path.join(folder, "part.csv"), _raw_csv([_RAW_ROW, second]))
    rows = {r["order_id"]: r for r in csv_files.read_raw_csv(spark, folder).collect()}
    first, other = rows["0x1"], rows["0x2"]
    assert first["courier_age"] == "NaN "          # only exact tokens are missing
    assert first["weather"] == "Sunny, hot"
    assert first["traffic"] == "High "
    assert first["multiple_deliveries"] is None    # exact NaN
    assert first["time_taken_min"] == "(min) 25"
    assert other["courier_age"] is None and other["courier_rating"] is None
    assert other["time_ordered"] is None and other["time_picked"] is None
    assert other["weather"] == 'say "hi"'
    assert csv_files.read_raw_csv(spark, folder).columns == ORDER_COLUMNS


def test_raw_csv_with_a_wrong_header_fails(spark):
    folder = _scratch("raw-csv-")
    _write_text(os.path.join(folder, "part.csv"), "ID,Something_else\n1,2\n")
    with pytest.raises(Exception):
        csv_files.read_raw_csv(spark, folder).collect()


def test_json_lines_skip_blank_and_cut_lines(spark):
    folder = _scratch("jsonl-")
    _write_text(os.path.join(folder, "history.jsonl"),
                '{"batch_id": 0, "total": 3}\n\n   \n{"batch_id": 1, "tot\n{"batch_id": 2}\n')
    schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("total", T.LongType())])
    got = sorted((r["batch_id"], r["total"]) for r in documents.read_json_lines(spark, folder, schema).collect())
    assert got == [(0, 3), (2, None)]


def test_documents_round_trip_with_explicit_nulls_and_sections(spark):
    schema = T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("avg", T.DoubleType()),
        T.StructField("by_city", T.ArrayType(T.StructType([
            T.StructField("city", T.StringType()), T.StructField("orders", T.LongType())]))),
    ])
    root = _scratch("docs-")
    full = spark.createDataFrame([(0, None, [("Urban", 2), (None, 1)])], schema)
    documents.write_document(full, os.path.join(root, "a"))
    written = [f for f in os.listdir(os.path.join(root, "a")) if f.endswith(".json")]
    assert len(written) == 1
    with open(os.path.join(root, "a", written[0]), encoding="utf-8") as f:
        assert json.loads(f.readline())["avg"] is None
    # A pretty-printed document without the section gives no section rows.
    os.makedirs(os.path.join(root, "b"))
    _write_text(os.path.join(root, "b", "doc.json"), json.dumps({"batch_id": 1, "avg": 2.5}, indent=2))
    back = documents.read_documents(spark, os.path.join(root, "*"), schema)
    assert sorted((r["batch_id"], r["avg"]) for r in back.collect()) == [(0, None), (1, 2.5)]
    section = documents.read_section(spark, os.path.join(root, "*"), schema, "by_city")
    assert sorted(section.collect(), key=str) == sorted([("Urban", 2), (None, 1)], key=str)


def test_lookup_and_default(spark):
    df = spark.createDataFrame([("Low",), ("Jam",), (None,), ("Unknown",)], "level string")
    colors = {"Low": "green", "Jam": "red"}
    got = [r[0] for r in df.select(map_category("level", colors, "grey")).collect()]
    assert got == ["green", "red", "grey", "grey"]
    got = [r[0] for r in df.select(fill_default(F.col("level"), "none")).collect()]
    assert got == ["Low", "Jam", "none", "Unknown"]


def test_tables_round_trip_partitioned(spark):
    root = _scratch("tables-")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n long, city string")
    tables.write_table(df, tables.table_path(root, "t"), partition_by=["city"])
    back = tables.read_table(spark, root, "t")
    assert sorted((r["n"], r["city"]) for r in back.collect()) == [(1, "a"), (2, "b"), (3, None)]
    tables.write_table(df.limit(1), tables.table_path(root, "t"))
    assert tables.read_table(spark, root, "t").count() == 1


def test_published_files_follow_message_order(spark):
    target = os.path.join(_scratch("publish-"), "topic")
    messages = spark.createDataFrame([(i, f"m{i}") for i in range(200, 0, -1)], "seq long, value string")
    topic.publish_orders(messages, "text", target)
    parts = sorted(f for f in os.listdir(target) if f.startswith("part-"))
    lines = []
    for name in parts:
        with open(os.path.join(target, name), encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    assert lines == [f"m{i}" for i in range(1, 201)]


def test_replayed_topic_keeps_every_record_once(spark):
    landing = os.path.join(_scratch("landing-"), "topic")
    rows = [(None, f"v{i}".encode(), "orders", i % 2, i, None, 0) for i in range(40)]
    stored = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    stored = stored.withColumn("timestamp", F.timestamp_seconds(F.col("offset") * 60))
    for part in topic.offset_ranges(stored, 4):
        part.write.mode("append").parquet(landing)
    back = spark.read.parquet(landing)
    assert sorted(r["offset"] for r in back.collect()) == list(range(40))


def test_offset_ranges_ignore_timestamps_that_run_ahead(spark):
    stored = spark.range(100).select((F.col("id") % 3).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(-F.col("id")).alias("timestamp"))
    parts = [part.collect() for part in topic.offset_ranges(stored, 4)]
    assert len(parts) == 4 and sorted(r["offset"] for p in parts for r in p) == list(range(100))
    for earlier, later in zip(parts[:-1], parts[1:], strict=True):
        for partition in range(3):
            assert max(r["offset"] for r in earlier if r["partition"] == partition) < min(r["offset"] for r in later if r["partition"] == partition)


def test_a_new_version_leaves_open_readers_alone(spark):
    place = os.path.join(_scratch("versions-"), "orders")
    tables.write_version(spark.range(3), place)
    older = tables.read_newest(spark, place)
    tables.write_version(spark.range(5), place)
    assert older.count() == 3 and tables.read_newest(spark, place).count() == 5


def test_clean_orders_are_published_in_date_order(spark, small_dir, tmp_path):
    clean = orders._stored_clean(spark, small_dir)
    target = str(tmp_path / "published")
    sent = messages.publish_clean_orders(clean, "text", target).orderBy("seq").collect()
    assert [r.seq for r in sent] == list(range(1, clean.count() + 1))
    names = sorted(n for n in os.listdir(target) if n.startswith("part-"))
    lines = [line for n in names for line in open(os.path.join(target, n), encoding="utf-8").read().splitlines()]
    assert lines == [r.value for r in sent]
    dates = [json.loads(x)["Order_Date"] for x in lines]
    known = [d for d in dates if d]
    assert known == sorted(known) and dates[: len(known)] == known
