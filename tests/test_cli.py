"""The command-line runner: job listing and running a job into a folder."""

import os
import tempfile

from courierscope.__main__ import jobs, main
from courierscope.plans.orders import clean_delivery_orders, time_by_traffic
from courierscope.sources import csv_files
from courierscope.sources.tables import read_newest, read_table
from courierscope.streaming.kpi_stream import newest_snapshot


def test_every_job_takes_a_session_and_a_folder():
    named = jobs()
    assert "time_by_traffic" in named and "stream_delivery_kpis" in named
    assert "run_cleaning" not in named
    assert all(fn.__doc__ for fn in named.values())


def test_run_writes_the_whole_result(spark, small_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "by_traffic")
    assert main(["run", "time_by_traffic", "--tables", small_dir, "--out", out, "--format", "json"]) == 0
    written = spark.read.json(out)
    assert written.count() == time_by_traffic(spark, small_dir).count()
    assert main(["run", "no_such_job", "--tables", small_dir]) == 2
    assert "unknown job" in capsys.readouterr().err


def test_reports_read_the_stored_clean_orders(spark, small_dir, capsys):
    base = tempfile.mkdtemp(prefix="cli-")
    clean, out = os.path.join(base, "clean"), os.path.join(base, "by_traffic")
    assert main(["clean", "--tables", small_dir, "--clean", clean]) == 0
    assert "validated" in capsys.readouterr().out
    assert main(["report", "time_by_traffic", "--clean", clean, "--out", out]) == 0
    assert sorted(map(repr, spark.read.parquet(out).collect())) == sorted(map(repr, time_by_traffic(spark, small_dir).collect()))


def test_from_an_exported_file_to_clean_csv_and_messages(spark, small_dir):
    base = tempfile.mkdtemp(prefix="cli-")
    export, clean, out, sent = (os.path.join(base, name) for name in ("export", "clean", "csv", "messages"))
    csv_files.write_clean_csv(read_table(spark, small_dir, "delivery_raw"), export)
    assert main(["clean", "--csv", export, "--clean", clean, "--csv-out", out]) == 0
    expected = clean_delivery_orders(spark, small_dir)
    assert read_newest(spark, clean).exceptAll(expected).isEmpty()
    assert csv_files.read_clean_csv(spark, out).count() == expected.count()
    assert main(["publish", "--clean", clean, "--files", sent]) == 0
    assert spark.read.text(sent).count() == expected.count()


def test_stream_and_its_newest_snapshot(spark, small_dir, capfd):
    base = tempfile.mkdtemp(prefix="cli-")
    arrived, kpis = os.path.join(base, "topic"), os.path.join(base, "kpis")
    records = read_table(spark, small_dir, "order_messages")
    records.write.parquet(arrived)
    assert main(["stream", "--files", arrived, "--kpis", kpis, "--available-now"]) == 0
    assert main(["snapshot", "--kpis", kpis]) == 0
    assert newest_snapshot(spark, kpis).first()["total_orders"] == records.count()
