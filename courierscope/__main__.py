"""Run a named job from the command line.

    python -m courierscope list
    python -m courierscope run time_by_traffic --tables /data/tables
    python -m courierscope clean --tables /data/tables --clean /data/clean_orders
    python -m courierscope clean --csv /data/export.csv --clean /data/clean_orders --csv-out /data/clean_csv
    python -m courierscope publish --clean /data/clean_orders --brokers broker:9092 --topic orders
    python -m courierscope report time_by_traffic --clean /data/clean_orders
    python -m courierscope stream --brokers broker:9092 --topic orders --kpis /data/kpis
    python -m courierscope snapshot --kpis /data/kpis

``run`` and ``report`` show the first rows of the result, or write the whole result
to the new folder ``--out`` in the chosen format. ``clean`` stores a new version of
the clean orders, which ``report`` reads without cleaning again. ``stream`` runs
until it is stopped, and a restart goes on where it left off. Session settings come from ``spark-submit``
or ``spark-defaults.conf`` as for any Spark application.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from courierscope.plans import csv_exports, dashboard, messages, orders, streams
from courierscope.sources import csv_files, tables, topic
from courierscope.streaming import kpi_stream
from courierscope.workspace import new_work_dir

_JOB_MODULES = (orders, messages, csv_exports, dashboard, streams)


def jobs() -> dict[str, Callable]:
    """Every named job: public functions of the plan modules taking (spark, folder)."""
    found: dict[str, Callable] = {}
    for module in _JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courierscope", description="Delivery-order analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names with their summaries")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="job name, as printed by 'list'")
    run.add_argument("--tables", required=True, help="folder holding the stored Parquet tables")
    clean = sub.add_parser("clean", help="clean the raw orders into a stored table")
    export = clean.add_mutually_exclusive_group(required=True)
    export.add_argument("--tables", help="folder holding the stored Parquet tables")
    export.add_argument("--csv", help="exported CSV file, or a folder of them")
    clean.add_argument("--clean", required=True, help="where the clean orders are kept")
    clean.add_argument("--csv-out", help="also write the clean orders as CSV files to this folder, replacing older ones")
    publish = sub.add_parser("publish", help="publish clean orders that 'clean' has stored, oldest first")
    publish.add_argument("--clean", required=True, help="where the clean orders are kept")
    target = publish.add_mutually_exclusive_group(required=True)
    target.add_argument("--brokers", help="Kafka brokers, with --topic")
    target.add_argument("--files", help="folder for text files of messages, replacing older ones")
    publish.add_argument("--topic", default="orders", help="Kafka topic of the orders")
    report = sub.add_parser("report", help="report on clean orders that 'clean' has stored")
    report.add_argument("job", choices=sorted(orders.CLEAN_REPORTS))
    report.add_argument("--clean", required=True, help="where the clean orders are kept")
    for command in (run, report):
        command.add_argument("--out", help="write the whole result to this new folder instead of showing rows")
        command.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"], help="output format for --out")
        command.add_argument("--rows", type=int, default=20, help="rows to show when --out is not given")
    stream = sub.add_parser("stream", help="run the live KPI stream")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka brokers, with --topic")
    source.add_argument("--files", help="folder where Parquet files of topic records arrive")
    stream.add_argument("--topic", default="orders", help="Kafka topic of the orders")
    stream.add_argument("--starting", default="earliest", choices=["earliest", "latest"], help="where a first run starts on a Kafka topic")
    stream.add_argument("--kpis", required=True, help="folder for snapshots, history and the checkpoint")
    stream.add_argument("--trigger", default=kpi_stream.DEFAULT_TRIGGER, help="time between micro-batches")
    stream.add_argument("--available-now", action="store_true", help="process what has arrived, then stop")
    snapshot = sub.add_parser("snapshot", help="show the newest complete snapshot of the KPI stream")
    snapshot.add_argument("--kpis", required=True, help="folder given to 'stream'")
    return parser


def _run_stream(spark, args: argparse.Namespace) -> None:
    if args.brokers:
        options = {"kafka.bootstrap.servers": args.brokers, "subscribe": args.topic, "startingOffsets": args.starting}
        records = topic.read_order_stream(spark, "kafka", options=options)
    else:
        records = topic.read_order_stream(spark, "parquet", args.files)
    job = kpi_stream.KpiStreamJob(args.kpis)
    kpi_stream.start_kpi_stream(records, job, f"{job.out_dir}/checkpoint", args.trigger, args.available_now).awaitTermination()


def _run_clean(spark, args: argparse.Namespace) -> None:
    if args.csv:
        # Cleaning takes several passes, so the files are parsed only once.
        parsed = new_work_dir(spark, "parsed_csv")
        tables.write_table(csv_files.read_raw_csv(spark, args.csv), parsed)
        raw = spark.read.parquet(parsed)
    else:
        raw = tables.read_raw_orders(spark, args.tables)
    plan = orders.run_cleaning(spark, raw, args.clean)
    for _, step, rows_after, rows_removed in plan.funnel():
        print(f"{step:16s} {rows_after:12d} rows, {rows_removed} removed")
    if args.csv_out:
        csv_files.write_clean_csv(plan.clean, args.csv_out)


def _run_publish(spark, args: argparse.Namespace) -> None:
    clean = tables.read_newest(spark, args.clean)
    if args.brokers:
        messages.publish_clean_orders(clean, "kafka", args.topic, {"kafka.bootstrap.servers": args.brokers})
    else:
        messages.publish_clean_orders(clean, "text", args.files)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    named = jobs()
    if args.command == "list":
        for name, fn in named.items():
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.command == "run" and args.job not in named:
        print(f"unknown job {args.job!r}; see 'python -m courierscope list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"courierscope-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "stream":
        _run_stream(spark, args)
        return 0
    if args.command == "snapshot":
        kpi_stream.newest_snapshot(spark, args.kpis).show(truncate=False)
        return 0
    if args.command in ("clean", "publish"):
        (_run_clean if args.command == "clean" else _run_publish)(spark, args)
        return 0
    if args.command == "report":
        result = orders.CLEAN_REPORTS[args.job](tables.read_newest(spark, args.clean))
    else:
        result = named[args.job](spark, args.tables)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
