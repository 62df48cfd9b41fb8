"""Jobs over exported CSV files that arrive as lines (``order_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierscope.columns import ORDER_COLUMNS, TOPIC_SCHEMA
from courierscope.operators import csv_lines, reports
from courierscope.operators.lookups import broadcast_if_small
from courierscope.plans.orders import run_cleaning
from courierscope.sources import documents, publishing, tables
from courierscope.workspace import new_work_dir


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.classify_lines(tables.read_table(spark, folder, "order_csv_lines"))


def ingest_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed order rows of the files whose header is accepted, with file and line."""
    return csv_lines.order_rows(_classified(spark, folder))


def malformed_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be read as one order, with the reason."""
    return csv_lines.quarantine(_classified(spark, folder))


def clean_orders_from_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV files, quarantine bad lines, then clean all accepted orders together.

    The lines are parsed once into a table that both the quarantine and the
    cleaning read. The clean table is returned as read back.
    """
    parsed = new_work_dir(spark, "parsed_csv_lines")
    tables.write_table(_classified(spark, folder), parsed)
    classified = spark.read.parquet(parsed)
    tables.write_table(csv_lines.quarantine(classified), new_work_dir(spark, "csv_quarantine"))
    rows = csv_lines.order_rows(classified).select(ORDER_COLUMNS)
    return run_cleaning(spark, rows, new_work_dir(spark, "clean_orders_from_csv")).clean


def _digest_columns() -> list[Column]:
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in ORDER_COLUMNS])
    return [F.xxhash64(nulls, *ORDER_COLUMNS).alias("digest_a"), F.xxhash64(*ORDER_COLUMNS, nulls).alias("digest_b")]


def _digests(orders: DataFrame) -> DataFrame:
    """128 bits that stand for each order; hashes pass over NULLs, so which cells are NULL is hashed as well."""
    return orders.select(*_digest_columns())


def merge_orders(spark: SparkSession, place: str, new: DataFrame) -> DataFrame:
    """Add clean orders to the clean table at ``place`` and rebuild its report.

    Stored rows stay as they are and are not read again: digests kept for each part of the table
    tell which new rows it has already, and sums kept for each part give the report. Only rows
    that differ from all others in some column are written, as a part of their own. The
    table before the merge stays readable (``tables.read_newest`` with ``back=1``).
    """
    parts = tables.version_parts(spark, place)
    stored = tables.read_summaries(spark, place, parts, "digests", _digests)
    both = ["digest_a", "digest_b"]
    rows = new.select(ORDER_COLUMNS)
    named = rows.select(F.struct(*ORDER_COLUMNS).alias("order"), *_digest_columns())
    known = stored.join(broadcast_if_small(named.select(both)), both, "left_semi").select(both).distinct()
    tables.add_part(named.join(known, both, "left_anti").dropDuplicates(both).select("order.*"), place)
    sums = tables.read_summaries(spark, place, tables.version_parts(spark, place), "report_sums", reports.report_sums)
    documents.write_document(reports.report_of_sums(reports.add_sums(sums)), f"{place.rstrip('/')}/report")
    return tables.read_newest(spark, place).select(ORDER_COLUMNS)


def _merged_exports(spark: SparkSession, folder: str) -> str:
    place = new_work_dir(spark, "order_table")
    run_cleaning(spark, tables.read_raw_orders(spark, folder), place)
    merge_orders(spark, place, clean_orders_from_csv_files(spark, folder))
    return place


def merge_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean table with the orders of newly exported CSV files merged in."""
    return tables.read_newest(spark, _merged_exports(spark, folder)).select(ORDER_COLUMNS)


def report_changes_after_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and delivery times of every report group before and after new CSV files are merged in."""
    place = _merged_exports(spark, folder)
    parts = tables.version_parts(spark, place)
    sums = tables.read_summaries(spark, place, parts, "report_sums", reports.report_sums)
    return reports.report_changes(sums, F.col("part") != parts[0])


def publish_orders_once(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean orders, stopping halfway, then only those that new CSV files add.

    Returns the messages found on the topic, with the run that sent them and their positions.
    """
    place, topic = new_work_dir(spark, "published_table"), new_work_dir(spark, "published_topic")
    orders = run_cleaning(spark, tables.read_raw_orders(spark, folder), place).clean.count()
    size = min(publishing.RANGE, orders // 4 + 1)
    send = publishing.to_files("orders", topic)
    publishing.publish_new_orders(spark, place, "orders", send, size, max_ranges=max(1, orders // size // 2))
    publishing.publish_new_orders(spark, place, "orders", send, size)
    merge_orders(spark, place, clean_orders_from_csv_files(spark, folder))
    publishing.publish_new_orders(spark, place, "orders", send, size)
    found = spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(topic)
    runs = publishing.read_ledger(spark, place, "orders").groupBy("run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    messages = found.select((F.col("offset") + 1).alias("seq"), F.col("value").cast("string").alias("value"))
    # There are two runs.
    return messages.join(F.broadcast(runs), F.col("seq").between(F.col("first"), F.col("last"))).select("run", "seq", "value")
