"""Headed CSV exports of the order table.

Spark's CSV dialect is set to round-trip every text exactly: quotes are
escaped by doubling, white space is never trimmed, and every field is read as
the declared type with the header checked against the schema.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierscope.columns import CLEAN_SCHEMA, ORDER_COLUMNS, to_external_names
from courierscope.operators import csv_lines
from courierscope.sources.csv_records import read_csv_records

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
_WRITTEN = _DIALECT | {"nullValue": "", "emptyValue": '""', "quoteAll": "false"}


def read_csv_orders(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the exports at ``path`` with its verdict, as ``csv_lines.classify_lines`` gives it."""
    return csv_lines.classify_lines(*read_csv_records(spark, path))


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw exports as text in internal names; missing tokens become NULL.

    One large file is read by many tasks, also where quoted cells hold line breaks.
    A file with another header fails; records that aren't orders are left out
    (``csv_lines.quarantine`` lists those of ``read_csv_orders``).
    """
    records, first_lines = read_csv_records(spark, path)
    other = first_lines.where(~csv_lines.is_header("line")).select("file_name").first()
    if other:
        raise ValueError(f"{other.file_name} does not start with the header of an order export")
    return csv_lines.order_rows(csv_lines.classify_lines(records, first_lines)).select(ORDER_COLUMNS)


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write the clean table as headed CSV with external names, replacing old output.

    NULL is written as an empty unquoted field and empty text as a quoted
    empty string, so both survive a round trip.
    """
    out = to_external_names(df.select(ORDER_COLUMNS))
    out.write.mode("overwrite").options(**_WRITTEN).csv(path)


def _write_parts(lines: DataFrame, path: str) -> bool:
    """Write a header and the ``line`` of each ``part``; False if the parts changed after they were measured."""
    with open(path, "wb") as file:
        end = file.write(f"{csv_lines.EXPECTED_HEADER}\n".encode())
    starts, ends = {}, {}
    for part, size in lines.groupBy("part").agg(F.sum(F.octet_length("line"))).collect():
        starts[part], ends[part] = end, end + size
        end += size

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        with open(path, "r+b") as file:
            for batch in batches:
                if part is None and batch.num_rows:
                    part = batch["part"][0].as_py()
                    file.seek(starts.get(part, 0))
                whole = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["line"])
                file.write(pc.binary_join(whole, "")[0].as_buffer())
            written = file.tell()
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([written])], names=["part", "written"])

    return dict(map(tuple, lines.mapInArrow(write, "part int, written long").collect())) == ends


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write the table as ``write_clean_csv`` does, but as one file in the new folder ``path``.

    In a folder given as ``file:`` URI, which the driver and all executors must have mounted
    there, many tasks write the file together: the lengths of their parts are measured first,
    so each knows where its own begins. Other file systems, such as HDFS, take no
    writes in the middle of a file, so there one task writes all of it.
    """
    if not path.startswith("file:"):
        return write_clean_csv(df.coalesce(1), path)
    folder = re.sub("^file:/*", "/", path)
    os.makedirs(folder)
    # Readers skip names that begin with an underscore, so they never see half a file.
    unfinished = f"{folder}/_orders.csv"
    line = F.concat(F.to_csv(F.struct("*"), _WRITTEN), F.lit("\n"))
    lines = to_external_names(df.select(ORDER_COLUMNS)).select(F.spark_partition_id().alias("part"), line.alias("line"))
    if not _write_parts(lines, unfinished):
        # A table can be split otherwise the second time, as when executors join; stored parts stay as they are.
        lines.persist(StorageLevel.DISK_ONLY)
        try:
            if not _write_parts(lines, unfinished):
                raise RuntimeError(f"the rows changed while they were written to {unfinished}")
        finally:
            lines.unpersist()
    os.rename(unfinished, f"{folder}/orders.csv")


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean CSV export with the clean schema, failing on a wrong header or an unreadable record."""
    records, first_lines = read_csv_records(spark, path)
    other = first_lines.where(~csv_lines.is_header("line")).select("file_name").first()
    if other:
        raise ValueError(f"{other.file_name} does not start with the header of an order export")
    options = _DIALECT | {"header": "false", "multiLine": "true", "nullValue": "", "emptyValue": "", "mode": "FAILFAST"}
    order = F.from_csv("line", CLEAN_SCHEMA.simpleString()[7:-1].replace(":", " "), options)
    return records.where("line_no > 1").select(order.alias("order")).select("order.*")
