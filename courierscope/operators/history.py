"""KPI history files: one JSON object per micro-batch, appended by a stream run.

Lines are read as text, so a blank line, a line cut off by a crash or a line
repeated by a replay can be told apart instead of silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.functions.json import is_json_object

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("avg_delivery_time", T.DoubleType()),
    ]
)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def read_history(lines: DataFrame) -> DataFrame:
    """One row per history line that is a complete JSON object.

    Columns: ``file_name``, ``line_no``, ``batch_id``, ``total_orders``,
    ``avg_delivery_time``; a field that is absent, null or of the wrong kind
    is NULL.
    """
    parsed = lines.filter(is_json_object("line")).select(
        "file_name", "line_no", F.from_json("line", HISTORY_SCHEMA).alias("h")
    )
    return parsed.select("file_name", "line_no", "h.batch_id", "h.total_orders", "h.avg_delivery_time")


def run_of(path: Column | str, folder: str) -> Column:
    """The path segment after ``folder/`` up to the next ``/``."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, f"{folder}/([^/]*)/", 1)


def kpi_trend(history: DataFrame) -> DataFrame:
    """One row per (file, batch): the values of the batch's last line.

    A replayed batch leaves two lines; the later one wins. Columns:
    ``run_id``, ``file_name``, ``batch_id``, ``total_orders``, ``avg_delivery_time``.
    """
    last = F.max_by(F.struct("total_orders", "avg_delivery_time"), "line_no")
    per_batch = history.filter(F.col("batch_id").isNotNull()).groupBy("file_name", "batch_id").agg(last.alias("v"))
    return per_batch.select(
        run_of("file_name", "history").alias("run_id"),
        "file_name",
        "batch_id",
        "v.total_orders",
        "v.avg_delivery_time",
    )


def line_audit(lines: DataFrame) -> DataFrame:
    """Per history file: lines, blank lines, unparsable lines, batches, repeated batches."""
    blank = is_blank("line")
    parsable = is_json_object("line")
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & ~parsable).alias("unparsable_lines"),
    )
    per_batch = (
        read_history(lines)
        .filter(F.col("batch_id").isNotNull())
        .groupBy("file_name", "batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    batches = per_batch.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(F.col("n") >= 2).alias("repeated_batches")
    )
    return per_file.join(batches, "file_name", "left").select(
        "file_name",
        "lines",
        "blank_lines",
        "unparsable_lines",
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        F.coalesce("repeated_batches", F.lit(0)).cast("long").alias("repeated_batches"),
    )
