"""Per-batch snapshot documents written by the KPI stream.

A snapshot is complete when its body is one complete JSON object; a torn
(half-written) body is skipped. Older snapshots may lack ``by_traffic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.functions.json import is_json_object
from courierscope.functions.lookup import fill_default

CITY_ROW = T.StructType([T.StructField("City", T.StringType()), T.StructField("order_count", T.LongType())])
TRAFFIC_ROW = T.StructType(
    [
        T.StructField("Road_traffic_density", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("avg_time", T.DoubleType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("avg_delivery_time", T.DoubleType()),
        T.StructField("by_city", T.ArrayType(CITY_ROW)),
        T.StructField("by_traffic", T.ArrayType(TRAFFIC_ROW)),
    ]
)

UNKNOWN_LEVEL_COLOR = "#95a5a6"


def complete_snapshots(files: DataFrame) -> DataFrame:
    """Complete snapshots: ``path``, ``run_id``, ``batch_id``, ``modified`` and parsed ``doc``."""
    return files.filter(is_json_object("body")).select(
        "path", "run_id", "batch_id", "modified", F.from_json("body", SNAPSHOT_SCHEMA).alias("doc")
    )


def latest_per_run(snaps: DataFrame) -> DataFrame:
    """The complete snapshot with the largest batch id of each run (newest write on a tie)."""
    best = F.max_by(
        F.struct("batch_id", "path", "doc.total_orders", "doc.avg_delivery_time"),
        F.struct("batch_id", "modified", "path"),
    )
    return snaps.groupBy("run_id").agg(best.alias("b")).select(
        "run_id", "b.batch_id", "b.path", "b.total_orders", "b.avg_delivery_time"
    )


def city_rows(snaps: DataFrame) -> DataFrame:
    """One row per element of ``by_city``: ``run_id``, ``batch_id``, ``city``, ``order_count``."""
    rows = snaps.select("run_id", "batch_id", F.explode("doc.by_city").alias("e"))
    return rows.select("run_id", "batch_id", F.col("e.City").alias("city"), "e.order_count")


def traffic_rows(snaps: DataFrame) -> DataFrame:
    """One row per element of ``by_traffic``: ``run_id``, ``batch_id``, ``traffic``, ``order_count``, ``avg_time``."""
    rows = snaps.select("run_id", "batch_id", F.explode("doc.by_traffic").alias("e"))
    return rows.select(
        "run_id", "batch_id", F.col("e.Road_traffic_density").alias("traffic"), "e.order_count", "e.avg_time"
    )


def with_defaults(snaps: DataFrame) -> DataFrame:
    """KPI fields as the live view shows them: missing counts become 0, a missing mean stays NULL."""
    return snaps.select(
        "run_id",
        "batch_id",
        fill_default("doc.total_orders", 0).cast("long").alias("total_orders"),
        F.col("doc.avg_delivery_time").alias("avg_delivery_time"),
        fill_default(F.size("doc.by_city"), 0).cast("int").alias("city_groups"),
        fill_default(F.size("doc.by_traffic"), 0).cast("int").alias("traffic_groups"),
    )


def coverage(trend: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per run: history batches, complete snapshots, batches without one, batches that disagree."""
    shown = with_defaults(snaps)
    one_per_batch = shown.groupBy("run_id", "batch_id").agg(
        F.max_by(F.struct("total_orders", "avg_delivery_time"), "batch_id").alias("s")
    )
    matched = trend.join(one_per_batch, ["run_id", "batch_id"], "left")
    differs = ~F.col("total_orders").eqNullSafe(F.col("s.total_orders")) | ~F.col("avg_delivery_time").eqNullSafe(
        F.col("s.avg_delivery_time")
    )
    per_run_history = matched.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("history_batches"),
        F.count_if(F.col("s").isNull()).alias("missing_snapshots"),
        F.count_if(F.col("s").isNotNull() & differs).alias("mismatched_batches"),
    )
    per_run_snaps = shown.groupBy("run_id").agg(F.count(F.lit(1)).alias("complete_snapshots"))
    both = per_run_history.join(per_run_snaps, "run_id", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "run_id",
        F.coalesce("history_batches", zero).alias("history_batches"),
        F.coalesce("complete_snapshots", zero).alias("complete_snapshots"),
        F.coalesce("missing_snapshots", zero).alias("missing_snapshots"),
        F.coalesce("mismatched_batches", zero).alias("mismatched_batches"),
    )
