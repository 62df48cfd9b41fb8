"""Jobs over the files a KPI stream leaves behind: history lines and snapshots.

These are what the live dashboard reads: the KPI trend per stream run, the
newest complete snapshot of each run and its breakdowns, and audits that show
crashed or restarted runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierscope.operators import history, lookups, snapshots
from courierscope.sources import tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "kpi_history_lines")


def _snaps(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.complete_snapshots(tables.read_table(spark, folder, "snapshot_files"))


def read_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable history line, blank and unreadable lines skipped."""
    return history.read_history(_lines(spark, folder))


def dashboard_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and mean time per batch of each run; a replayed batch's last line wins."""
    return history.kpi_trend(history.read_history(_lines(spark, folder)))


def history_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, unreadable and replayed lines per history file."""
    return history.line_audit(_lines(spark, folder))


def latest_snapshot_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete snapshot of each stream run."""
    return snapshots.latest_per_run(_snaps(spark, folder))


def snapshot_city_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The by-city section of every complete snapshot as rows."""
    return snapshots.city_rows(_snaps(spark, folder))


def snapshot_traffic_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The by-traffic section of every complete snapshot as rows."""
    return snapshots.traffic_rows(_snaps(spark, folder))


def fill_snapshot_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete snapshot with defaults for absent KPI fields."""
    return snapshots.with_defaults(_snaps(spark, folder))


def traffic_color_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot traffic rows with the display colour of their level, grey when unknown."""
    rows = snapshots.traffic_rows(_snaps(spark, folder)).select("run_id", "batch_id", "traffic")
    colors = tables.read_table(spark, folder, "level_colors").filter(F.col("kind") == "traffic")
    return lookups.attach_lookup(rows, colors, "traffic", "level", "color", "color", snapshots.UNKNOWN_LEVEL_COLOR)


def snapshot_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: history batches, complete snapshots, and batches missing or disagreeing."""
    trend = history.kpi_trend(history.read_history(_lines(spark, folder)))
    return snapshots.coverage(trend, _snaps(spark, folder))
