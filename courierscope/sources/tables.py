"""Tables stored as Parquet, one file or folder per table under a common folder."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courierscope.columns import ORDER_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table; Parquet pushes filters and prunes columns."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_orders(spark: SparkSession, folder: str, name: str = "delivery_raw") -> DataFrame:
    """The raw order export: the 20 order columns as text, never inferred."""
    df = read_table(spark, folder, name)
    return df.select([F.col(c).cast("string").alias(c) for c in ORDER_COLUMNS])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


_LISTED = "version string, parts array<string>"


def _new_part(df: DataFrame, place: str) -> str:
    part = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{place}/data/{part}")
    return part


def _list_version(spark: SparkSession, place: str, parts: list[str]) -> None:
    listed = spark.range(1).select(F.lit(parts[-1]).alias("version"), F.array(*map(F.lit, parts)).alias("parts"))
    listed.coalesce(1).write.mode("append").json(f"{place}/versions")


def write_version(df: DataFrame, place: str) -> str:
    """Write ``df`` as the new version of the table at ``place``; returns the path of its data.

    Readers that have an older version open keep it, since nothing is removed. A
    version counts only once it is listed, after all its files are written, so
    a run that fails leaves the previous one in force.
    """
    place = place.rstrip("/")
    part = _new_part(df, place)
    _list_version(df.sparkSession, place, [part])
    return f"{place}/data/{part}"


def add_part(df: DataFrame, place: str) -> bool:
    """Add rows to the table at ``place``: its next version has the newest one's parts and a new one.

    Only ``df`` is written. Without any rows the newest version stays. Returns whether there
    were any. One run at a time may add to a table.
    """
    place, seen = place.rstrip("/"), Observation()
    parts = version_parts(df.sparkSession, place)
    part = _new_part(df.observe(seen, F.count(F.lit(1)).alias("rows")), place)
    if seen.get["rows"]:
        _list_version(df.sparkSession, place, [*parts, part])
    return bool(seen.get["rows"])


def version_parts(spark: SparkSession, place: str, back: int = 0) -> list[str]:
    """The parts of the newest version of the table at ``place``, or of the one ``back`` versions before."""
    listed = spark.read.schema(_LISTED).json(f"{place.rstrip('/')}/versions").orderBy(F.desc("version")).limit(back + 1).collect()
    return listed[back]["parts"] or [listed[back]["version"]]


def read_newest(spark: SparkSession, place: str, back: int = 0) -> DataFrame:
    """The newest complete version of the table at ``place``, or the one ``back`` versions before."""
    return spark.read.parquet(*[f"{place.rstrip('/')}/data/{part}" for part in version_parts(spark, place, back)])


def read_summaries(spark: SparkSession, place: str, parts: list[str], name: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``make`` says of each of ``parts``, all together, with the part's name in ``part``.

    A part never changes, so its summary is made once and kept at ``place``/``name``; later
    calls read it and not the rows.
    """
    paths = []
    for part in parts:
        kept = f"{place.rstrip('/')}/{name}/{part}"
        try:
            own = version_parts(spark, kept)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = spark.read.parquet(f"{place.rstrip('/')}/data/{part}")
            write_version(make(rows).withColumn("part", F.lit(part)), kept)
            own = version_parts(spark, kept)
        paths += [f"{kept}/data/{x}" for x in own]
    return spark.read.parquet(*paths)
