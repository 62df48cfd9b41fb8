"""JSON result documents: the batch report, stream snapshots and history lines.

Each document is written by Spark as a folder holding one JSON part file,
replacing any previous version, with NULL fields written as explicit nulls.
Readers declare the schema instead of inferring it, so an absent field reads
as NULL and an unparsable line is dropped rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_document(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one JSON document, replacing the old one."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON documents (one per line, or pretty-printed) with a declared schema."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").option("multiLine", "true").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines, silently skipping blank and unparsable lines."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)


def read_section(spark: SparkSession, path: str, schema: T.StructType, section: str) -> DataFrame:
    """Turn one array field of stored documents into rows; an absent array gives none."""
    return read_documents(spark, path, schema).select(F.inline(F.col(section)))
