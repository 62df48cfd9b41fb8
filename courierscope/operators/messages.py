"""Order messages: JSON encoding for the topic, decoding, audits and batch KPIs.

A message is one UTF-8 JSON object per order with the export's field names.
Decoding keeps every record: a payload that is not one complete JSON object
becomes a row of NULLs, so counts over decoded records always equal the
number of records on the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.columns import EXTERNAL_NAMES, INTERNAL_NAMES, MESSAGE_SCHEMA, ORDER_COLUMNS
from courierscope.functions.json import decode_json, encode_json, json_keys
from courierscope.functions.measures import round_half_up
from courierscope.operators.reports import count_rows, mean_of, summarize

OUTCOME_VALID = "valid"
OUTCOME_NO_KNOWN_FIELDS = "no_known_fields"
OUTCOME_MALFORMED = "malformed"


def decode_orders(topic: DataFrame, schema=MESSAGE_SCHEMA) -> DataFrame:
    """``partition``, ``offset`` and the 20 decoded order fields, one row per record."""
    decoded = topic.select("partition", "offset", decode_json("value", schema).alias("m"))
    return decoded.select(
        "partition", "offset", *[F.col("m").getField(f.name).alias(INTERNAL_NAMES[f.name]) for f in schema.fields]
    )


def decode_fields(topic: DataFrame, fields: list[str]) -> DataFrame:
    """Decode only ``fields`` (internal names) of each record.

    Parsing JSON cannot be pruned after the fact, so jobs that need a few
    fields declare a narrower schema and parse only those.
    """
    wanted = {EXTERNAL_NAMES[f] for f in fields}
    schema = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in wanted])
    return decode_orders(topic, schema).drop("partition", "offset")


def outcome(value: Column | str) -> Column:
    """'valid', 'no_known_fields' or 'malformed' for a record's payload."""
    keys = json_keys(value)
    known = F.array(*[F.lit(n) for n in EXTERNAL_NAMES.values()])
    return (
        F.when(keys.isNull(), F.lit(OUTCOME_MALFORMED))
        .when(F.arrays_overlap(keys, known), F.lit(OUTCOME_VALID))
        .otherwise(F.lit(OUTCOME_NO_KNOWN_FIELDS))
    )


def decode_audit(topic: DataFrame) -> DataFrame:
    """Records per decoding outcome: ``outcome``, ``messages``."""
    return topic.groupBy(outcome("value").alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


def resent_messages(topic: DataFrame) -> DataFrame:
    """Valid payloads that occur in two or more records, byte for byte.

    Grouping on the payload bytes shuffles each distinct payload once after a
    map-side partial count; a payload repeated a million times is one row per
    task before the shuffle.
    """
    valid = topic.filter(outcome("value") == OUTCOME_VALID)
    return (
        valid.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("copies") >= 2)
        .select(F.col("value").cast("string").alias("value"), "copies", "first_seen", "last_seen")
    )


def batch_kpis(decoded: DataFrame) -> DataFrame:
    """One row over the whole input: ``total_orders`` and rounded ``avg_delivery_time``."""
    return decoded.agg(
        F.count(F.lit(1)).alias("total_orders"), round_half_up(F.avg("time_taken_min")).alias("avg_delivery_time")
    )


def city_counts(decoded: DataFrame) -> DataFrame:
    """Records per city value, NULL a group, largest first."""
    counts = summarize(decoded, ["city"], [count_rows("order_count")])
    return counts.orderBy(F.col("order_count").desc(), F.col("city").asc_nulls_first())


def traffic_kpis(decoded: DataFrame) -> DataFrame:
    """Records and rounded mean time per traffic value, largest first."""
    kpis = summarize(decoded, ["traffic"], [count_rows("order_count"), mean_of("time_taken_min", "avg_time")])
    return kpis.orderBy(F.col("order_count").desc(), F.col("traffic").asc_nulls_first())


def order_message() -> Column:
    """A clean order row as one JSON object text.

    Fields carry the export names in export order; NULL is written as an
    explicit ``null``, numbers as JSON numbers and dates as ``yyyy-MM-dd``.
    """
    return encode_json(*[F.col(c).alias(EXTERNAL_NAMES[c]) for c in ORDER_COLUMNS])


def encode_orders(clean: DataFrame) -> DataFrame:
    """``order_id`` and ``value``: each clean order as one JSON message text."""
    return clean.select("order_id", order_message().alias("value"))
