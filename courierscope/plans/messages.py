"""Jobs over the order topic (``order_messages``) and the producer side of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierscope.columns import ORDER_COLUMNS
from courierscope.operators import messages, ordering, stats
from courierscope.plans.orders import _clean, _stored_clean
from courierscope.sources import tables, topic
from courierscope.workspace import new_work_dir

TOPIC_TABLE = "order_messages"
#: Published texts repeat all field names in every message, so files of them are kept compressed.
PACKED = {"compression": "gzip"}


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, TOPIC_TABLE)


def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded into the 20 typed order fields."""
    return messages.decode_orders(_topic(spark, folder))


def message_decode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records per decoding outcome."""
    return messages.decode_audit(_topic(spark, folder))


def resent_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payloads published more than once, with copies and first and last time."""
    return messages.resent_messages(_topic(spark, folder))


def message_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per decoded field over all records."""
    decoded = messages.decode_orders(_topic(spark, folder)).select(ORDER_COLUMNS)
    return stats.missing_profile(decoded, tokens=False)


def message_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and rounded mean time over the whole topic as one batch."""
    return messages.batch_kpis(messages.decode_fields(_topic(spark, folder), ["time_taken_min"]))


def message_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per city value over the whole topic."""
    return messages.city_counts(messages.decode_fields(_topic(spark, folder), ["city"]))


def message_traffic_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Records and rounded mean time per traffic value over the whole topic."""
    decoded = messages.decode_fields(_topic(spark, folder), ["traffic", "time_taken_min"])
    return messages.traffic_kpis(decoded)


def encode_order_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean order as one JSON message text."""
    return messages.encode_orders(_clean(spark, folder))


def publish_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean orders as JSON texts in order-date order, missing dates last.

    Returns the published messages with their positions. They go to text files in
    a new folder of the session's shared one; ``publish_clean_orders`` takes a
    Kafka topic or a folder of the caller's choice.
    """
    return publish_clean_orders(_stored_clean(spark, folder), "text", new_work_dir(spark, "published_orders"), PACKED)


def publish_clean_orders(clean: DataFrame, fmt: str, target: str, options: dict | None = None) -> DataFrame:
    """Publish stored clean orders to ``target`` and return what was published: ``seq`` and ``value``."""
    # The numbers are kept with the orders, in columns, and texts are made of these where they are needed.
    place = new_work_dir(clean.sparkSession, "numbered_orders")
    tables.write_table(ordering.number_rows(clean, "order_date", name="seq"), place)
    numbered = clean.sparkSession.read.parquet(place)
    topic.publish_orders(numbered, fmt, target, options, messages.order_message())
    return numbered.select("seq", messages.order_message().alias("value"))
