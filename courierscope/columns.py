"""Column names and schemas of the order record.

The engine works with snake_case names. Files and messages use the names of
the original order export ("external" names); ``EXTERNAL_NAMES`` maps one to
the other and is applied only at the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Internal name -> external export header name, in export column order.
EXTERNAL_NAMES: dict[str, str] = {
    "order_id": "ID",
    "courier_id": "Delivery_person_ID",
    "courier_age": "Delivery_person_Age",
    "courier_rating": "Delivery_person_Ratings",
    "restaurant_lat": "Restaurant_latitude",
    "restaurant_lon": "Restaurant_longitude",
    "delivery_lat": "Delivery_location_latitude",
    "delivery_lon": "Delivery_location_longitude",
    "order_date": "Order_Date",
    "time_ordered": "Time_Ordered",
    "time_picked": "Time_Order_picked",
    "weather": "Weather_conditions",
    "traffic": "Road_traffic_density",
    "vehicle_condition": "Vehicle_condition",
    "order_type": "Type_of_order",
    "vehicle_type": "Type_of_vehicle",
    "multiple_deliveries": "multiple_deliveries",
    "festival": "Festival",
    "city": "City",
    "time_taken_min": "Time_taken (min)",
}

ORDER_COLUMNS: list[str] = list(EXTERNAL_NAMES)
INTERNAL_NAMES: dict[str, str] = {v: k for k, v in EXTERNAL_NAMES.items()}

# Numeric fields of the clean table, in the order the profiles list them.
NUMERIC_COLUMNS: list[str] = [
    "courier_age",
    "courier_rating",
    "restaurant_lat",
    "restaurant_lon",
    "delivery_lat",
    "delivery_lon",
    "vehicle_condition",
    "multiple_deliveries",
    "time_taken_min",
]

DATE_COLUMNS: list[str] = ["order_date"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])


def _clean_type(name: str) -> T.DataType:
    if name in NUMERIC_COLUMNS:
        return T.DoubleType()
    if name in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


CLEAN_SCHEMA = T.StructType([T.StructField(c, _clean_type(c)) for c in ORDER_COLUMNS])

# Types a message on the order topic carries, field by field. Age and dates
# travel as text; vehicle condition is an integer on the wire.
_MESSAGE_TYPES: dict[str, T.DataType] = {
    "order_id": T.StringType(),
    "courier_id": T.StringType(),
    "courier_age": T.StringType(),
    "courier_rating": T.DoubleType(),
    "restaurant_lat": T.DoubleType(),
    "restaurant_lon": T.DoubleType(),
    "delivery_lat": T.DoubleType(),
    "delivery_lon": T.DoubleType(),
    "order_date": T.StringType(),
    "time_ordered": T.StringType(),
    "time_picked": T.StringType(),
    "weather": T.StringType(),
    "traffic": T.StringType(),
    "vehicle_condition": T.IntegerType(),
    "order_type": T.StringType(),
    "vehicle_type": T.StringType(),
    "multiple_deliveries": T.DoubleType(),
    "festival": T.StringType(),
    "city": T.StringType(),
    "time_taken_min": T.DoubleType(),
}

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(EXTERNAL_NAMES[c], _MESSAGE_TYPES[c]) for c in ORDER_COLUMNS]
)

# Columns of an order topic as Spark's Kafka source presents them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One line of a text file, as the line-oriented tables store them.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def to_external_names(df: DataFrame) -> DataFrame:
    """Rename internal order columns to export header names; others stay."""
    present = {c: EXTERNAL_NAMES[c] for c in df.columns if c in EXTERNAL_NAMES}
    return df.withColumnsRenamed(present)


def to_internal_names(df: DataFrame) -> DataFrame:
    """Rename export header columns to internal names; others stay."""
    present = {c: INTERNAL_NAMES[c] for c in df.columns if c in INTERNAL_NAMES}
    return df.withColumnsRenamed(present)
