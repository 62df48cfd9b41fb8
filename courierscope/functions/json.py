"""JSON text in columns: validity checks, decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_keys(c: Column | str) -> Column:
    """Top-level keys of a complete JSON object; NULL for anything else."""
    text = _col(c).cast("string")
    # Spark's reader stops after the first value. The text is that value alone if an array can hold it as its only
    # item, and as the first of two: a bracket closed early would hide the second.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    first = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(alone & first, F.json_object_keys(text))


def is_json_object(c: Column | str) -> Column:
    """True when the text is one complete JSON object (never NULL)."""
    return F.coalesce(json_keys(c).isNotNull(), F.lit(False))


def decode_json(c: Column | str, schema: T.StructType) -> Column:
    """Text or UTF-8 bytes to a struct of ``schema``.

    Only complete JSON objects are decoded; empty, cut-off or non-object text
    gives a struct whose fields are all NULL, so the row itself is kept. A
    field whose value does not fit its declared type is NULL on its own.
    """
    text = _col(c).cast("string")
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return F.when(is_json_object(text), F.from_json(text, schema, {"allowNonNumericNumbers": "false"})).otherwise(empty)


def encode_json(*cols: Column | str) -> Column:
    """One JSON object per row with explicit ``null`` for missing fields."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})
