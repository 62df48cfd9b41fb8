"""Attaching values from small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task; larger ones are
# joined with a shuffle like any other table.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast in a join if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    small = table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(table) if small else table


def attach_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    value: str,
    name: str,
    default=None,
) -> DataFrame:
    """Left-join ``lookup[value]`` onto ``df`` by exact key, with ``default`` when absent.

    Copies of a lookup row are collapsed first so no input row is repeated.
    The lookup is broadcast only after its row count is checked against
    ``MAX_BROADCAST_ROWS``; a NULL key never matches.
    """
    table = lookup.select(F.col(lookup_key).alias("__lk"), F.col(value).alias("__lv")).dropDuplicates(["__lk"])
    joined = df.join(broadcast_if_small(table), df[key] == table["__lk"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("__lv"), F.lit(default)).alias(name))
