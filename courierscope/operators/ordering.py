"""Row order: previews and gap-free positions over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierscope.operators.lookups import broadcast_if_small


def preview(df: DataFrame, n: int, order_by: list[Column], name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n in ``name``.

    Planned as a top-k, so no task sorts more than its own rows plus n.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).alias(name), *df.columns)


def number_rows(df: DataFrame, key: Column | str, name: str = "position", nulls_last: bool = True) -> DataFrame:
    """Number all rows 1..n without gaps, ascending by ``key``.

    Rows with equal keys are numbered in an unspecified order; NULL keys come
    last (or first). Nothing passes through one task: a row's position is the
    count of rows with smaller keys, plus the count of equal-key rows in
    earlier input partitions, plus its place among the equal-key rows of its
    own input partition. A key held by a third of the table is therefore split
    by input partition, and the only single-task step orders the distinct keys.

    ``df`` must be a deterministic scan (such as a table read from storage):
    the input partition of each row is part of its number.
    """
    key = F.col(key) if isinstance(key, str) else key
    tagged = df.select(
        "*",
        key.alias("__k"),
        F.spark_partition_id().alias("__p"),
        F.monotonically_increasing_id().alias("__id"),
    )
    groups = tagged.groupBy("__k", "__p").agg(F.count(F.lit(1)).alias("__n"))
    per_key = groups.groupBy("__k").agg(F.sum("__n").alias("__kn"))
    key_order = F.col("__k").asc_nulls_last() if nulls_last else F.col("__k").asc_nulls_first()
    earlier = Window.orderBy(key_order).rowsBetween(Window.unboundedPreceding, -1)
    key_offsets = per_key.select("__k", F.coalesce(F.sum("__kn").over(earlier), F.lit(0)).alias("__ko"))
    before_part = Window.partitionBy("__k").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = groups.select(
        "__k", "__p", F.coalesce(F.sum("__n").over(before_part), F.lit(0)).alias("__po")
    )
    # NULL is a key like any other here, so every join matches it null-safely.
    offsets = part_offsets.alias("g").join(
        key_offsets.alias("o"), F.col("g.__k").eqNullSafe(F.col("o.__k"))
    ).select(F.col("g.__k").alias("__ok"), F.col("g.__p").alias("__op"), (F.col("__po") + F.col("__ko")).alias("__before"))
    # Rows move once, for their places; the few offsets are then brought to them.
    placed = tagged.withColumn("__place", F.row_number().over(Window.partitionBy("__k", "__p").orderBy("__id")))
    joined = placed.join(
        broadcast_if_small(offsets), F.col("__k").eqNullSafe(F.col("__ok")) & (F.col("__p") == F.col("__op"))
    )
    return joined.select((F.col("__before") + F.col("__place")).cast("long").alias(name), *df.columns)
