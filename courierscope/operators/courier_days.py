"""Distinct couriers over any span of dates, from one stored sketch per order date.

Theta sketches can be united and intersected, so summaries of single days answer
for months and for couriers that two months share. A sketch takes at most a
quarter of a megabyte, however many couriers it stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of the entries a sketch may hold; counts are off by about 0.6% then.
ENTRIES_LOG2 = 15


def courier_days(orders: DataFrame) -> DataFrame:
    """``order_date`` and ``couriers``, a sketch of the couriers with orders on that date."""
    known = orders.filter("order_date is not null and courier_id is not null")
    # Sketches pass over empty texts, so each id gets a letter in front.
    return known.groupBy("order_date").agg(F.theta_sketch_agg(F.concat(F.lit("c"), "courier_id"), ENTRIES_LOG2).alias("couriers"))


def returning_couriers(days: DataFrame) -> DataFrame:
    """For each two months: the couriers active in one, in the other and in both, from daily sketches alone."""
    months = days.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.theta_union_agg("couriers", ENTRIES_LOG2).alias("couriers"))
    last = months.agg(F.max("month").alias("last"))
    # One row for each later month; without one the row has none.
    later = F.when(F.col("month") < F.col("last"), F.sequence(F.add_months("month", 1), "last", F.expr("interval 1 month")))
    first = months.join(F.broadcast(last)).select(F.col("month").alias("first_month"), F.col("couriers").alias("before"), F.explode(later).alias("month"))
    return first.join(months, "month").select(
        "first_month",
        F.col("month").alias("second_month"),
        F.theta_sketch_estimate("before").alias("first_couriers"),
        F.theta_sketch_estimate("couriers").alias("second_couriers"),
        F.theta_sketch_estimate(F.theta_intersection("before", "couriers")).alias("in_both"),
    )
