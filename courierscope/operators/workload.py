"""How many orders couriers have under way at once, and what each factor adds to delivery times."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierscope.functions.text import clock_minutes

FACTORS = ["traffic", "weather", "city", "festival", "vehicle_type", "order_type", "vehicle_condition", "multiple_deliveries"]
#: Factor levels whose equations one machine solves; more would mean that a column holds no categories.
MAX_LEVELS = 5_000


def courier_peaks(clean: DataFrame) -> DataFrame:
    """The most orders that each courier had under way at one moment, and when that was first so.

    An order counts from its order time on, up to before its end. Hours are counted apart, each
    with the orders that reach into it, so a busy courier's orders are spread over many tasks.
    """
    start = F.unix_date("order_date").cast("long") * 86_400 + clock_minutes("time_ordered") * 60
    timed = clean.select("courier_id", start.alias("start"), (start + F.col("time_taken_min") * 60).alias("end")).filter("start is not null")
    hours = F.sequence(F.floor(F.col("start") / 3600), F.greatest(F.floor(F.col("start") / 3600), F.ceil(F.col("end") / 3600) - 1))
    pieces = timed.select("courier_id", "start", "end", F.explode(hours).alias("hour"))
    changes = F.explode(F.array(F.struct(F.col("start").cast("double").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    moments = pieces.select("courier_id", "hour", "start", changes.alias("c")).select("courier_id", "hour", "start", "c.*")
    so_far = Window.partitionBy("courier_id", "hour").orderBy("at", "change").rowsBetween(Window.unboundedPreceding, 0)
    # An order that began in an earlier hour is under way here, but its start is counted there.
    begun = (F.col("change") == 1) & (F.floor(F.col("start") / 3600) == F.col("hour"))
    counted = moments.withColumn("under_way", F.sum("change").over(so_far)).filter(begun)
    return counted.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("measured_orders"),
        F.max("under_way").alias("peak_orders"),
        F.timestamp_seconds(-F.max(F.struct("under_way", -F.col("start")))["col2"]).alias("peak_start"),
    )


def joint_effects(clean: DataFrame) -> DataFrame:
    """Mean delivery time of each factor level, as it is and with all other factors held equal.

    Every level gets a constant, so that their sums fit the delivery times best in the sense of
    least squares. Spark counts how often levels occur together; the equations then have one row
    for each level, whatever the number of orders.
    """
    level = lambda c: F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("level"))
    cells = clean.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("time_taken_min").alias("t"))
    pairs = F.array(*[F.struct(level(a).alias("a"), level(b).alias("b")) for a in FACTORS for b in FACTORS])
    met = cells.select("n", "t", F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    levels = cells.select("n", F.explode(F.array(*map(level, FACTORS))).alias("a")).groupBy("a").agg(F.sum("n").alias("n")).limit(MAX_LEVELS + 1).collect()
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"the factor columns hold more than {MAX_LEVELS} different values")
    place = {tuple(r["a"]): i for i, r in enumerate(levels)}
    together, times = np.zeros((len(place), len(place))), np.zeros(len(place))
    for r in met.toLocalIterator():
        a, b = place[tuple(r["a"])], place[tuple(r["b"])]
        together[a, b] = r["n"]
        if a == b:
            times[a] = r["t"]
    constants = np.linalg.lstsq(together, times, rcond=None)[0] if place else times
    orders = np.diag(together)
    rows = []
    for factor in FACTORS:
        own = [i for (name, _), i in place.items() if name == factor]
        if own:
            usual = np.average(constants[own], weights=orders[own])
            overall = times[own].sum() / orders[own].sum()
            rows += [(factor, levels[i]["a"]["level"], int(orders[i]), float(times[i] / orders[i]), float(overall + constants[i] - usual)) for i in own]
    return clean.sparkSession.createDataFrame(rows, "factor string, level string, total_orders long, avg_delivery_time_min double, adjusted_time_min double")
