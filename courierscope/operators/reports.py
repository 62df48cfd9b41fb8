"""Grouped delivery-time reports over the clean order table.

Every report keeps the NULL group, counts rows whether or not their measure
is present, and averages only present measures, rounding half up to two
decimals. All are presets of ``summarize``: a grouped aggregate whose partial
(map-side) step absorbs skewed keys such as the city class holding three
quarters of the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierscope.functions.measures import round_half_up
from courierscope.functions.text import clock_hour, clock_minutes
from courierscope.operators.lookups import broadcast_if_small


def mean_of(col: str, name: str, scale: int = 2) -> tuple[str, Column]:
    """A rounded mean measure for ``summarize``."""
    return name, round_half_up(F.avg(col), scale)


def count_rows(name: str) -> tuple[str, Column]:
    """A row-count measure for ``summarize``."""
    return name, F.count(F.lit(1))


def summarize(df: DataFrame, keys: list[str], measures: list[tuple[str, Column]]) -> DataFrame:
    """Group by ``keys`` (NULL a group of its own) and compute named measures."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures])


def sort_by_measure(df: DataFrame, measure: str, keys: list[str], descending: bool = True) -> DataFrame:
    """Order groups by a measure, then by their keys ascending with NULL first."""
    first = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return df.orderBy(first, *[F.col(k).asc_nulls_first() for k in keys])


def sort_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending multi-key order, NULL first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def _time_by(df: DataFrame, key: str) -> DataFrame:
    report = summarize(
        df,
        [key],
        [mean_of("time_taken_min", "avg_delivery_time_min"), count_rows("total_orders")],
    )
    return sort_by_measure(report, "avg_delivery_time_min", [key])


def time_by_traffic(clean: DataFrame) -> DataFrame:
    """Mean delivery time and orders per traffic density, slowest first."""
    return _time_by(clean, "traffic")


def time_by_weather(clean: DataFrame) -> DataFrame:
    """Mean delivery time and orders per weather condition, slowest first."""
    return _time_by(clean, "weather")


def time_by_city(clean: DataFrame) -> DataFrame:
    """Mean delivery time and orders per city class, slowest first."""
    return _time_by(clean, "city")


def time_by_traffic_weather(clean: DataFrame) -> DataFrame:
    """Mean delivery time per observed (traffic, weather) pair, in key order."""
    cells = summarize(clean, ["traffic", "weather"], [mean_of("time_taken_min", "avg_delivery_time_min")])
    return sort_by_keys(cells, ["traffic", "weather"])


def _time_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    report = summarize(
        df,
        keys,
        [mean_of("time_taken_min", "avg_delivery_time_min"), count_rows("total_orders")],
    )
    return sort_by_keys(report, keys)


def time_by_vehicle(clean: DataFrame) -> DataFrame:
    """Mean delivery time and orders per vehicle type and vehicle condition, in key order."""
    return _time_by_keys(clean, ["vehicle_type", "vehicle_condition"])


def time_by_festival_city(clean: DataFrame) -> DataFrame:
    """Mean delivery time and orders with and without a festival, per city class, in key order."""
    return _time_by_keys(clean, ["festival", "city"])


def time_by_order_hour(clean: DataFrame) -> DataFrame:
    """Mean delivery time and orders per hour of the order clock time (0-23), in hour order.

    Orders whose clock time cannot be read form the NULL hour, so every order
    is counted once.
    """
    return _time_by_keys(clean.select(clock_hour("time_ordered").alias("order_hour"), "time_taken_min"), ["order_hour"])


def courier_stats(clean: DataFrame) -> DataFrame:
    """Deliveries, mean delivery time and mean rating per courier."""
    return summarize(
        clean,
        ["courier_id"],
        [
            count_rows("total_deliveries"),
            mean_of("time_taken_min", "avg_delivery_time_min"),
            mean_of("courier_rating", "avg_rating"),
        ],
    )


def top_couriers(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` couriers with most deliveries, ties by id; ``rank`` 1..k.

    ``orderBy`` + ``limit`` plans as a top-k (TakeOrderedAndProject), so only
    k rows per task travel; the rank window then sees at most k rows.
    """
    order = [F.col("total_deliveries").desc_nulls_last(), F.col("courier_id").asc_nulls_first()]
    top = stats.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "courier_id", "total_deliveries", "avg_delivery_time_min", "avg_rating")


def pivot_matrix(cells: DataFrame, index: str, columns: str, values: str, levels: list) -> DataFrame:
    """Reshape long cells to one row per ``index`` value and one column per level.

    Each (index, level) cell is unique in the input, so ``first`` only moves
    values. A ``None`` level becomes a column named ``null``; absent cells are
    NULL. Listing the levels avoids a job to discover them.
    """
    return cells.groupBy(index).pivot(columns, levels).agg(F.first(values))


def weather_traffic_matrix(cells: DataFrame) -> DataFrame:
    """Weather rows by Low/Medium/High/Jam/null traffic columns of mean times."""
    levels = ["Low", "Medium", "High", "Jam", None]
    wide = pivot_matrix(cells, "weather", "traffic", "avg_delivery_time_min", levels)
    return wide.select("weather", "Low", "Medium", "High", "Jam", "null").orderBy(F.col("weather").asc_nulls_first())


_REPORT_KEYS = ["traffic", "weather", "city", "courier_id"]
# Groups of the batch report: bits of grouping_id follow the keys, and a set bit means "not grouped by".
_REPORT_GROUPS = {"traffic": 0b0111, "weather": 0b1011, "city": 0b1101, "heat": 0b0011, "courier": 0b1110, "total": 0b1111}


def report_sums(clean: DataFrame) -> DataFrame:
    """What the batch report needs to know of ``clean``, as counts and sums per group.

    One grouping-sets aggregate scans the table once for all sections; ``gid`` tells a
    real NULL group from a subtotal. Sums of several tables add up to those of all
    their rows (``add_sums``), so a report can follow a growing table
    without reading it again.
    """
    sets = [["traffic"], ["weather"], ["city"], ["traffic", "weather"], ["courier_id"], []]
    return clean.groupingSets(sets, *_REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("time_taken_min").alias("time_sum"),
        F.count("time_taken_min").alias("timed"),
        F.sum("courier_rating").alias("rating_sum"),
        F.count("courier_rating").alias("rated"),
        F.grouping_id(*_REPORT_KEYS).cast("int").alias("gid"),
    )


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per group of the sums of several tables."""
    return sums.groupBy("gid", *_REPORT_KEYS).agg(*[F.sum(c).alias(c) for c in ("n", "time_sum", "timed", "rating_sum", "rated")])


def report_changes(sums: DataFrame, added: Column) -> DataFrame:
    """Orders and mean delivery time of every report group, without and with the sums that are ``added``.

    ``section`` is ``total``, ``traffic``, ``weather``, ``city``, ``courier`` or ``traffic_weather``;
    ``level`` and ``level_2`` name the group.
    """
    none = sums.sparkSession.range(1).select(F.lit(_REPORT_GROUPS["total"]).alias("gid"), F.lit(0).cast("long").alias("n"), F.lit(False).alias("late"))
    rows = sums.withColumn("late", added).unionByName(none, allowMissingColumns=True)
    before = lambda c: F.sum(F.when(~F.col("late"), F.col(c)))
    groups = rows.groupBy("gid", *_REPORT_KEYS).agg(
        F.coalesce(before("n"), F.lit(0)).alias("orders_before"),
        F.sum("n").alias("orders_after"),
        round_half_up(F.try_divide(before("time_sum"), before("timed"))).alias("avg_before"),
        round_half_up(F.try_divide(F.sum("time_sum"), F.sum("timed"))).alias("avg_after"),
    )
    named = {"total": (), "traffic": ("traffic",), "weather": ("weather",), "city": ("city",), "courier": ("courier_id",), "heat": ("traffic", "weather")}
    place = F
    for name, keys in named.items():
        levels = [F.col(c) for c in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        section = F.lit("traffic_weather" if name == "heat" else name).alias("section")
        place = place.when(F.col("gid") == _REPORT_GROUPS[name], F.struct(section, levels[0].alias("level"), levels[1].alias("level_2")))
    return groups.select(place.alias("at"), "*").select("at.*", "orders_before", "orders_after", "avg_before", "avg_after")


def batch_report(clean: DataFrame, k: int = 20) -> DataFrame:
    """The batch report of the clean orders, as ``report_of_sums`` gives it."""
    return report_of_sums(report_sums(clean), k)


def report_of_sums(sums: DataFrame, k: int = 20) -> DataFrame:
    """The batch report as one row: total and five breakdowns as arrays of structs.

    ``sums`` has one row per group. The per-courier section is cut to the top ``k`` by
    a top-k before anything is collected, so no array grows with the number of
    couriers. Arrays are sorted inside the row: breakdowns by mean descending then
    group ascending with NULL first, the heatmap by traffic then weather, couriers by rank.
    """
    gid = _REPORT_GROUPS
    grouped = sums.select(
        *_REPORT_KEYS,
        "n",
        round_half_up(F.try_divide("time_sum", "timed")).alias("t"),
        round_half_up(F.try_divide("rating_sum", "rated")).alias("r"),
        "gid",
    )
    small = grouped.filter(F.col("gid") != gid["courier"])
    stats = grouped.filter(F.col("gid") == gid["courier"]).select(
        "courier_id",
        F.col("n").alias("total_deliveries"),
        F.col("t").alias("avg_delivery_time_min"),
        F.col("r").alias("avg_rating"),
    )
    top = top_couriers(stats, k).select(
        F.lit(gid["courier"]).alias("gid"),
        "rank",
        F.col("courier_id"),
        F.col("total_deliveries").alias("n"),
        F.col("avg_delivery_time_min").alias("t"),
        F.col("avg_rating").alias("r"),
    )
    rows = small.unionByName(top, allowMissingColumns=True)
    slowest = F.coalesce(-F.col("t"), F.lit(float("inf")))

    def section(name: str, sort: list[Column], value: Column) -> Column:
        picked = F.when(F.col("gid") == gid[name], F.struct(*[s.alias(f"s{i}") for i, s in enumerate(sort)], value.alias("v")))
        return F.transform(F.sort_array(F.collect_list(picked)), lambda e: e["v"])

    def breakdown(key: str, field: str) -> Column:
        value = F.struct(
            F.col(key).alias(field), F.col("t").alias("avg_delivery_time_min"), F.col("n").alias("total_orders")
        )
        return section(key, [slowest, F.col(key)], value)

    report = rows.agg(
        F.coalesce(F.max(F.when(F.col("gid") == gid["total"], F.col("n"))), F.lit(0)).alias("total_orders"),
        breakdown("traffic", "Road_traffic_density").alias("by_traffic"),
        breakdown("weather", "Weather_conditions").alias("by_weather"),
        breakdown("city", "City").alias("by_city"),
        section(
            "heat",
            [F.col("traffic"), F.col("weather")],
            F.struct(
                F.col("traffic").alias("Road_traffic_density"),
                F.col("weather").alias("Weather_conditions"),
                F.col("t").alias("avg_delivery_time_min"),
            ),
        ).alias("heatmap"),
        section(
            "courier",
            [F.col("rank")],
            F.struct(
                F.col("courier_id").alias("Delivery_person_ID"),
                F.col("n").alias("total_deliveries"),
                F.col("t").alias("avg_delivery_time_min"),
                F.col("r").alias("avg_rating"),
            ),
        ).alias("by_person"),
    )
    return report


REPORT_SCHEMA = (
    "total_orders bigint, "
    "by_traffic array<struct<Road_traffic_density: string, avg_delivery_time_min: double, total_orders: bigint>>, "
    "by_weather array<struct<Weather_conditions: string, avg_delivery_time_min: double, total_orders: bigint>>, "
    "by_city array<struct<City: string, avg_delivery_time_min: double, total_orders: bigint>>, "
    "heatmap array<struct<Road_traffic_density: string, Weather_conditions: string, avg_delivery_time_min: double>>, "
    "by_person array<struct<Delivery_person_ID: string, total_deliveries: bigint, avg_delivery_time_min: double, avg_rating: double>>"
)


def pickup_delays(orders: DataFrame) -> DataFrame:
    """Minutes from the order's clock time to the pickup's, per traffic density and city class.

    A pickup that is earlier on the clock took place on the next day. Rows whose
    times can't both be read count in ``total_orders`` alone.
    """
    delay = F.pmod(clock_minutes("time_picked") - clock_minutes("time_ordered"), F.lit(1440))
    return orders.withColumn("delay", delay).groupBy("traffic", "city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("delay").alias("measured_orders"),
        round_half_up(F.avg("delay")).alias("avg_pickup_delay_min"),
    )


def courier_adjusted_times(clean: DataFrame) -> DataFrame:
    """Each courier's mean delivery time beside what their orders' traffic and weather lead one to expect.

    An order's expected time is the mean over all orders with its traffic and
    weather. Orders are first summed per courier, traffic and weather, so the
    join sees few rows of a busy courier.
    """
    own = clean.groupBy("courier_id", "traffic", "weather").agg(F.count(F.lit(1)).alias("n"), F.sum("time_taken_min").alias("t"))
    cells = own.groupBy(F.col("traffic").alias("cell_traffic"), F.col("weather").alias("cell_weather")).agg(
        (F.sum("t") / F.sum("n")).alias("expected")
    )
    same = F.col("traffic").eqNullSafe(F.col("cell_traffic")) & F.col("weather").eqNullSafe(F.col("cell_weather"))
    return own.join(broadcast_if_small(cells), same).groupBy("courier_id").agg(
        F.sum("n").alias("total_deliveries"),
        round_half_up(F.sum("t") / F.sum("n")).alias("avg_delivery_time_min"),
        round_half_up(F.sum(F.col("n") * F.col("expected")) / F.sum("n")).alias("expected_time_min"),
    )


DELAY_FACTORS = ["traffic", "weather", "city", "festival", "vehicle_condition", "vehicle_type", "order_type",
                 "multiple_deliveries", "courier_age", "courier_rating"]


def delay_factor_ranking(clean: DataFrame) -> DataFrame:
    """Which factors influence delivery time most: the share of its variation that lies between a factor's levels.

    One grouping-sets pass gives the level means of all factors. The share is
    NULL where all times are equal or there are no orders.
    """
    time, last = F.col("time_taken_min"), len(DELAY_FACTORS) - 1
    levels = clean.groupingSets([[f] for f in DELAY_FACTORS], *DELAY_FACTORS).agg(
        F.grouping_id(*DELAY_FACTORS).alias("gid"),
        F.count(time).alias("n"),
        F.avg(time).alias("mean"),
        F.var_pop(time).alias("spread"),
        F.min(time).alias("low"),
        F.max(time).alias("high"),
    )
    total = F.sum(F.col("n") * F.col("mean"))
    sums = levels.groupBy("gid").agg(
        F.count(F.lit(1)).alias("levels"),
        F.greatest(F.sum(F.col("n") * F.col("mean") * F.col("mean")) - total * total / F.sum("n"), F.lit(0.0)).alias("between"),
        F.sum(F.col("n") * F.col("spread")).alias("within"),
        (F.max("high") > F.min("low")).alias("varies"),
    )
    # grouping_id has a set bit for each factor that a row is not grouped by, the first factor highest.
    ids = [(f, (1 << len(DELAY_FACTORS)) - 1 - (1 << (last - i))) for i, f in enumerate(DELAY_FACTORS)]
    named = clean.sparkSession.createDataFrame(ids, "factor string, gid long").join(sums, "gid", "left")
    share = F.when(F.col("varies"), round_half_up(100 * F.col("between") / (F.col("between") + F.col("within"))))
    shares = named.select("factor", F.coalesce("levels", F.lit(0)).cast("long").alias("levels"), share.alias("explained_pct"))
    rank = F.row_number().over(Window.orderBy(F.col("explained_pct").desc_nulls_last(), "factor"))
    return shares.select(rank.alias("rank"), "factor", "levels", "explained_pct")


EARTH_RADIUS_KM = 6371


def trip_speed_report(clean: DataFrame) -> DataFrame:
    """Typical great-circle distance and speed per traffic density and vehicle type.

    Orders with a missing point (no coordinate, one out of range, or both 0) count in
    ``total_orders`` alone. Medians are approximate, within a ten-thousandth of the rank.
    """

    def known(lat: str, lon: str) -> Column:
        point = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((F.col(lat) != 0) | (F.col(lon) != 0))
        return F.coalesce(point, F.lit(False))

    lat1, lon1, lat2, lon2 = (F.radians(c) for c in ("restaurant_lat", "restaurant_lon", "delivery_lat", "delivery_lon"))
    chord = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    measured = known("restaurant_lat", "restaurant_lon") & known("delivery_lat", "delivery_lon")
    trips = clean.select("traffic", "vehicle_type", "time_taken_min", F.when(measured, distance).alias("km"))
    return trips.groupBy("traffic", "vehicle_type").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("km").alias("measured_orders"),
        F.percentile_approx("km", 0.5, 10_000).alias("median_distance_km"),
        F.percentile_approx(F.col("km") / F.col("time_taken_min") * 60, 0.5, 10_000).alias("median_speed_kmh"),
    )
