"""Predict how long deliveries take from what is known about the order."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierscope.functions.text import clock_hour
from courierscope.operators.lookups import broadcast_if_small

#: Columns of the model, however many levels the factors have.
FEATURES = 512
#: With so many earlier orders, effects count half; with more of them, they count more.
PRIOR_ORDERS = 1000


def _factors() -> dict[str, Column]:
    """What a prediction looks at, each as text so that every level has an effect of its own."""
    plain = ["traffic", "weather", "city", "festival", "vehicle_type", "order_type", "vehicle_condition", "multiple_deliveries"]
    factors = {c: F.col(c) for c in plain} | {
        "age_group": F.floor(F.col("courier_age") / 5),
        "rating_group": F.floor(F.col("courier_rating") * 4),
        "day_part": F.floor(clock_hour("time_ordered") / 4),
    }
    return {f"factor_{name}": F.coalesce(value.cast("string"), F.lit("")) for name, value in factors.items()}


def predict_latest(clean: DataFrame, days: int = 14) -> DataFrame:
    """Predicted delivery times of the orders of the last ``days`` days, learnt from all earlier ones.

    ``clean`` is a stored clean order table; orders without a date take no part.
    A prediction starts from the mean time of earlier orders in the same traffic
    (of all, if there are none). A ridge regression, fitted in one pass over the
    earlier orders, adds an effect for each level of eleven factors. Returns ``order_id``,
    ``order_date``, ``time_taken_min`` and ``predicted_min``, which is NULL if there
    are no earlier orders with a delivery time.
    """
    dated = clean.filter(F.col("order_date").isNotNull())
    kept = ["order_id", "order_date", "time_taken_min"]
    first_day = F.date_sub(F.lit(dated.agg(F.max("order_date")).first()[0]).cast("date"), days - 1)
    latest = dated.filter(F.col("order_date") >= first_day)
    earlier = dated.filter((F.col("order_date") < first_day) & F.col("time_taken_min").isNotNull())
    n, mean, spread = earlier.agg(F.count("*"), F.avg("time_taken_min"), F.stddev_pop("time_taken_min")).first()
    if not n:
        return latest.select(*kept, F.lit(None).cast("double").alias("predicted_min"))
    means = earlier.groupBy(F.col("traffic").alias("known_traffic")).agg(F.avg("time_taken_min").alias("known_min"))
    same = F.col("traffic").eqNullSafe(F.col("known_traffic"))
    means, start = broadcast_if_small(means), F.coalesce("known_min", F.lit(mean)).alias("start_min")
    factors = _factors()
    named = [c.alias(name) for name, c in factors.items()]
    hasher = FeatureHasher(inputCols=list(factors), outputCol="features", numFeatures=FEATURES)
    learnt = hasher.transform(earlier.join(means, same, "left").select("time_taken_min", start, *named))
    penalty = PRIOR_ORDERS / n * spread  # the solver divides it by the label's spread
    ridge = LinearRegression(labelCol="rest_min", predictionCol="effects_min", solver="normal", regParam=penalty)
    model = ridge.fit(learnt.withColumn("rest_min", F.col("time_taken_min") - F.col("start_min")))
    wanted = hasher.transform(latest.join(means, same, "left").select(*kept, start, *named))
    return model.transform(wanted).select(*kept, (F.col("start_min") + F.col("effects_min")).alias("predicted_min"))
