"""Contradictions and spelling variants in the clean order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierscope.columns import ORDER_COLUMNS
from courierscope.functions.text import is_missing
from courierscope.operators.lookups import broadcast_if_small

CATEGORIES = ["weather", "traffic", "order_type", "vehicle_type", "festival", "city"]


def conflicting_records(clean: DataFrame) -> DataFrame:
    """Order ids that several different rows share, and the columns in which these rows differ.

    Ids are counted first, so that only rows of shared ids are compared. A NULL differs from any value.
    """
    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    shared = clean.filter("order_id is not null").groupBy("order_id").count().filter("count > 1").select("order_id")
    differs = lambda c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
    return clean.join(shared, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in others])).alias("differing_columns"),
        F.min("time_taken_min").alias("min_time_taken_min"),
        F.max("time_taken_min").alias("max_time_taken_min"),
    )


def spelling_replacements(clean: DataFrame) -> DataFrame:
    """Category texts to be replaced: ``column``, ``spelling``, ``replacement`` and ``orders``.

    Texts that are equal but for case and outer white space are one category. It takes its most
    frequent spelling, on a tie the smallest. A missing-value token behind white space becomes NULL.
    """
    texts = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in CATEGORIES])).alias("t")
    counts = clean.select(texts).select("t.*").filter("spelling is not null").groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("orders"))
    trimmed = counts.withColumn("text", F.btrim("spelling", F.lit(" \t\r\n")))
    trimmed = trimmed.withColumn("text", F.when(~is_missing("text"), F.col("text"))).withColumn("folded", F.lower(F.upper("text")))
    by_text = trimmed.filter("text is not null").groupBy("column", "folded", "text").agg(F.sum("orders").alias("n"))
    chosen = by_text.groupBy("column", "folded").agg(F.min_by("text", F.struct(-F.col("n"), "text")).alias("replacement"))
    replaced = trimmed.join(chosen, ["column", "folded"], "left").filter(~F.col("spelling").eqNullSafe(F.col("replacement")))
    return replaced.select("column", "spelling", "replacement", "orders")


def replace_spellings(clean: DataFrame, replacements: DataFrame) -> DataFrame:
    """``clean`` with the texts of ``spelling_replacements`` replaced; all other cells and all rows stay."""
    result = clean
    for c in CATEGORIES:
        own = replacements.filter(F.col("column") == c).select(F.col("spelling").alias(c), F.col("replacement").alias("__new"), F.lit(True).alias("__found"))
        joined = result.join(broadcast_if_small(own), c, "left")
        result = joined.withColumn(c, F.when(F.col("__found"), F.col("__new")).otherwise(F.col(c))).drop("__new", "__found")
    return result.select(clean.columns)
