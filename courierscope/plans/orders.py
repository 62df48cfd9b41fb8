"""Jobs over the raw order export: cleaning, its audit, profiles and reports.

Every function takes a session and the folder holding ``delivery_raw`` and
returns a DataFrame. Cleaning statistics are measured by small jobs that read
only the columns they need; the returned plans then run as one scan each.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courierscope.columns import CLEAN_SCHEMA, NUMERIC_COLUMNS, ORDER_COLUMNS
from courierscope.functions.measures import round_half_up
from courierscope.functions.text import is_missing, parse_day_month_year, to_number
from courierscope.operators import cleaning, consistency, courier_days, forecast, ordering, reports, stats, workload
from courierscope.sources import csv_files, documents, tables
from courierscope.workspace import new_work_dir

log = logging.getLogger(__name__)

RAW_TABLE = "delivery_raw"

#: Reports that take a clean order table, such as one that the cleaning job has stored.
CLEAN_REPORTS = {
    "time_by_traffic": reports.time_by_traffic,
    "time_by_weather": reports.time_by_weather,
    "time_by_city": reports.time_by_city,
    "time_by_traffic_weather": reports.time_by_traffic_weather,
    "time_by_vehicle": reports.time_by_vehicle,
    "time_by_festival_city": reports.time_by_festival_city,
    "time_by_order_hour": reports.time_by_order_hour,
    "pickup_delay_report": reports.pickup_delays,
    "courier_stats": reports.courier_stats,
    "courier_adjusted_times": reports.courier_adjusted_times,
    "delay_factor_ranking": reports.delay_factor_ranking,
    "trip_speed_report": reports.trip_speed_report,
    "delivery_batch_report": reports.batch_report,
}


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_raw_orders(spark, folder, RAW_TABLE)


def _clean(spark: SparkSession, folder: str, method: str = "exact") -> DataFrame:
    return cleaning.plan_cleaning(_raw(spark, folder), method).clean


def run_cleaning(
    spark: SparkSession, raw: DataFrame, out_path: str, method: str = "exact", report: bool = True
) -> cleaning.CleaningPlan:
    """The cleaning job: clean ``raw`` into a new version of the table at ``out_path``.

    Rows are counted while they are written. With ``report`` the row count after
    each step becomes a table of its own at ``out_path``/funnel and is logged.
    Afterwards ``plan.clean`` reads the written table, so later work starts
    from storage instead of repeating the cleaning.
    """
    plan = cleaning.plan_cleaning(raw, method)
    seen = Observation()
    counted = plan.deduplicated.observe(seen, *cleaning.last_step_counts())
    stored = tables.write_version(counted.filter(cleaning.valid_ranges()).select(ORDER_COLUMNS), out_path)
    plan.last_counts = seen.get
    plan.clean = spark.read.schema(CLEAN_SCHEMA).parquet(stored)
    if report:
        tables.write_version(spark.createDataFrame(plan.funnel(), cleaning.FUNNEL_SCHEMA).coalesce(1), f"{out_path}/funnel")
        for step_no, step, rows_after, rows_removed in plan.funnel():
            log.info("cleaning step %d %s: %d rows, %d removed", step_no, step, rows_after, rows_removed)
    return plan


def _stored_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written to a fresh work folder and read back."""
    return run_cleaning(spark, _raw(spark, folder), new_work_dir(spark, "clean_orders"), report=False).clean


def clean_delivery_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The typed clean order table, written to a fresh table and read back."""
    out = new_work_dir(spark, "clean_orders")
    return run_cleaning(spark, _raw(spark, folder), out).clean


def approx_clean_delivery_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job with fences from quantile sketches, for very large exports."""
    out = new_work_dir(spark, "clean_orders_approx")
    return run_cleaning(spark, _raw(spark, folder), out, method="approx").clean


def normalize_missing_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export with every missing-value token turned into NULL."""
    return cleaning.normalize_missing_tokens(_raw(spark, folder))


def coerce_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Order id and the nine numeric fields as DOUBLE, junk as NULL."""
    raw = _raw(spark, folder)
    order = ["courier_age", "courier_rating", "vehicle_condition", "multiple_deliveries", "time_taken_min",
             "restaurant_lat", "restaurant_lon", "delivery_lat", "delivery_lon"]
    return cleaning.coerce_numbers(raw.select("order_id", *order), order)


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order id, the date text and the parsed date."""
    raw = _raw(spark, folder)
    return raw.select("order_id", F.col("order_date").alias("order_date_text"), parse_day_month_year("order_date").alias("order_date"))


def drop_missing_multiple_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that state their number of combined deliveries, text unchanged."""
    raw = _raw(spark, folder)
    return raw.filter(~is_missing("multiple_deliveries"))


def impute_vehicle_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle condition of the kept rows, missing cells filled with the mode."""
    kept = drop_missing_multiple_deliveries(spark, folder)
    mode, _ = stats.column_mode(kept.select(to_number("vehicle_condition").alias("v")), "v")
    return kept.select("order_id", cleaning.impute_with(F.col("vehicle_condition"), mode).alias("vehicle_condition"))


def vehicle_condition_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The most common vehicle condition of the kept rows and how often it occurs."""
    kept = drop_missing_multiple_deliveries(spark, folder)
    mode, freq = stats.column_mode(kept.select(to_number("vehicle_condition").alias("v")), "v")
    return spark.createDataFrame([(mode, freq)], "mode double, frequency bigint")


def filter_age_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose age is within its interquartile fences, text unchanged."""
    rows, _ = cleaning.filter_iqr(_raw(spark, folder), to_number("courier_age"))
    return rows


def filter_iqr_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Age outliers removed, then time outliers measured on the survivors."""
    rows, _ = cleaning.filter_iqr(_raw(spark, folder), to_number("courier_age"))
    rows, _ = cleaning.filter_iqr(rows, to_number("time_taken_min"))
    return rows


def filter_valid_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with 0 < age <= 100, rating > 0 and time > 0, text unchanged."""
    raw = _raw(spark, folder)
    typed = raw.select("*", *[to_number(c).alias(f"__{c}") for c in ["courier_age", "courier_rating", "time_taken_min"]])
    rule = (F.col("__courier_age") > 0) & (F.col("__courier_age") <= 100) & (F.col("__courier_rating") > 0) & (F.col("__time_taken_min") > 0)
    return typed.filter(F.coalesce(rule, F.lit(False))).select(ORDER_COLUMNS)


def deduplicate_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct combination of the 20 raw texts."""
    raw = _raw(spark, folder)
    return cleaning.distinct_rows(raw, raw.count())


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the raw export."""
    return stats.table_shape(_raw(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per raw column that has any, with their share of rows."""
    return stats.missing_profile(_raw(spark, folder))


def missing_total_clean(spark: SparkSession, folder: str) -> DataFrame:
    """NULL cells left in the clean table."""
    return stats.missing_total(_clean(spark, folder))


def describe_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the nine numeric fields before cleaning."""
    raw = _raw(spark, folder)
    return stats.describe_columns(raw.select([to_number(c).alias(c) for c in NUMERIC_COLUMNS]), NUMERIC_COLUMNS)


def describe_clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the nine numeric fields after cleaning.

    The statistics take several passes, so the clean table is written once
    and each pass reads only its numeric columns, instead of repeating the
    deduplicating shuffle per pass.
    """
    return stats.describe_columns(_stored_clean(spark, folder), NUMERIC_COLUMNS)


def approx_describe_clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics after cleaning, quartiles from quantile sketches (over the stored clean table)."""
    return stats.describe_columns(_stored_clean(spark, folder), NUMERIC_COLUMNS, method="approx")


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and fences the cleaning uses for age and delivery time."""
    plan = cleaning.plan_cleaning(_raw(spark, folder))
    return stats.fences_frame(spark, [plan.age_fences, plan.time_fences])


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Age and time fences from quantile sketches."""
    plan = cleaning.plan_cleaning(_raw(spark, folder), method="approx")
    return stats.fences_frame(spark, [plan.age_fences, plan.time_fences])


def distinct_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct couriers after deduplication, before the range checks."""
    plan = cleaning.plan_cleaning(_raw(spark, folder))
    return stats.count_unique(plan.deduplicated, "courier_id", "distinct_couriers")


def approx_distinct_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct couriers (1% relative error)."""
    plan = cleaning.plan_cleaning(_raw(spark, folder))
    return stats.count_unique(plan.deduplicated, "courier_id", "approx_distinct_couriers", approx=True)


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max age, rating and time before the range checks."""
    plan = cleaning.plan_cleaning(_raw(spark, folder))
    return stats.value_ranges(plan.deduplicated, {"courier_age": "age", "courier_rating": "rating", "time_taken_min": "time"})


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after each cleaning step and rows each step removed."""
    plan = cleaning.plan_cleaning(_raw(spark, folder))
    return spark.createDataFrame(plan.funnel(), cleaning.FUNNEL_SCHEMA)


def retention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, clean and removed row counts and the percentage kept."""
    plan = cleaning.plan_cleaning(_raw(spark, folder))
    steps = plan.funnel()
    original, kept = steps[0][2], steps[-1][2]
    row = spark.createDataFrame([(original, kept)], "original_rows bigint, clean_rows bigint")
    return row.select(
        "original_rows",
        "clean_rows",
        (F.col("original_rows") - F.col("clean_rows")).alias("removed_rows"),
        round_half_up(F.try_divide(F.lit(100.0) * F.col("clean_rows"), F.col("original_rows"))).alias("percent_kept"),
    )


def time_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery time and orders per traffic density."""
    return reports.time_by_traffic(_clean(spark, folder))


def time_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery time and orders per weather condition."""
    return reports.time_by_weather(_clean(spark, folder))


def time_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery time and orders per city class."""
    return reports.time_by_city(_clean(spark, folder))


def time_by_traffic_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery time per observed traffic and weather pair."""
    return reports.time_by_traffic_weather(_clean(spark, folder))


def time_by_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery time and orders per vehicle type and vehicle condition."""
    return reports.time_by_vehicle(_clean(spark, folder))


def time_by_festival_city(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery time and orders with and without a festival, per city class."""
    return reports.time_by_festival_city(_clean(spark, folder))


def time_by_order_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery time and orders per hour of the order clock time, the rush hours."""
    return reports.time_by_order_hour(_clean(spark, folder))


def courier_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, mean time and mean rating per courier."""
    return reports.courier_stats(_clean(spark, folder))


def top_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 couriers with the most deliveries."""
    return reports.top_couriers(reports.courier_stats(_clean(spark, folder)), 20)


def weather_traffic_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The heatmap cells as a weather by traffic grid."""
    return reports.weather_traffic_matrix(reports.time_by_traffic_weather(_clean(spark, folder)))


def delivery_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job: write the report document and return it as read back."""
    clean = _stored_clean(spark, folder)
    out = new_work_dir(spark, "batch_report")
    documents.write_document(reports.batch_report(clean), out)
    return spark.read.schema(reports.REPORT_SCHEMA).json(out)


def preview_clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten clean orders by order id, then the other columns, NULL last."""
    clean = _clean(spark, folder)
    order = [F.col(c).asc_nulls_last() for c in ORDER_COLUMNS]
    top = ordering.preview(clean, 10, order)
    return top.select("position", "order_id", "courier_id", "courier_age", "courier_rating", "order_date",
                      "weather", "traffic", "city", "time_taken_min")


def sort_chronologically(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders numbered by order date, missing dates last."""
    clean = _stored_clean(spark, folder)
    return ordering.number_rows(clean.select("order_id", "order_date"), "order_date")


def clean_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written as headed CSV and read back with the clean schema."""
    clean = _clean(spark, folder)
    out = new_work_dir(spark, "clean_csv")
    csv_files.write_clean_csv(clean, out)
    return csv_files.read_clean_csv(spark, out)


def pickup_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes between the order and pickup clock times, per traffic density and city class."""
    return reports.pickup_delays(_clean(spark, folder))


def courier_adjusted_times(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers' mean delivery times beside those expected from their orders' traffic and weather."""
    return reports.courier_adjusted_times(_stored_clean(spark, folder))


def delay_factor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Ten factors ranked by how much of the variation in delivery time they explain."""
    return reports.delay_factor_ranking(_clean(spark, folder))


def trip_speed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Median trip distance and speed per traffic density and vehicle type."""
    return reports.trip_speed_report(_clean(spark, folder))


def predict_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery times of the latest two weeks' orders, predicted from all earlier orders."""
    return forecast.predict_latest(_stored_clean(spark, folder))


def returning_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers of one month who also deliver in another, from stored daily sketches."""
    place = new_work_dir(spark, "clean_orders")
    run_cleaning(spark, _raw(spark, folder), place, report=False)
    days = tables.read_summaries(spark, place, tables.version_parts(spark, place), "courier_days", courier_days.courier_days)
    return courier_days.returning_couriers(days)


def conflicting_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that stand for contradictory records, and the fields in which these differ."""
    return consistency.conflicting_records(_stored_clean(spark, folder))


def unify_category_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table with one spelling per category; what was replaced is stored beside it."""
    clean = _stored_clean(spark, folder)
    listed = new_work_dir(spark, "replaced_spellings")
    tables.write_table(consistency.spelling_replacements(clean), listed)
    return consistency.replace_spellings(clean, spark.read.parquet(listed))


def courier_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most orders each courier had under way at the same moment."""
    return workload.courier_peaks(_stored_clean(spark, folder))


def joint_delay_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each factor level adds to delivery time when all other factors are held equal."""
    return workload.joint_effects(_stored_clean(spark, folder))
