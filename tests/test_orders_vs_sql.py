"""Every order-table job against its independent DuckDB statement, on two data sets."""

import pytest

from courierscope.plans import orders, orders_sql
from tests.compare import assert_same, duck

JOBS = [
    "clean_delivery_orders",
    "normalize_missing_tokens",
    "coerce_order_numbers",
    "parse_order_dates",
    "drop_missing_multiple_deliveries",
    "impute_vehicle_condition",
    "vehicle_condition_mode",
    "filter_age_iqr",
    "filter_iqr_chain",
    "filter_valid_ranges",
    "deduplicate_raw_orders",
    "table_shape",
    "missing_profile",
    "missing_total_clean",
    "describe_raw_columns",
    "describe_clean_columns",
    "iqr_fences",
    "distinct_couriers",
    "value_ranges",
    "cleaning_funnel",
    "retention_summary",
    "time_by_traffic",
    "time_by_weather",
    "time_by_city",
    "time_by_traffic_weather",
    "time_by_vehicle",
    "time_by_festival_city",
    "time_by_order_hour",
    "courier_stats",
    "courier_adjusted_times",
    "delay_factor_ranking",
    "top_couriers",
    "weather_traffic_matrix",
    "preview_clean_orders",
    "clean_csv_round_trip",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_small(spark, small_dir, name):
    sql = getattr(orders_sql, name.upper() + "_SQL")
    assert_same(getattr(orders, name)(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_odd(spark, odd_dir, name):
    sql = getattr(orders_sql, name.upper() + "_SQL")
    assert_same(getattr(orders, name)(spark, odd_dir), duck(odd_dir), sql)
