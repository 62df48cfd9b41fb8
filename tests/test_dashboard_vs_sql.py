"""History and snapshot jobs against their independent DuckDB statements."""

import pytest

from courierscope.plans import dashboard, dashboard_sql
from tests.compare import assert_same, duck

JOBS = [
    "read_kpi_history",
    "dashboard_kpi_trend",
    "history_line_audit",
    "latest_snapshot_per_run",
    "snapshot_city_rows",
    "snapshot_traffic_rows",
    "fill_snapshot_defaults",
    "traffic_color_codes",
    "snapshot_history_coverage",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    sql = getattr(dashboard_sql, name.upper() + "_SQL")
    assert_same(getattr(dashboard, name)(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_odd(spark, odd_dir, name):
    sql = getattr(dashboard_sql, name.upper() + "_SQL")
    assert_same(getattr(dashboard, name)(spark, odd_dir), duck(odd_dir), sql)
