"""Topic jobs against their independent DuckDB statements."""

import pytest

from courierscope.plans import messages, messages_sql
from tests.compare import assert_same, duck

JOBS = [
    "decode_order_messages",
    "message_decode_audit",
    "resent_message_report",
    "message_missing_profile",
    "message_kpis",
    "message_city_counts",
    "message_traffic_kpis",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, mid_dir, name):
    sql = getattr(messages_sql, name.upper() + "_SQL")
    assert_same(getattr(messages, name)(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_odd(spark, odd_dir, name):
    sql = getattr(messages_sql, name.upper() + "_SQL")
    assert_same(getattr(messages, name)(spark, odd_dir), duck(odd_dir), sql)
