"""Reference SQL for the topic jobs, written independently for DuckDB.

Each constant computes, over a view named ``order_messages``, what the job of
the same name in ``courierscope.plans.messages`` returns.
"""

from courierscope.columns import EXTERNAL_NAMES, ORDER_COLUMNS
from courierscope.plans.orders_sql import _round

_STRING = {"order_id", "courier_id", "courier_age", "order_date", "time_ordered", "time_picked", "weather",
           "traffic", "order_type", "vehicle_type", "festival", "city"}
_INT = {"vehicle_condition"}


def _field(c: str) -> str:
    path = '\'$."' + EXTERNAL_NAMES[c] + '"\''
    kind = f"json_type(s, {path})"
    if c in _STRING:
        return (
            f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(s, {path}) "
            f"WHEN {kind} IS NULL OR {kind} = 'NULL' THEN NULL "
            f"ELSE CAST(json_extract(s, {path}) AS VARCHAR) END AS {c}"
        )
    if c in _INT:
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, {path}) AS INTEGER) END AS {c}"
    return (
        f"CASE WHEN {kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN TRY_CAST(json_extract(s, {path}) AS DOUBLE) END AS {c}"
    )


_KNOWN = "[" + ", ".join("'" + n + "'" for n in EXTERNAL_NAMES.values()) + "]"

# Records with their payload text and decoding outcome.
MESSAGE_STAGES_SQL = f"""
WITH raw AS (
  SELECT "partition", "offset", "timestamp", value, decode(value) AS s FROM order_messages
),
judged AS (
  SELECT *,
    CASE WHEN s IS NULL OR NOT json_valid(s) THEN 'malformed'
         WHEN json_type(s) <> 'OBJECT' THEN 'malformed'
         WHEN len(list_intersect(json_keys(s), {_KNOWN})) > 0 THEN 'valid'
         ELSE 'no_known_fields' END AS outcome
  FROM raw
),
decoded AS (
  SELECT "partition", "offset",
    {", ".join(_field(c) for c in ORDER_COLUMNS)}
  FROM (SELECT "partition", "offset", CASE WHEN outcome = 'malformed' THEN NULL ELSE s END AS s FROM judged)
)
"""

DECODE_ORDER_MESSAGES_SQL = MESSAGE_STAGES_SQL + "SELECT * FROM decoded"

MESSAGE_DECODE_AUDIT_SQL = MESSAGE_STAGES_SQL + "SELECT outcome, count(*) AS messages FROM judged GROUP BY outcome"

RESENT_MESSAGE_REPORT_SQL = MESSAGE_STAGES_SQL + """
SELECT s AS value, count(*) AS copies, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM judged WHERE outcome = 'valid' GROUP BY value, s HAVING count(*) >= 2
"""

MESSAGE_MISSING_PROFILE_SQL = MESSAGE_STAGES_SQL + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_percent FROM decoded"
    for c in ORDER_COLUMNS
) + "\n) WHERE missing_count > 0"

MESSAGE_KPIS_SQL = MESSAGE_STAGES_SQL + (
    f"SELECT count(*) AS total_orders, {_round('avg(time_taken_min)')} AS avg_delivery_time FROM decoded"
)

MESSAGE_CITY_COUNTS_SQL = MESSAGE_STAGES_SQL + "SELECT city, count(*) AS order_count FROM decoded GROUP BY city"

MESSAGE_TRAFFIC_KPIS_SQL = MESSAGE_STAGES_SQL + (
    f"SELECT traffic, count(*) AS order_count, {_round('avg(time_taken_min)')} AS avg_time FROM decoded GROUP BY traffic"
)
