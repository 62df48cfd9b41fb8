"""Reference SQL for the history and snapshot jobs, written independently for DuckDB.

Each constant computes, over views ``kpi_history_lines``, ``snapshot_files`` and
``level_colors``, what the job of the same name in
``courierscope.plans.dashboard`` returns.
"""


def _long(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({doc}, '{path}') AS BIGINT) END"


def _double(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN TRY_CAST(json_extract({doc}, '{path}') AS DOUBLE) END"
    )


def _text(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
        f"WHEN json_type({doc}, '{path}') IS NULL OR json_type({doc}, '{path}') = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract({doc}, '{path}') AS VARCHAR) END"
    )


_OBJECT = "(CASE WHEN json_valid({0}) THEN json_type({0}) = 'OBJECT' ELSE false END)"

HISTORY_STAGES_SQL = f"""
WITH parsed AS (
  SELECT file_name, line_no,
         {_long('doc', '$.batch_id')} AS batch_id,
         {_long('doc', '$.total_orders')} AS total_orders,
         {_double('doc', '$.avg_delivery_time')} AS avg_delivery_time
  FROM (SELECT file_name, line_no, CASE WHEN {_OBJECT.format('line')} THEN line END AS doc FROM kpi_history_lines)
  WHERE doc IS NOT NULL
),
trend AS (
  SELECT regexp_extract(file_name, 'history/([^/]*)/', 1) AS run_id, file_name, batch_id,
         arg_max(total_orders, line_no) AS total_orders, arg_max(avg_delivery_time, line_no) AS avg_delivery_time
  FROM parsed WHERE batch_id IS NOT NULL GROUP BY file_name, batch_id
)
"""

READ_KPI_HISTORY_SQL = HISTORY_STAGES_SQL + "SELECT * FROM parsed"

DASHBOARD_KPI_TREND_SQL = HISTORY_STAGES_SQL + "SELECT * FROM trend"

HISTORY_LINE_AUDIT_SQL = HISTORY_STAGES_SQL + f""",
per_file AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS blank_lines,
         count(*) FILTER (WHERE NOT regexp_matches(line, '^\\s*$') AND NOT {_OBJECT.format('line')}) AS unparsable_lines
  FROM kpi_history_lines GROUP BY file_name
),
per_batch AS (SELECT file_name, batch_id, count(*) AS n FROM parsed WHERE batch_id IS NOT NULL GROUP BY ALL)
SELECT f.file_name, f.lines, f.blank_lines, f.unparsable_lines,
       CAST((SELECT count(*) FROM per_batch b WHERE b.file_name = f.file_name) AS BIGINT) AS batches,
       CAST((SELECT count(*) FROM per_batch b WHERE b.file_name = f.file_name AND n >= 2) AS BIGINT) AS repeated_batches
FROM per_file f
"""

SNAPSHOT_STAGES_SQL = f"""
WITH snaps AS (
  SELECT * FROM (
    SELECT path, run_id, batch_id, modified, CASE WHEN {_OBJECT.format('body')} THEN body END AS body FROM snapshot_files
  ) WHERE body IS NOT NULL
),
city AS (
  SELECT run_id, batch_id, unnest(json_extract(body, '$.by_city[*]')) AS e FROM snaps
),
traffic AS (
  SELECT run_id, batch_id, unnest(json_extract(body, '$.by_traffic[*]')) AS e FROM snaps
),
shown AS (
  SELECT run_id, batch_id,
         coalesce({_long('body', '$.total_orders')}, 0) AS total_orders,
         {_double('body', '$.avg_delivery_time')} AS avg_delivery_time,
         CAST(coalesce(json_array_length(json_extract(body, '$.by_city')), 0) AS INTEGER) AS city_groups,
         CAST(coalesce(json_array_length(json_extract(body, '$.by_traffic')), 0) AS INTEGER) AS traffic_groups
  FROM snaps
)
"""

LATEST_SNAPSHOT_PER_RUN_SQL = SNAPSHOT_STAGES_SQL + f"""
SELECT run_id, batch_id, path, total_orders, avg_delivery_time FROM (
  SELECT run_id, batch_id, path,
         {_long('body', '$.total_orders')} AS total_orders,
         {_double('body', '$.avg_delivery_time')} AS avg_delivery_time,
         row_number() OVER (PARTITION BY run_id ORDER BY batch_id DESC, modified DESC, path DESC) AS r
  FROM snaps
) WHERE r = 1
"""

SNAPSHOT_CITY_ROWS_SQL = SNAPSHOT_STAGES_SQL + (
    f"SELECT run_id, batch_id, {_text('e', '$.City')} AS city, {_long('e', '$.order_count')} AS order_count FROM city"
)

SNAPSHOT_TRAFFIC_ROWS_SQL = SNAPSHOT_STAGES_SQL + (
    f"SELECT run_id, batch_id, {_text('e', '$.Road_traffic_density')} AS traffic, "
    f"{_long('e', '$.order_count')} AS order_count, {_double('e', '$.avg_time')} AS avg_time FROM traffic"
)

FILL_SNAPSHOT_DEFAULTS_SQL = SNAPSHOT_STAGES_SQL + "SELECT * FROM shown"

TRAFFIC_COLOR_CODES_SQL = SNAPSHOT_STAGES_SQL + f"""
SELECT t.run_id, t.batch_id, t.traffic, coalesce(c.color, '#95a5a6') AS color
FROM (SELECT run_id, batch_id, {_text('e', '$.Road_traffic_density')} AS traffic FROM traffic) t
LEFT JOIN (SELECT DISTINCT level, color FROM level_colors WHERE kind = 'traffic') c ON c.level = t.traffic
"""

SNAPSHOT_HISTORY_COVERAGE_SQL = (
    HISTORY_STAGES_SQL
    + ", "
    + SNAPSHOT_STAGES_SQL.strip()[len("WITH "):]
    + """,
runs AS (SELECT run_id FROM trend UNION SELECT run_id FROM shown),
matched AS (
  SELECT t.run_id, t.batch_id, s.batch_id AS s_batch,
         (t.total_orders IS DISTINCT FROM s.total_orders OR t.avg_delivery_time IS DISTINCT FROM s.avg_delivery_time) AS differs
  FROM trend t LEFT JOIN shown s ON s.run_id = t.run_id AND s.batch_id = t.batch_id
)
SELECT r.run_id,
  CAST((SELECT count(*) FROM trend t WHERE t.run_id = r.run_id) AS BIGINT) AS history_batches,
  CAST((SELECT count(*) FROM shown s WHERE s.run_id = r.run_id) AS BIGINT) AS complete_snapshots,
  CAST((SELECT count(*) FROM matched m WHERE m.run_id = r.run_id AND m.s_batch IS NULL) AS BIGINT) AS missing_snapshots,
  CAST((SELECT count(*) FROM matched m WHERE m.run_id = r.run_id AND m.s_batch IS NOT NULL AND m.differs) AS BIGINT) AS mismatched_batches
FROM runs r
"""
)
