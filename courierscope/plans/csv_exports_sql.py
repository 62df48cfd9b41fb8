"""Reference SQL for the CSV-line jobs, written independently for DuckDB.

Each constant computes, over a view named ``order_csv_lines``, what the job of
the same name in ``courierscope.plans.csv_exports`` returns.
"""

from courierscope.columns import EXTERNAL_NAMES, ORDER_COLUMNS
from courierscope.plans.orders_sql import CLEANING_STAGES_SQL, _TOKENS

_HEADER = ",".join(EXTERNAL_NAMES.values())
_FIELD = '("(?:[^"]|"")*"|[^,"][^,]*|)'

CSV_STAGES_SQL = f"""
WITH verdict AS (
  SELECT DISTINCT file_name, regexp_replace(line, '^' || chr(65279), '') = '{_HEADER}' AS accepted
  FROM order_csv_lines WHERE line_no = 1
),
joined AS (
  SELECT l.file_name, l.line_no, l.line, coalesce(v.accepted, false) AS accepted, ',' || l.line AS p
  FROM order_csv_lines l LEFT JOIN verdict v ON v.file_name = l.file_name
),
split AS (
  SELECT *, CASE WHEN regexp_matches(p, '^(?:,{_FIELD})+$') THEN regexp_extract_all(p, ',{_FIELD}', 1) END AS raw_fields
  FROM joined
),
classified AS (
  SELECT file_name, line_no, line,
    CASE WHEN NOT accepted THEN 'bad_header'
         WHEN line_no = 1 THEN 'header'
         WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
         WHEN raw_fields IS NULL AND regexp_matches(p, '^(?:,{_FIELD})*,"(?:[^"]|"")*$') THEN 'bad_quote'
         WHEN raw_fields IS NULL OR len(raw_fields) <> 20 THEN 'field_count'
         ELSE 'order' END AS kind,
    list_transform(raw_fields, lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END) AS fields
  FROM split
),
csv_rows AS (
  SELECT file_name, line_no,
    {", ".join(f"CASE WHEN fields[{i + 1}] IN {_TOKENS} THEN NULL ELSE fields[{i + 1}] END AS {c}" for i, c in enumerate(ORDER_COLUMNS))}
  FROM classified WHERE kind = 'order'
)
"""

INGEST_ORDER_CSV_SQL = CSV_STAGES_SQL + "SELECT * FROM csv_rows"

MALFORMED_CSV_LINES_SQL = CSV_STAGES_SQL + (
    "SELECT file_name, line_no, line, kind AS reason FROM classified "
    "WHERE kind IN ('bad_header', 'field_count', 'bad_quote')"
)

CLEAN_ORDERS_FROM_CSV_FILES_SQL = (
    CSV_STAGES_SQL
    + ", "
    + CLEANING_STAGES_SQL.strip()[len("WITH "):].replace("FROM delivery_raw", "FROM csv_rows")
    + "\nSELECT * FROM clean"
)
