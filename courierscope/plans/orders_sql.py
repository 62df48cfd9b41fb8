"""Reference SQL for the order-table jobs, written independently for DuckDB.

Each constant computes, over a view named ``delivery_raw``, what the job of
the same name in ``courierscope.plans.orders`` returns. Tests run both and
compare. The statements spell the cleaning recipe out step by step as common
table expressions, so they share nothing with the Spark code but the rules.
"""

from courierscope.columns import NUMERIC_COLUMNS, ORDER_COLUMNS
from courierscope.functions.text import MISSING_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def _num(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({trimmed}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({trimmed} AS DOUBLE) END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"
    )


def _round(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), 2) AS DOUBLE)"


_NORM_COLS = ",\n    ".join(f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" for c in ORDER_COLUMNS)


def _typed_col(c: str) -> str:
    if c == "vehicle_condition":
        return f"CASE WHEN {c} IS NULL THEN (SELECT mode FROM vc_mode) ELSE {_num(c)} END AS {c}"
    if c in NUMERIC_COLUMNS:
        return f"{_num(c)} AS {c}"
    if c == "order_date":
        return f"{_date(c)} AS {c}"
    return c


_TYPED_COLS = ",\n    ".join(_typed_col(c) for c in ORDER_COLUMNS)

_FENCE = "BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"

# The cleaning recipe as named stages; every query below selects from one.
CLEANING_STAGES_SQL = f"""
WITH norm AS (
  SELECT
    {_NORM_COLS}
  FROM delivery_raw
),
kept AS (SELECT * FROM norm WHERE multiple_deliveries IS NOT NULL),
vc_values AS (SELECT {_num('vehicle_condition')} AS v FROM kept),
vc_mode AS (
  SELECT v AS mode, count(*) AS frequency FROM vc_values WHERE v IS NOT NULL
  GROUP BY v ORDER BY frequency DESC, v LIMIT 1
),
typed AS (
  SELECT
    {_TYPED_COLS}
  FROM kept
),
age_q AS (
  SELECT quantile_cont(courier_age, 0.25) AS q1, quantile_cont(courier_age, 0.75) AS q3 FROM typed
),
age_ok AS (SELECT typed.* FROM typed, age_q WHERE typed.courier_age {_FENCE}),
time_q AS (
  SELECT quantile_cont(time_taken_min, 0.25) AS q1, quantile_cont(time_taken_min, 0.75) AS q3 FROM age_ok
),
time_ok AS (SELECT age_ok.* FROM age_ok, time_q WHERE age_ok.time_taken_min {_FENCE}),
dedup AS (SELECT DISTINCT * FROM time_ok),
clean AS (
  SELECT * FROM dedup
  WHERE courier_age > 0 AND courier_age <= 100 AND courier_rating > 0 AND time_taken_min > 0
)
"""

CLEAN_DELIVERY_ORDERS_SQL = CLEANING_STAGES_SQL + "SELECT * FROM clean"

NORMALIZE_MISSING_TOKENS_SQL = CLEANING_STAGES_SQL + "SELECT * FROM norm"

_COERCE_ORDER = ["courier_age", "courier_rating", "vehicle_condition", "multiple_deliveries", "time_taken_min",
                 "restaurant_lat", "restaurant_lon", "delivery_lat", "delivery_lon"]

COERCE_ORDER_NUMBERS_SQL = "SELECT order_id, " + ", ".join(f"{_num(c)} AS {c}" for c in _COERCE_ORDER) + " FROM delivery_raw"

PARSE_ORDER_DATES_SQL = f"SELECT order_id, order_date AS order_date_text, {_date('order_date')} AS order_date FROM delivery_raw"

DROP_MISSING_MULTIPLE_DELIVERIES_SQL = (
    f"SELECT * FROM delivery_raw WHERE multiple_deliveries IS NOT NULL AND multiple_deliveries NOT IN {_TOKENS}"
)

IMPUTE_VEHICLE_CONDITION_SQL = CLEANING_STAGES_SQL + "SELECT order_id, vehicle_condition FROM typed"

VEHICLE_CONDITION_MODE_SQL = CLEANING_STAGES_SQL + """
SELECT mode, frequency FROM vc_mode
UNION ALL
SELECT CAST(NULL AS DOUBLE), CAST(0 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM vc_mode)
"""

_RAW_AGE_FENCES = f"""
WITH a AS (SELECT *, {_num('courier_age')} AS __age FROM delivery_raw),
aq AS (SELECT quantile_cont(__age, 0.25) AS q1, quantile_cont(__age, 0.75) AS q3 FROM a),
a_ok AS (SELECT a.* FROM a, aq WHERE __age {_FENCE})
"""

_RAW_COLS = ", ".join(ORDER_COLUMNS)

FILTER_AGE_IQR_SQL = _RAW_AGE_FENCES + f"SELECT {_RAW_COLS} FROM a_ok"

FILTER_IQR_CHAIN_SQL = _RAW_AGE_FENCES + f""",
t AS (SELECT *, {_num('time_taken_min')} AS __time FROM a_ok),
tq AS (SELECT quantile_cont(__time, 0.25) AS q1, quantile_cont(__time, 0.75) AS q3 FROM t)
SELECT {_RAW_COLS} FROM t, tq WHERE __time {_FENCE}
"""

FILTER_VALID_RANGES_SQL = f"""
SELECT {_RAW_COLS} FROM delivery_raw
WHERE {_num('courier_age')} > 0 AND {_num('courier_age')} <= 100
  AND {_num('courier_rating')} > 0 AND {_num('time_taken_min')} > 0
"""

DEDUPLICATE_RAW_ORDERS_SQL = "SELECT DISTINCT * FROM delivery_raw"

TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(20 AS INTEGER) AS column_count FROM delivery_raw"

MISSING_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS}) AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS}) / count(*) AS missing_percent FROM delivery_raw"
    for c in ORDER_COLUMNS
) + "\n) WHERE missing_count > 0"

MISSING_TOTAL_CLEAN_SQL = CLEANING_STAGES_SQL + "SELECT CAST(" + " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)" for c in ORDER_COLUMNS
) + " AS BIGINT) AS missing_cells FROM clean"


def _describe(source: str, prefix: str = "") -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        v = c if not prefix else _num(c)
        parts.append(
            f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_RAW_COLUMNS_SQL = _describe("delivery_raw", prefix="raw")

DESCRIBE_CLEAN_COLUMNS_SQL = CLEANING_STAGES_SQL + _describe("clean")

IQR_FENCES_SQL = CLEANING_STAGES_SQL + f"""
SELECT 'courier_age' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM age_q
UNION ALL
SELECT 'time_taken_min', q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1) FROM time_q
"""

DISTINCT_COURIERS_SQL = CLEANING_STAGES_SQL + "SELECT count(DISTINCT courier_id) AS distinct_couriers FROM dedup"

VALUE_RANGES_SQL = CLEANING_STAGES_SQL + """
SELECT min(courier_age) AS min_age, max(courier_age) AS max_age,
       min(courier_rating) AS min_rating, max(courier_rating) AS max_rating,
       min(time_taken_min) AS min_time, max(time_taken_min) AS max_time
FROM dedup
"""

CLEANING_FUNNEL_SQL = CLEANING_STAGES_SQL + """,
counts AS (
  SELECT 0 AS step_no, 'raw' AS step, (SELECT count(*) FROM norm) AS rows_after
  UNION ALL SELECT 1, 'missing_dropped', (SELECT count(*) FROM kept)
  UNION ALL SELECT 2, 'age_filtered', (SELECT count(*) FROM age_ok)
  UNION ALL SELECT 3, 'time_filtered', (SELECT count(*) FROM time_ok)
  UNION ALL SELECT 4, 'deduplicated', (SELECT count(*) FROM dedup)
  UNION ALL SELECT 5, 'validated', (SELECT count(*) FROM clean)
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, rows_after,
       CAST(coalesce(lag(rows_after) OVER (ORDER BY step_no) - rows_after, 0) AS BIGINT) AS rows_removed
FROM counts
"""

RETENTION_SUMMARY_SQL = CLEANING_STAGES_SQL + f"""
SELECT o AS original_rows, c AS clean_rows, o - c AS removed_rows,
       CASE WHEN o > 0 THEN {_round('100.0 * c / o')} END AS percent_kept
FROM (SELECT (SELECT count(*) FROM norm) AS o, (SELECT count(*) FROM clean) AS c)
"""


def _time_by(key: str) -> str:
    return CLEANING_STAGES_SQL + (
        f"SELECT {key}, {_round('avg(time_taken_min)')} AS avg_delivery_time_min, count(*) AS total_orders "
        f"FROM clean GROUP BY {key}"
    )


TIME_BY_TRAFFIC_SQL = _time_by("traffic")
TIME_BY_WEATHER_SQL = _time_by("weather")
TIME_BY_CITY_SQL = _time_by("city")



def _time_by_keys(keys: str, source: str = "clean") -> str:
    return CLEANING_STAGES_SQL + (
        f"SELECT {keys}, {_round('avg(time_taken_min)')} AS avg_delivery_time_min, count(*) AS total_orders "
        f"FROM {source} GROUP BY {keys}"
    )


TIME_BY_VEHICLE_SQL = _time_by_keys("vehicle_type, vehicle_condition")
TIME_BY_FESTIVAL_CITY_SQL = _time_by_keys("festival, city")

# Hour of a clock-time text, or of a fraction of a day rounded to the minute.
_CLOCK = "'^\\s*([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9](\\.[0-9]+)?)?\\s*$'"
_FRACTION = _num("time_ordered")
_ORDER_HOUR = (
    f"CASE WHEN regexp_matches(time_ordered, {_CLOCK}) "
    f"THEN CAST(regexp_extract(time_ordered, {_CLOCK}, 1) AS INTEGER) "
    f"WHEN {_FRACTION} >= 0 AND {_FRACTION} < 1 AND round({_FRACTION} * 1440) < 1440 "
    f"THEN CAST(floor(round({_FRACTION} * 1440) / 60) AS INTEGER) END"
)
TIME_BY_ORDER_HOUR_SQL = _time_by_keys(
    "order_hour", f"(SELECT {_ORDER_HOUR} AS order_hour, time_taken_min FROM clean) AS hours"
)

TIME_BY_TRAFFIC_WEATHER_SQL = CLEANING_STAGES_SQL + (
    f"SELECT traffic, weather, {_round('avg(time_taken_min)')} AS avg_delivery_time_min FROM clean GROUP BY traffic, weather"
)

_COURIER_STATS = (
    f"SELECT courier_id, count(*) AS total_deliveries, {_round('avg(time_taken_min)')} AS avg_delivery_time_min, "
    f"{_round('avg(courier_rating)')} AS avg_rating FROM clean GROUP BY courier_id"
)

COURIER_STATS_SQL = CLEANING_STAGES_SQL + _COURIER_STATS

TOP_COURIERS_SQL = CLEANING_STAGES_SQL + f""",
stats AS ({_COURIER_STATS}),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_deliveries DESC, courier_id ASC NULLS FIRST) AS INTEGER) AS rank, *
  FROM stats
)
SELECT rank, courier_id, total_deliveries, avg_delivery_time_min, avg_rating FROM ranked WHERE rank <= 20
"""

WEATHER_TRAFFIC_MATRIX_SQL = CLEANING_STAGES_SQL + f""",
cells AS (
  SELECT traffic, weather, {_round('avg(time_taken_min)')} AS t FROM clean GROUP BY traffic, weather
)
SELECT weather,
  max(t) FILTER (WHERE traffic = 'Low') AS "Low",
  max(t) FILTER (WHERE traffic = 'Medium') AS "Medium",
  max(t) FILTER (WHERE traffic = 'High') AS "High",
  max(t) FILTER (WHERE traffic = 'Jam') AS "Jam",
  max(t) FILTER (WHERE traffic IS NULL) AS "null"
FROM cells GROUP BY weather
"""

_PREVIEW_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ORDER_COLUMNS)

PREVIEW_CLEAN_ORDERS_SQL = CLEANING_STAGES_SQL + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS position,
         order_id, courier_id, courier_age, courier_rating, order_date, weather, traffic, city, time_taken_min
  FROM clean
) WHERE position <= 10
"""

CLEAN_CSV_ROUND_TRIP_SQL = CLEAN_DELIVERY_ORDERS_SQL

COURIER_ADJUSTED_TIMES_SQL = CLEANING_STAGES_SQL + f""",
timed AS (SELECT *, avg(time_taken_min) OVER (PARTITION BY traffic, weather) AS expected FROM clean)
SELECT courier_id, count(*) AS total_deliveries, {_round('avg(time_taken_min)')} AS avg_delivery_time_min,
  {_round('avg(expected)')} AS expected_time_min
FROM timed GROUP BY courier_id
"""

_FACTORS = ["traffic", "weather", "city", "festival", "vehicle_condition", "vehicle_type", "order_type",
            "multiple_deliveries", "courier_age", "courier_rating"]
_FACTOR_SHARES = " UNION ALL ".join(
    f"SELECT '{f}' AS factor, count(*) AS levels, sum(n * (m - mean) ** 2) / any_value(total) * 100 AS pct "
    f"FROM (SELECT {f}, count(*) AS n, avg(time_taken_min) AS m FROM clean GROUP BY {f}), whole"
    for f in _FACTORS
)

DELAY_FACTOR_RANKING_SQL = CLEANING_STAGES_SQL + f""",
whole AS (SELECT avg(time_taken_min) AS mean, var_pop(time_taken_min) * count(*) AS total FROM clean),
shares AS (SELECT factor, levels, {_round('pct')} AS explained_pct FROM ({_FACTOR_SHARES}))
SELECT CAST(row_number() OVER (ORDER BY explained_pct DESC NULLS LAST, factor) AS INTEGER) AS rank, factor, levels, explained_pct
FROM shares
"""
