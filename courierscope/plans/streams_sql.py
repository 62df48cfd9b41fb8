"""Reference SQL for the stream jobs whose final result does not depend on batch splits.

Written independently for DuckDB over a view named ``order_messages``. The
per-batch history and snapshots depend on where the engine cuts batches, so
they are checked by their laws in the tests instead.
"""

from courierscope.plans.messages_sql import (
    DECODE_ORDER_MESSAGES_SQL,
    MESSAGE_STAGES_SQL,
    MESSAGE_TRAFFIC_KPIS_SQL,
)
from courierscope.plans.orders_sql import _round

STREAM_CUMULATIVE_KPIS_SQL = MESSAGE_TRAFFIC_KPIS_SQL

STREAM_DECODED_ORDERS_SINK_SQL = DECODE_ORDER_MESSAGES_SQL

STREAM_WINDOWED_KPIS_SQL = MESSAGE_STAGES_SQL + f""",
timed AS (
  SELECT r."timestamp" AS ts, d.time_taken_min
  FROM raw r JOIN decoded d ON d."partition" = r."partition" AND d."offset" = r."offset"
),
bucketed AS (
  SELECT to_timestamp(floor(epoch(ts) / 600) * 600) AS start, time_taken_min FROM timed
)
SELECT CAST(timezone('UTC', start) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', start) AS TIMESTAMP) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS total_orders, {_round('avg(time_taken_min)')} AS avg_delivery_time
FROM bucketed GROUP BY start
"""
