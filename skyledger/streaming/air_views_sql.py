"""DuckDB reference queries for the final state of the live views, used in tests to verify the streaming jobs."""

from skyledger.plans.air.events_sql import (
    IS_VALID,
    PARSED_MESSAGES,
    READINGS,
    floor_timestamp,
)
from skyledger.schemas import AIR_EVENT

WINDOW_TREND = f"""
SELECT city, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(us_aqi) AS avg_aqi, max(us_aqi) AS max_aqi, avg(pm2_5) AS avg_pm2_5
FROM (SELECT *, {floor_timestamp("timestamp_utc", 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM ({READINGS}))
GROUP BY city, window_start
"""

LIVE_BOARD = f"""
SELECT city, latitude, longitude, event_id, timestamp_utc, us_aqi, pm2_5,
       count(*) OVER site AS readings, max(us_aqi) OVER site AS peak_aqi
FROM ({READINGS}) WINDOW site AS (PARTITION BY city, latitude, longitude)
QUALIFY row_number() OVER (site ORDER BY timestamp_utc DESC, event_id) = 1
"""

FEED_SESSIONS = f"""
SELECT city, min(timestamp_utc) AS session_start, max(timestamp_utc) AS session_end, count(*) AS readings,
       avg(us_aqi) AS avg_aqi
FROM (SELECT *, count(*) FILTER (timestamp_utc > earlier + INTERVAL 2 HOUR)
                OVER (PARTITION BY city ORDER BY timestamp_utc) AS breaks
      FROM (SELECT *, lag(timestamp_utc) OVER (PARTITION BY city ORDER BY timestamp_utc) AS earlier FROM ({READINGS})))
GROUP BY city, breaks
"""

MESSAGE_QUALITY = f"""
SELECT hour_start, messages, unreadable, messages - unreadable - valid AS invalid, valid, delayed,
       20 * (messages - valid) > messages AS alert
FROM (SELECT {floor_timestamp("enqueued_at", 3600)} AS hour_start, count(*) AS messages,
             count(*) FILTER ({" AND ".join(f"{name} IS NULL" for name in AIR_EVENT)}) AS unreadable,
             count(*) FILTER ({IS_VALID}) AS valid,
             count(*) FILTER ({IS_VALID} AND enqueued_at > timestamp_utc + INTERVAL 24 HOUR) AS delayed
      FROM ({PARSED_MESSAGES}) GROUP BY hour_start)
"""
