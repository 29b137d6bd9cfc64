"""DuckDB statement of Silver after a replay. Tests compare the job with it."""

from skyledger.plans.air.events_sql import EVENTS, MESSAGE_EVENTS

_OUTPUT_COLUMNS = (
    "event_id, city, timestamp_utc, us_aqi, aqi_category, pm2_5, pm10, source"
)

SILVER_AFTER_REPLAY = f"""
WITH stored AS ({EVENTS})
SELECT {_OUTPUT_COLUMNS}, false AS inserted FROM stored
UNION ALL
SELECT {_OUTPUT_COLUMNS}, true FROM ({MESSAGE_EVENTS}) ANTI JOIN stored USING (event_id)
"""
