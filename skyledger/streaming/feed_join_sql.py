"""DuckDB reference query for the air-quality and weather join, used in tests to verify the streaming job."""

from skyledger.plans.air.events_sql import READINGS
from skyledger.plans.weather.landing_sql import OBSERVATIONS

FEED_PAIRS = f"""
SELECT event_id, snapshot_id, location_id, timestamp_utc, polled_at, us_aqi, pm2_5, temperature_2m, wind_speed_10m
FROM ({READINGS}) JOIN ({OBSERVATIONS}) USING (latitude, longitude)
WHERE polled_at BETWEEN timestamp_utc - INTERVAL 1 HOUR AND timestamp_utc
"""
