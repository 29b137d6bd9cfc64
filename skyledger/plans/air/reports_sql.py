"""DuckDB statements of the air-quality panels. Tests compare the jobs with them."""

from skyledger.plans.air.events_sql import READINGS, floor_timestamp

CITY_METRICS = """
city, count(*) AS readings, round(avg(us_aqi), 2) AS avg_aqi, round(max(us_aqi), 2) AS max_aqi,
round(avg(pm2_5), 2) AS avg_pm2_5, round(avg(pm10), 2) AS avg_pm10
"""

CITY_SUMMARY = (
    f"SELECT {CITY_METRICS} FROM ({READINGS}) GROUP BY city ORDER BY avg_aqi DESC, city"
)

CATEGORY_DISTRIBUTION = f"""
SELECT aqi_category, count(*) AS record_count, round(avg(us_aqi), 2) AS avg_aqi,
       round(avg(pm2_5), 2) AS avg_pm2_5, round(avg(pm10), 2) AS avg_pm10
FROM ({READINGS}) GROUP BY aqi_category ORDER BY record_count DESC, aqi_category
"""

LATEST_READINGS = f"""
SELECT event_id, city, timestamp_utc, timestamp_ist, us_aqi, aqi_category, pm2_5, pm10, source
FROM ({READINGS}) ORDER BY timestamp_utc DESC, event_id LIMIT 10
"""

HEADLINE_METRICS = f"""
SELECT count(*) AS readings, count(DISTINCT city) AS cities, avg(us_aqi) AS avg_aqi, max(us_aqi) AS max_aqi,
       avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10
FROM ({READINGS})
"""

CURRENT_BY_CITY = f"""
SELECT city, event_id, timestamp_utc, us_aqi, aqi_category, pm2_5, pm10,
       (max(epoch_us(timestamp_utc)) OVER () - epoch_us(timestamp_utc)) // 60000000 AS minutes_behind
FROM ({READINGS})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp_utc DESC, event_id) = 1
"""

LAST_HOUR_TREND = f"""
WITH readings AS ({READINGS})
SELECT city, {floor_timestamp("timestamp_utc", 300)} AS bucket_start, count(*) AS readings, avg(us_aqi) AS avg_aqi
FROM readings WHERE timestamp_utc > (SELECT max(timestamp_utc) FROM readings) - INTERVAL 1 HOUR
GROUP BY ALL
"""

MOST_POLLUTED_CITIES = f"""
SELECT (row_number() OVER (ORDER BY avg(us_aqi) DESC, city))::INT AS pollution_rank, city, count(*) AS readings,
       avg(us_aqi) AS avg_aqi, avg((us_aqi > 150)::INT) AS unhealthy_share
FROM ({READINGS}) GROUP BY city ORDER BY pollution_rank LIMIT 10
"""
