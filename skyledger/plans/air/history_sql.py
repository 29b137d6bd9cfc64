"""DuckDB statements of the hourly and daily air-quality analyses. Tests compare the jobs with them."""

from skyledger.plans.air.events_sql import READINGS, floor_timestamp, utc_date

_HOURLY = f"""
SELECT city, {floor_timestamp("timestamp_utc", 3600)} AS hour_start, count(*) AS readings, avg(us_aqi) AS mean_aqi,
       max(us_aqi) AS peak_aqi, avg(pm2_5) AS hourly_pm2_5, avg(pm10) AS hourly_pm10
FROM ({READINGS}) GROUP BY ALL
"""

DAILY_HISTORY = f"""
WITH daily AS (
    SELECT city, {utc_date("timestamp_utc")} AS reading_date, count(*) AS readings, avg(us_aqi) AS avg_aqi,
           max(us_aqi) AS max_aqi, avg(pm2_5) AS avg_pm2_5, avg(pm10) AS avg_pm10
    FROM ({READINGS}) GROUP BY ALL
)
SELECT today.*, today.avg_aqi - yesterday.avg_aqi AS aqi_change,
       (rank() OVER (PARTITION BY today.reading_date ORDER BY today.max_aqi DESC))::INT AS day_rank
FROM daily AS today
LEFT JOIN daily AS yesterday ON yesterday.city = today.city AND yesterday.reading_date = today.reading_date - 1
"""

ROLLING_PARTICULATES = f"""
SELECT city, hour_start, hourly_pm2_5, (count(*) OVER span)::INT AS hours_covered,
       avg(hourly_pm2_5) OVER span AS pm2_5_24h, avg(hourly_pm10) OVER span AS pm10_24h
FROM ({_HOURLY})
WINDOW span AS (PARTITION BY city ORDER BY epoch(hour_start) RANGE BETWEEN 23 * 3600 PRECEDING AND CURRENT ROW)
"""

POLLUTION_EPISODES = f"""
SELECT city, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       count(*)::INT AS duration_hours, sum(readings)::BIGINT AS readings, max(peak_aqi) AS peak_aqi
FROM (SELECT *, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY city ORDER BY hour_start) AS run
      FROM ({_HOURLY}) WHERE mean_aqi > 150)
GROUP BY city, run
"""
