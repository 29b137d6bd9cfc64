"""DuckDB reference query for the alerts once all data has arrived. Tests compare the job's output against it."""

from skyledger.plans.air.events_sql import READINGS

ALERTS = f"""
WITH states AS (
    SELECT *, coalesce(last_value(CASE WHEN us_aqi > 150 THEN true WHEN us_aqi <= 100 THEN false END IGNORE NULLS)
                       OVER earlier, false) AS was_open,
              count(*) FILTER (us_aqi <= 100) OVER earlier AS clearings
    FROM ({READINGS})
    WINDOW earlier AS (PARTITION BY city ORDER BY timestamp_utc, event_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT city, min(event_id) FILTER (NOT was_open) AS raised_by, min(timestamp_utc) AS raised_at,
       max(timestamp_utc) FILTER (us_aqi <= 100) AS cleared_at, count(*) FILTER (us_aqi > 100) AS readings,
       max(us_aqi) AS peak_aqi
FROM states WHERE was_open OR us_aqi > 150 GROUP BY city, clearings
"""
