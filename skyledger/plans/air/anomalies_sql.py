"""DuckDB statement of the robust anomaly score. Tests compare the job with it."""

from skyledger.plans.air.events_sql import READINGS

ROBUST_ANOMALIES = f"""
SELECT event_id, city, timestamp_utc, pm2_5, median_pm2_5, mad_pm2_5,
       0.6745 * (pm2_5 - median_pm2_5) / mad_pm2_5 AS score
FROM (SELECT *, median(abs(pm2_5 - median_pm2_5)) OVER (PARTITION BY city) AS mad_pm2_5
      FROM (SELECT *, median(pm2_5) OVER (PARTITION BY city) AS median_pm2_5
            FROM ({READINGS}) QUALIFY count(*) OVER (PARTITION BY city) >= 20))
WHERE mad_pm2_5 > 0 AND abs(score) > 3.5
"""
