"""DuckDB reference queries that tests use to verify the weather gaps-and-islands jobs."""

from skyledger.plans.weather.reports_sql import ON_THE_HOUR

HEAT_SPELLS = """
SELECT location_id, min(local_time)::DATE AS start_date, max(local_time)::DATE AS end_date,
       count(DISTINCT local_time::DATE)::INT AS hot_days, max(temperature_2m) AS peak_temperature,
       first(local_time ORDER BY temperature_2m DESC, local_time) AS peak_time
FROM (SELECT *, local_time::DATE - (dense_rank() OVER (PARTITION BY location_id ORDER BY local_time::DATE))::INT AS run
      FROM weather_facts WHERE temperature_2m >= 35)
GROUP BY location_id, run HAVING hot_days >= 3
"""

RAIN_EVENTS = f"""
SELECT *, date_diff('hour', lag(last_hour) OVER (PARTITION BY location_id ORDER BY first_hour), first_hour)
          AS hours_since_previous
FROM (SELECT location_id, min(local_time) AS first_hour, max(local_time) AS last_hour, count(*)::INT AS wet_hours,
             sum(precipitation) AS total_precipitation, max(precipitation) AS peak_precipitation
      FROM (SELECT *, local_time - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY local_time)) AS run
            FROM weather_facts WHERE precipitation > 0 AND {ON_THE_HOUR})
      GROUP BY location_id, run)
"""

MISSING_HOURS = f"""
SELECT location_id, lag(local_time) OVER series + INTERVAL 1 HOUR AS gap_start, local_time - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', lag(local_time) OVER series, local_time) - 1 AS missing_hours
FROM weather_facts WHERE {ON_THE_HOUR}
WINDOW series AS (PARTITION BY location_id ORDER BY local_time) QUALIFY missing_hours > 0
"""

FILLED_TEMPERATURES = f"""
WITH known AS (
    SELECT location_id, local_time, temperature_2m, lead(temperature_2m) OVER series AS next_value,
           date_diff('hour', local_time, lead(local_time) OVER series) AS distance
    FROM weather_facts WHERE temperature_2m IS NOT NULL AND {ON_THE_HOUR}
    WINDOW series AS (PARTITION BY location_id ORDER BY local_time)
)
SELECT location_id, local_time, temperature_2m, false AS interpolated FROM known
UNION ALL
SELECT location_id, local_time + to_hours(ahead),
       temperature_2m + (next_value - temperature_2m) * ahead / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS ahead FROM known WHERE distance <= 7)
"""
