"""DuckDB statements of the facts after daily runs. Tests compare the jobs with them."""

from skyledger.plans.weather.bronze_sql import RESPONSE_STATUSES
from skyledger.plans.weather.gold_sql import facts_after_loading
from skyledger.plans.weather.silver_sql import CLEANED_HOURS_AFTER_LOAD

DAILY_FACT_SUMMARY = f"""
SELECT location_id, date_key, count(*) AS fact_rows, count(*) - count(weather_id) AS new_rows,
       count(*) FILTER (data_granularity = 'realtime') AS realtime_rows,
       avg(temperature_2m) AS avg_temperature, max(precipitation) AS max_precipitation
FROM ({facts_after_loading(CLEANED_HOURS_AFTER_LOAD)})
LEFT JOIN (SELECT weather_id, location_id, local_time FROM weather_facts) USING (location_id, local_time)
GROUP BY ALL
"""

_IS_EARLY = "fetched_at < TIMESTAMPTZ '2026-09-16 00:00:00+00'"
_FIRST_RUN_HOURS = CLEANED_HOURS_AFTER_LOAD.replace(
    "weather_responses", f"(FROM weather_responses WHERE {_IS_EARLY})"
)
_VALUES = "location_id, local_time, temperature_2m, precipitation"

SECOND_DAY_SUMMARY = f"""
WITH changed AS (
    SELECT DISTINCT location_id, data_year, true AS is_cleaned FROM ({RESPONSE_STATUSES})
    WHERE status = 'ok' AND response_id IN (SELECT response_id FROM weather_responses WHERE NOT {_IS_EARLY})
), offers AS (
    SELECT {_VALUES}, 0 AS load, 0 AS data_year, data_granularity, false AS is_cleaned FROM weather_facts
    UNION ALL SELECT {_VALUES}, 1, data_year, NULL, false FROM ({_FIRST_RUN_HOURS}) SEMI JOIN locations USING (location_id)
    UNION ALL SELECT {_VALUES}, 2, data_year, NULL, is_cleaned FROM ({CLEANED_HOURS_AFTER_LOAD})
              LEFT JOIN changed USING (location_id, data_year) SEMI JOIN locations USING (location_id)
), facts AS (
    SELECT location_id, local_time, min(load) AS first_load, bool_or(is_cleaned) AS is_cleaned,
           max(data_granularity) AS label, last(temperature_2m ORDER BY load, data_year) AS temperature_2m,
           last(precipitation ORDER BY load, data_year) AS precipitation
    FROM offers GROUP BY ALL
)
SELECT location_id, strftime(local_time, '%Y%m%d')::INT AS date_key, count(*) AS fact_rows,
       count(*) FILTER (first_load = 2) AS inserted_rows, count(*) FILTER (is_cleaned) AS cleaned_rows,
       count(*) FILTER (label = 'realtime') AS realtime_rows,
       avg(temperature_2m) AS avg_temperature, max(precipitation) AS max_precipitation
FROM facts GROUP BY ALL
"""
