"""DuckDB reference query that tests use to verify the warehouse after its three upserts."""

from skyledger.plans.weather.catalog_sql import EDITED_LOCATIONS
from skyledger.plans.weather.landing_sql import OBSERVATIONS
from skyledger.plans.weather.silver_sql import CLEANED_HOURS

WAREHOUSE_SUMMARY = f"""
WITH offers AS (
    SELECT location_id, local_time, temperature_2m, 0 AS load, 0 AS turn, data_granularity FROM weather_facts
    UNION ALL SELECT location_id, local_time, temperature_2m, 1, data_year, 'historical' FROM ({CLEANED_HOURS})
    UNION ALL SELECT location_id, local_time, temperature_2m, 2, snapshot_id, 'realtime' FROM ({OBSERVATIONS})
), facts AS (
    SELECT location_id, local_time, last(temperature_2m ORDER BY load, turn) AS temperature_2m,
           bool_or(data_granularity = 'realtime') AS is_realtime, bool_or(load = 0) AS is_kept
    FROM offers SEMI JOIN locations USING (location_id) GROUP BY ALL
)
SELECT location_id, strftime(local_time, '%Y%m%d')::INT AS date_key, city, dayname(local_time) AS day_name,
       count(*) AS fact_rows, count(*) FILTER (is_realtime) AS realtime_rows, count(*) FILTER (is_kept) AS kept_ids,
       max(local_time) AS latest_time, avg(temperature_2m) AS avg_temperature
FROM facts JOIN ({EDITED_LOCATIONS}) USING (location_id) GROUP BY ALL
"""
