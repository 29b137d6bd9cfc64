"""DuckDB statement of what an export should deliver. Tests compare the job with it."""

EXPORT_METRICS = """
SELECT 'fact_weather_hourly' AS table_name, count(*) AS row_count, min(weather_id) AS min_key,
       max(weather_id) AS max_key, max(local_time) AS latest_time, avg(temperature_2m) AS avg_temperature
FROM weather_facts
UNION ALL SELECT 'dim_location', count(*), min(location_id), max(location_id), NULL, NULL FROM locations
UNION ALL SELECT 'dim_date', count(*), min(date_key), max(date_key), NULL, NULL
          FROM (SELECT DISTINCT strftime(local_time, '%Y%m%d')::INT AS date_key FROM weather_facts)
UNION ALL SELECT 'dim_time', 24, 0, 23, NULL, NULL
"""
