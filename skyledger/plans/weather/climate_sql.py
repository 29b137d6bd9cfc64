"""DuckDB reference queries for weather anomalies and drift. Tests compare the job output against them."""

from skyledger.plans.weather.silver_sql import CLEANED_HOURS, deduplicate_hours

TEMPERATURE_ANOMALIES = """
SELECT location_id, local_time, temperature_2m, median(temperature_2m) OVER peers AS usual_temperature,
       temperature_2m - usual_temperature AS deviation, count(*) OVER peers AS peer_count
FROM weather_facts WHERE temperature_2m IS NOT NULL
WINDOW peers AS (PARTITION BY location_id, month(local_time), hour(local_time))
QUALIFY peer_count >= 5 AND abs(deviation) > 12
"""

REALTIME_DRIFT = f"WITH archived AS ({deduplicate_hours(CLEANED_HOURS)})" + " UNION ALL ".join(
    f"""SELECT location_id, '{name}' AS measure_name, count(*) AS pairs,
               count(live.{name} - archived.{name}) AS compared,
               count(live.{name}) FILTER (archived.{name} IS NULL) AS lost_values,
               avg(abs(live.{name} - archived.{name})) AS mean_abs_difference,
               max(abs(live.{name} - archived.{name})) AS max_abs_difference
        FROM weather_facts AS live JOIN archived USING (location_id, local_time)
        WHERE data_granularity = 'realtime' GROUP BY location_id"""
    for name in (
        "temperature_2m",
        "relative_humidity_2m",
        "surface_pressure",
        "wind_speed_10m",
    )
)
