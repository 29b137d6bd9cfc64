"""DuckDB statements of the weather panels. Tests compare the jobs with them."""

from skyledger.plans.weather.catalog_sql import NORMALIZED_LOCATION_COLUMNS
from skyledger.plans.weather.dimensions_sql import DAY_PERIOD
from skyledger.plans.weather.silver_sql import CLEANED_HOURS, deduplicate_hours

ON_THE_HOUR = "local_time = date_trunc('hour', local_time)"

DAILY_TRENDS = f"""
SELECT location_id, local_time::DATE AS local_date, count(*) AS observations, min(temperature_2m) AS min_temperature,
       avg(temperature_2m) AS avg_temperature, max(temperature_2m) AS max_temperature,
       avg(relative_humidity_2m) AS avg_humidity, sum(precipitation) FILTER ({ON_THE_HOUR}) AS total_precipitation
FROM weather_facts GROUP BY ALL
"""

MONTHLY_TRENDS = f"""
WITH hours AS (SELECT *, date_trunc('month', local_time)::DATE AS month_start FROM ({deduplicate_hours(CLEANED_HOURS)})),
extremes AS (
    SELECT location_id, month_start, avg(high) AS avg_daily_high, avg(low) AS avg_daily_low
    FROM (SELECT location_id, month_start, max(temperature_2m) AS high, min(temperature_2m) AS low
          FROM hours GROUP BY location_id, month_start, local_time::DATE)
    GROUP BY ALL
)
SELECT location_id, month_start, count(*) AS observed_hours, count(DISTINCT local_time::DATE)::INT AS observed_days,
       avg(temperature_2m) AS avg_temperature, avg_daily_high, avg_daily_low, avg(relative_humidity_2m) AS avg_humidity,
       sum(precipitation) AS total_precipitation,
       (count(DISTINCT local_time::DATE) FILTER (precipitation > 0))::INT AS wet_days
FROM hours JOIN extremes USING (location_id, month_start) GROUP BY ALL
"""

TEMPERATURE_PATTERNS = f"""
SELECT month(local_time)::INT AS month_number, monthname(local_time) AS month_name, {DAY_PERIOD} AS day_period,
       count(*) AS observations, avg(temperature_2m) AS avg_temperature,
       avg(apparent_temperature) AS avg_apparent_temperature
FROM weather_facts GROUP BY ALL
"""

WIND_CONDITIONS = """
SELECT * EXCLUDE (east, north),
       CASE WHEN sqrt(east * east + north * north) >= 1e-9 THEN (degrees(atan2(east, north)) + 360) % 360 END
           AS mean_direction
FROM (SELECT location_id, count(*) AS observations, avg(wind_speed_10m) AS avg_wind_speed,
             max(wind_gusts_10m) AS peak_gust,
             first(local_time ORDER BY wind_gusts_10m DESC, local_time) FILTER (wind_gusts_10m IS NOT NULL)
                 AS peak_gust_time,
             avg(sin(radians(wind_direction_10m))) AS east, avg(cos(radians(wind_direction_10m))) AS north
      FROM weather_facts GROUP BY location_id)
"""

CITIES_AND_STATES = f"""
SELECT location_id, city, state, country, latitude, longitude, count(*) AS observations,
       avg(temperature_2m) AS avg_temperature, avg(relative_humidity_2m) AS avg_humidity,
       sum(precipitation) FILTER ({ON_THE_HOUR}) AS total_precipitation, count(*) OVER same_state AS state_locations,
       sum(sum(temperature_2m)) OVER same_state / sum(count(temperature_2m)) OVER same_state AS state_avg_temperature
FROM weather_facts JOIN (SELECT location_id, {NORMALIZED_LOCATION_COLUMNS} FROM locations) USING (location_id)
GROUP BY location_id, city, state, country, latitude, longitude
WINDOW same_state AS (PARTITION BY country, state)
"""

RECENT_VS_HISTORICAL = """
SELECT latest.location_id, latest.local_time AS latest_time, latest.data_granularity AS latest_granularity,
       latest.temperature_2m AS latest_temperature, latest.relative_humidity_2m AS latest_humidity,
       count(past.weather_id) AS historical_rows, avg(past.temperature_2m) AS historical_temperature,
       avg(past.relative_humidity_2m) AS historical_humidity,
       avg(past.temperature_2m) FILTER (hour(past.local_time) = hour(latest.local_time)) AS same_hour_temperature
FROM (FROM weather_facts QUALIFY local_time = max(local_time) OVER (PARTITION BY location_id)) AS latest
LEFT JOIN weather_facts AS past ON past.location_id = latest.location_id AND past.data_granularity = 'historical'
GROUP BY ALL
"""

GRID_MAP = f"""
SELECT floor(latitude)::INT AS cell_latitude, floor(longitude)::INT AS cell_longitude, local_date,
       count(*) AS location_count, avg(temperature) AS avg_temperature, avg(amount) AS avg_precipitation,
       max(gust) AS peak_gust
FROM (SELECT location_id, local_time::DATE AS local_date, avg(temperature_2m) AS temperature,
             sum(precipitation) FILTER ({ON_THE_HOUR}) AS amount, max(wind_gusts_10m) AS gust
      FROM weather_facts GROUP BY ALL)
JOIN locations USING (location_id) GROUP BY ALL
"""
