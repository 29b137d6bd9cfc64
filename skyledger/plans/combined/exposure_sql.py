"""DuckDB reference queries for air quality joined with weather. Tests compare the job output against them."""

from skyledger.plans.air.events_sql import READINGS
from skyledger.plans.air.hotspots_sql import DISTANCE_KM

NEAREST_LOCATIONS = f"""
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY distance_km, location_id))::INT AS nearness,
       location_id, distance_km
FROM aqi_cities
LEFT JOIN (SELECT site_id, location_id, {DISTANCE_KM} AS distance_km
           FROM aqi_cities AS a JOIN locations AS b ON {DISTANCE_KM} <= 100) USING (site_id)
QUALIFY nearness <= 3
"""

READINGS_WITH_WEATHER = f"""
WITH places AS (
    SELECT DISTINCT ON (latitude, longitude) latitude, longitude, location_id,
           CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone END AS zone_name
    FROM locations ORDER BY location_id
), placed AS (
    SELECT event_id, us_aqi, pm2_5, location_id, timezone(zone_name, timestamp_utc) AS local_time
    FROM ({READINGS}) LEFT JOIN places USING (latitude, longitude)
)
SELECT placed.*, weather.local_time AS weather_time,
       temperature_2m, relative_humidity_2m, wind_speed_10m, wind_direction_10m
FROM placed LEFT JOIN weather_facts AS weather
  ON weather.location_id = placed.location_id
 AND weather.local_time BETWEEN placed.local_time - INTERVAL 2 HOUR AND placed.local_time
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY weather.local_time DESC) = 1
"""

POLLUTION_BY_WIND_SECTOR = f"""
SELECT location_id, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor((wind_direction_10m + 22.5) / 45)::INT + 1]
       AS sector, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS reading_share,
       avg(pm2_5) AS avg_pm2_5, avg(wind_speed_10m) AS avg_wind_speed
FROM ({READINGS_WITH_WEATHER}) WHERE wind_direction_10m BETWEEN 0 AND 360 GROUP BY location_id, sector
"""
