"""DuckDB statement of the hotspot regions, by brute force. Tests compare the job with it."""

from skyledger.plans.air.events_sql import READINGS

DISTANCE_KM = """
2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE sites AS MATERIALIZED (
    SELECT city, latitude, longitude, avg(us_aqi) AS avg_aqi,
           row_number() OVER (ORDER BY avg(us_aqi) DESC, city, latitude, longitude) AS site
    FROM ({READINGS}) GROUP BY city, latitude, longitude HAVING avg(us_aqi) > 100
), links AS MATERIALIZED (
    SELECT a.site, b.site AS reached FROM sites AS a JOIN sites AS b ON {DISTANCE_KM} <= 50
), chains AS (
    SELECT site, reached FROM links
    UNION
    SELECT chains.site, links.reached FROM chains JOIN links ON links.site = chains.reached
)
SELECT own.city, own.latitude, own.longitude, own.avg_aqi, region_sites,
       worst.city AS region_city, worst.latitude AS region_latitude, worst.longitude AS region_longitude
FROM (SELECT site, count(*) AS region_sites, min(reached) AS worst_site FROM chains GROUP BY site) AS regions
JOIN sites AS own ON own.site = regions.site
JOIN sites AS worst ON worst.site = worst_site
"""
