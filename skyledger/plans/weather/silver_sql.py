"""DuckDB reference queries that tests use to verify the Silver job."""

from skyledger.plans.weather.bronze_sql import UPDATED_ENTRIES, UPDATED_MANIFESTS
from skyledger.plans.weather.catalog_sql import NORMALIZED_LOCATION_COLUMNS
from skyledger.plans.weather.documents_sql import entries
from skyledger.schemas import WEATHER_MEASURES

# Valid ranges, defined independently of the job's own so that tests catch a mistake in either copy.
_BOUNDS = {
    **dict.fromkeys(("relative_humidity_2m", "cloud_cover"), "0 AND 100"),
    "wind_direction_10m": "0 AND 360",
    "wind_speed_10m": "0 AND 150",
    "wind_gusts_10m": "0 AND 200",
    **dict.fromkeys(("precipitation", "rain", "snowfall"), "0 AND 1000"),
    "surface_pressure": "500 AND 1200",
    "weather_code": "0 AND 99",
}


def _clean_measure(name: str) -> str:
    value = (
        f"coalesce({name}, 0)"
        if name in ("precipitation", "rain", "snowfall")
        else name
    )
    return (
        f"CASE WHEN {value} BETWEEN {_BOUNDS[name]} THEN {value} END AS {name}"
        if name in _BOUNDS
        else name
    )


_CLEANED = f"location_id, data_year, local_time, {', '.join(map(_clean_measure, WEATHER_MEASURES))}"
_ENTRIES = f"SELECT * FROM ({entries('weather_archive')}) SEMI JOIN weather_manifests USING (location_id, data_year)"

CLEANED_HOURS = f"""
SELECT {_CLEANED} FROM ({_ENTRIES}) WHERE local_time IS NOT NULL
QUALIFY position = min(position) OVER (PARTITION BY location_id, data_year, local_time)
"""

SILVER_ROWS = f"""
SELECT * FROM ({CLEANED_HOURS})
JOIN (SELECT location_id, data_year, {NORMALIZED_LOCATION_COLUMNS} FROM weather_manifests) USING (location_id, data_year)
"""

_REFRESHED_HOURS = (
    f"SELECT {_CLEANED} FROM ({UPDATED_ENTRIES}) WHERE local_time IS NOT NULL"
)

CLEANED_HOURS_AFTER_LOAD = f"""
SELECT * FROM ({CLEANED_HOURS}) ANTI JOIN ({UPDATED_MANIFESTS}) USING (location_id, data_year)
UNION ALL {_REFRESHED_HOURS}
"""


def deduplicate_hours(hourly_sql: str) -> str:
    """Build a query that keeps the row with the latest ``data_year`` for each location and time."""
    return f"SELECT * FROM ({hourly_sql}) QUALIFY data_year = max(data_year) OVER (PARTITION BY location_id, local_time)"


_INVALID_COUNTS = ", ".join(
    f"count(local_time) FILTER ({name} NOT BETWEEN {bounds}) AS invalid_{name}"
    for name, bounds in _BOUNDS.items()
)

CLEANING_METRICS = f"""
SELECT location_id, data_year, count(*) AS entries, count(*) - count(local_time) AS bad_times,
       count(local_time) - count(DISTINCT local_time) AS duplicates, count(DISTINCT local_time) AS rows_written,
       max(local_time) AS latest_time, {_INVALID_COUNTS}
FROM ({_ENTRIES}) GROUP BY ALL
"""

REFRESH_SUMMARY = f"""
WITH earlier AS ({CLEANED_HOURS}), fresh AS ({_REFRESHED_HOURS})
SELECT location_id, data_year, refreshed, coalesce(size, 0) AS rows_before, count(*) AS rows_after,
       max(local_time) AS latest_time, avg(temperature_2m) AS avg_temperature
FROM (SELECT *, true AS refreshed FROM fresh
      UNION ALL SELECT *, false FROM earlier ANTI JOIN fresh USING (location_id, data_year))
LEFT JOIN (SELECT location_id, data_year, count(*) AS size FROM earlier GROUP BY ALL) USING (location_id, data_year)
GROUP BY ALL
"""
