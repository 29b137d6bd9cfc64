"""DuckDB reference queries for archive coverage. Tests compare the job output against them."""

from skyledger.plans.snapshots_sql import parse_local_time
from skyledger.plans.weather.documents_sql import parsed

ARCHIVE_AUDIT = f"""
SELECT location_id, data_year, record_count AS manifest_count, stored_count,
       CASE WHEN document.location_id IS NULL THEN 'no_document' WHEN record_count IS NULL THEN 'no_manifest'
            WHEN fault IS NOT NULL THEN fault WHEN record_count <> stored_count THEN 'count_mismatch'
            ELSE 'ok' END AS status
FROM ({parsed("weather_archive")}) AS document FULL JOIN weather_manifests USING (location_id, data_year)
"""

HIGH_WATER_MARKS = f"""
WITH marks AS (
    SELECT location_id, data_year, max({parse_local_time("text")}) AS latest_time
    FROM (SELECT location_id, data_year, unnest(time) AS text FROM ({parsed("weather_archive")}))
    SEMI JOIN weather_manifests USING (location_id, data_year)
    WHERE text <> '' GROUP BY ALL HAVING count({parse_local_time("text")}) = count(*)
)
SELECT location_id, data_year, latest_time FROM ({ARCHIVE_AUDIT}) LEFT JOIN marks USING (location_id, data_year)
"""

PARTITION_COMPLETENESS = f"""
SELECT location_id, data_year, make_date(data_year, 1, 1) AS start_date,
       least(make_date(data_year, 12, 31), DATE '2026-08-31') AS end_date,
       ((end_date - start_date + 1) * 24)::INT AS expected_hours, manifest_count, stored_count,
       coalesce(manifest_count = expected_hours AND stored_count = expected_hours, false) AS is_complete
FROM (SELECT location_id, unnest(range(2020, 2027))::INT AS data_year FROM locations)
LEFT JOIN ({ARCHIVE_AUDIT}) USING (location_id, data_year)
"""

MISSING_RANGES = f"""
WITH resumed AS (
    SELECT location_id, latest_time
    FROM locations LEFT JOIN (SELECT * FROM ({HIGH_WATER_MARKS}) WHERE data_year = 2026) USING (location_id)
), requests AS (
    SELECT location_id, data_year, 'full' AS request_kind, start_date, end_date
    FROM ({PARTITION_COMPLETENESS}) WHERE data_year < 2026 AND NOT is_complete
    UNION ALL
    SELECT location_id, 2026, 'full', DATE '2026-01-01', DATE '2026-08-31' FROM resumed WHERE latest_time IS NULL
    UNION ALL
    SELECT location_id, 2026, 'incremental', coalesce(latest_time::DATE, DATE '2026-08-31') + 1, DATE '2026-09-15'
    FROM resumed
)
SELECT requests.*, ((end_date - start_date + 1) * 24)::INT AS expected_hours, latitude, longitude, timezone
FROM requests JOIN locations USING (location_id) WHERE start_date <= end_date
"""
