"""DuckDB statement of the file archive after refetched years were stored. Tests compare the job with it."""

from skyledger.plans.weather.bronze_sql import RESPONSE_STATUSES
from skyledger.plans.weather.documents_sql import parsed

_DOCUMENTS = f"""(
    SELECT *, sha256(body) AS body_sha256 FROM (
        SELECT location_id, data_year, response_id, city, start_date, end_date, actual_hours AS record_count, body
        FROM weather_responses JOIN ({RESPONSE_STATUSES}) USING (response_id, location_id, data_year)
        JOIN locations USING (location_id) WHERE status = 'ok' AND request_kind = 'full'
        UNION ALL SELECT location_id, data_year, NULL, city, start_date, end_date, record_count, body
        FROM weather_archive JOIN weather_manifests USING (location_id, data_year)
    ) QUALIFY row_number() OVER (PARTITION BY location_id, data_year ORDER BY response_id DESC NULLS LAST) = 1
)"""

ARCHIVE_FILES = f"""
SELECT location_id, data_year, response_id IS NOT NULL AS from_response, city, start_date, end_date, record_count,
       stored_count, body_sha256
FROM ({parsed(_DOCUMENTS)})
"""
