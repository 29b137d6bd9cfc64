"""DuckDB reference queries for the Bronze job. Tests compare the job output against them."""

from skyledger.plans.weather.documents_sql import MEASURES, entries, parsed
from skyledger.schemas import LOCATION_ATTRIBUTES

RESPONSE_STATUSES = f"""
SELECT response_id, location_id, data_year, ((end_date - start_date + 1) * 24)::INT AS expected_hours,
       stored_count AS actual_hours,
       CASE WHEN location_id NOT IN (SELECT location_id FROM locations) THEN 'unknown_location'
            WHEN fault <> 'ragged' THEN fault
            WHEN request_kind = 'full' AND actual_hours <> expected_hours THEN 'incomplete'
            ELSE coalesce(fault, 'ok') END AS status
FROM ({parsed("weather_responses")})
"""

_ACCEPTED = f"""
SELECT * FROM weather_responses WHERE response_id IN (SELECT response_id FROM ({RESPONSE_STATUSES}) WHERE status = 'ok')
"""


def _pooled(responses: str) -> str:
    """Return SQL that merges responses into their target documents, keeping the first entry per time string.

    Anything that precedes a document's latest full-year response is discarded.
    """
    merge_sources = f"""(
        SELECT location_id, data_year, response_id, body
        FROM (({responses}) UNION ALL BY NAME
              (SELECT * FROM weather_archive SEMI JOIN ({responses}) USING (location_id, data_year)))
        QUALIFY count(*) FILTER (request_kind = 'full') OVER (
            PARTITION BY location_id, data_year ORDER BY response_id NULLS FIRST
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
    )"""
    return f"""
    SELECT * FROM ({entries(merge_sources)}) WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, data_year, time ORDER BY response_id NULLS FIRST, position) = 1
    """


UPDATED_ENTRIES = _pooled(_ACCEPTED)

MERGED_SERIES = f"""
SELECT location_id, data_year, (row_number() OVER (PARTITION BY location_id, data_year ORDER BY time) - 1)::INT
       AS entry_index, time AS time_text, {MEASURES}
FROM ({_pooled(_ACCEPTED + "AND request_kind = 'incremental'")})
"""

UPDATED_MANIFESTS = f"""
WITH last AS (
    SELECT location_id, data_year, request_kind = 'full' AS is_full, start_date, end_date FROM ({_ACCEPTED})
    QUALIFY response_id = max(response_id) OVER (PARTITION BY location_id, data_year)
), merged AS (
    SELECT location_id, data_year, count(*) AS size, min(local_time)::DATE AS earliest, max(local_time)::DATE AS latest
    FROM ({UPDATED_ENTRIES}) GROUP BY ALL
)
SELECT location_id, data_year, {", ".join(LOCATION_ATTRIBUTES)},
       if(is_full, last.start_date, earliest) AS start_date, if(is_full, last.end_date, latest) AS end_date,
       if(is_full, (last.end_date - last.start_date + 1) * 24, coalesce(size, 0))::INT AS record_count,
       if(is_full, NULL, last.start_date) AS last_incremental_start,
       if(is_full, NULL, last.end_date) AS last_incremental_end
FROM last LEFT JOIN merged USING (location_id, data_year) JOIN locations USING (location_id)
"""
