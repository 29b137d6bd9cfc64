"""DuckDB statement of what the checks observe on sound layers. Tests compare the job with it."""

from skyledger.plans.air.events_sql import EVENTS, READINGS
from skyledger.plans.air.star_sql import (
    DATE_DIMENSION,
    DISTINCT_LOCATIONS,
    DISTINCT_SOURCES,
)

EXPECTED_LAYER_CHECKS = f"""
WITH facts AS (SELECT count(*) AS size FROM ({READINGS}))
SELECT 'Bronze' AS check_name, count(*) AS observed FROM aqi_events
UNION ALL SELECT 'Silver', count(*) FROM ({EVENTS})
UNION ALL SELECT 'dim_location', count(*) FROM ({DISTINCT_LOCATIONS})
UNION ALL SELECT 'dim_date', count(*) FROM ({DATE_DIMENSION})
UNION ALL SELECT 'dim_source', count(*) FROM ({DISTINCT_SOURCES})
UNION ALL SELECT unnest(['Gold Fact', 'total_records']), size FROM facts
UNION ALL SELECT unnest(['null_event_id', 'null_location_key', 'null_date_key', 'null_source_key', 'null_us_aqi']),
                 CASE WHEN size > 0 THEN 0 END FROM facts
UNION ALL SELECT unnest(['duplicate_events', 'orphan_location_records', 'orphan_date_records',
                         'orphan_source_records']), 0
"""
