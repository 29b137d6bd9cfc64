"""DuckDB reference queries for the streaming layers. Tests compare the jobs' output against them."""

from skyledger.plans.air.collector_sql import PUBLISHED_EVENTS
from skyledger.plans.air.events_sql import (
    IS_FACT_ELIGIBLE,
    IS_VALID,
    MESSAGE_EVENTS,
    PARSED_MESSAGES,
)
from skyledger.plans.air.reports_sql import CITY_METRICS

TYPED_MESSAGES = f"SELECT * EXCLUDE (enqueued_at) FROM ({PARSED_MESSAGES})"

CITY_SUMMARY_FROM_MESSAGES = f"""
SELECT {CITY_METRICS} FROM ({MESSAGE_EVENTS}) WHERE {IS_FACT_ELIGIBLE} GROUP BY city ORDER BY avg_aqi DESC, city
"""

CITY_SUMMARY_FROM_POLLS = f"""
SELECT {CITY_METRICS}
FROM (SELECT DISTINCT ON (event_id) * FROM ({PUBLISHED_EVENTS}) WHERE {IS_VALID} ORDER BY snapshot_id)
GROUP BY city ORDER BY avg_aqi DESC, city
"""
