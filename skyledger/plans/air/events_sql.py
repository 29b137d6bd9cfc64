"""DuckDB statements of what messages, events and readings are. Tests compare the jobs with them."""

from skyledger.plans.air.tables import SILVER
from skyledger.plans.snapshots_sql import json_number, parse_local_time, nan_to_null
from skyledger.schemas import AIR_MEASURES, COORDINATES

_NUMBERS = (*COORDINATES, *AIR_MEASURES)


def utc_date(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))::DATE"


def floor_timestamp(instant: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({instant}) / {seconds}) * {seconds})"


def _parse_timestamp(name: str) -> str:
    text = f"doc ->> '{name}'"
    form = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({text}, '{form}') THEN try_cast({text} AS TIMESTAMPTZ) END AS {name}"


EVENT_COLUMNS = ", ".join(SILVER.columns)

IS_VALID = """
coalesce(event_id IS NOT NULL AND city IS NOT NULL AND timestamp_utc IS NOT NULL
         AND us_aqi >= 0 AND pm2_5 >= 0 AND pm10 >= 0, false)
"""

CATEGORY = """
CASE WHEN us_aqi <= 50 THEN 'Good' WHEN us_aqi <= 100 THEN 'Moderate'
     WHEN us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN us_aqi <= 200 THEN 'Unhealthy'
     WHEN us_aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END
"""

PARSED_MESSAGES = f"""
SELECT message_id AS arrival_id, enqueued_at, doc ->> 'event_id' AS event_id, doc ->> 'city' AS city,
       {_parse_timestamp("timestamp_utc")}, {_parse_timestamp("timestamp_ist")},
       to_timestamp(epoch({parse_local_time("doc ->> 'api_timestamp_utc'")})) AS api_timestamp_utc,
       {", ".join(f"{json_number('doc', f'$.{name}')} AS {name}" for name in _NUMBERS)},
       doc ->> 'source' AS source
FROM (SELECT *, try_cast(try(decode(payload)) AS JSON) AS doc FROM aqi_messages)
"""

ARRIVALS = f"""
SELECT DISTINCT * REPLACE ({", ".join(f"{nan_to_null(name)} AS {name}" for name in _NUMBERS)})
FROM aqi_events
"""

VALID_ARRIVALS = (
    f"SELECT *, {CATEGORY} AS aqi_category FROM ({ARRIVALS}) WHERE {IS_VALID}"
)

EVENTS = f"SELECT DISTINCT ON (event_id) {EVENT_COLUMNS} FROM ({VALID_ARRIVALS}) ORDER BY arrival_id"

MESSAGE_EVENTS = f"""
SELECT DISTINCT ON (event_id) *, {CATEGORY} AS aqi_category
FROM ({PARSED_MESSAGES}) WHERE {IS_VALID} ORDER BY arrival_id
"""

IS_FACT_ELIGIBLE = (
    "latitude IS NOT NULL AND longitude IS NOT NULL AND source IS NOT NULL"
)

READINGS = f"SELECT * FROM ({EVENTS}) WHERE {IS_FACT_ELIGIBLE}"
