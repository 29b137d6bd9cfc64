"""DuckDB statements of the Bronze audits. Tests compare the jobs with them."""

from skyledger.plans.air.events_sql import (
    ARRIVALS,
    EVENTS,
    IS_VALID,
    READINGS,
    utc_date,
)
from skyledger.schemas import AIR_EVENT

NULL_AUDIT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_records, sum(({name} IS NULL)::INT)::BIGINT AS null_count,
               sum({f"coalesce(isnan({name}), false)::INT" if sql_type == "double" else 0})::BIGINT AS nan_count
        FROM aqi_events"""
    for name, sql_type in AIR_EVENT.items()
)

DUPLICATE_EVENTS = f"""
SELECT event_id, sum(copies)::BIGINT AS duplicate_count, min(earliest) AS first_ingested,
       max(latest) AS last_ingested, count(*) > 1 AS conflicting
FROM (SELECT event_id, count(*) AS copies, min(ingestion_timestamp) AS earliest, max(ingestion_timestamp) AS latest
      FROM aqi_events WHERE event_id IS NOT NULL GROUP BY {", ".join(AIR_EVENT)})
GROUP BY event_id HAVING sum(copies) > 1
"""

_SAME_SITE = "known.city = stored.city AND known.latitude = stored.latitude AND known.longitude = stored.longitude"
_LOOKUPS = (
    ("dim_location", "events", _SAME_SITE),
    (
        "dim_date",
        "events",
        f"{utc_date('known.timestamp_utc')} = {utc_date('stored.timestamp_utc')}",
    ),
    ("dim_source", "events", "known.source = stored.source"),
    ("aqi_cities", "aqi_cities", _SAME_SITE),
)

ORPHAN_COUNTS = f"WITH events AS ({EVENTS})" + " UNION ALL ".join(
    f"""SELECT '{name}' AS lookup_name, (SELECT count(*) FROM aqi_events) AS total_records, count(*) AS orphan_records
        FROM aqi_events AS stored ANTI JOIN {table} AS known ON {match}"""
    for name, table, match in _LOOKUPS
)

REJECTED_EVENTS = f"""
SELECT arrival_id, event_id, city, ingestion_timestamp,
       CASE WHEN event_id IS NULL THEN 'no_event_id'
            WHEN city IS NULL THEN 'no_city'
            WHEN timestamp_utc IS NULL THEN 'no_timestamp'
            WHEN coalesce(us_aqi, -1) < 0 THEN 'bad_us_aqi'
            WHEN coalesce(pm2_5, -1) < 0 THEN 'bad_pm2_5'
            WHEN coalesce(pm10, -1) < 0 THEN 'bad_pm10'
            WHEN arrival_id > min(arrival_id) FILTER ({IS_VALID}) OVER (PARTITION BY event_id) THEN 'duplicate'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
            WHEN source IS NULL THEN 'no_source' END AS reason
FROM ({ARRIVALS}) QUALIFY reason IS NOT NULL
"""

INGESTION_LAG = f"""
SELECT source, {utc_date("ingestion_timestamp")} AS ingestion_date, count(*) AS readings,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_lag, max(delay) AS max_lag,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day
FROM (SELECT *, (epoch_us(ingestion_timestamp) - epoch_us(timestamp_utc)) / 1e6 AS delay FROM ({READINGS}))
GROUP BY 1, 2
"""

STALE_FEEDS = f"""
SELECT city, latitude, longitude, api_timestamp_utc, count(*) AS polls, min(timestamp_utc) AS first_poll,
       max(timestamp_utc) AS last_poll, (epoch_us(last_poll) - epoch_us(api_timestamp_utc)) // 60000000 AS age_minutes
FROM ({READINGS})
GROUP BY city, latitude, longitude, api_timestamp_utc HAVING last_poll > api_timestamp_utc + INTERVAL 3 HOUR
"""
