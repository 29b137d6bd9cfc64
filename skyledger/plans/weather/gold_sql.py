"""DuckDB statements of the Gold job and its checks, without new ids. Tests compare the jobs with them."""

from skyledger.plans.weather.silver_sql import CLEANED_HOURS, deduplicate_hours
from skyledger.schemas import WEATHER_MEASURES


def upserted_facts(incoming: str, label: str) -> str:
    """``weather_facts`` after an upsert. ``label`` is an expression over the row ``stored``."""
    values = {name: f"incoming.{name}" for name in WEATHER_MEASURES}
    values["weather_code"] = "trunc(incoming.weather_code)::INT"
    measures = (
        f"if(incoming.local_time IS NULL, stored.{name}, {value}) AS {name}"
        for name, value in values.items()
    )
    return f"""
    SELECT location_id, strftime(local_time, '%Y%m%d')::INT AS date_key, hour(local_time)::INT AS time_key, local_time,
           if(incoming.local_time IS NULL, stored.data_granularity, {label}) AS data_granularity, {", ".join(measures)}
    FROM weather_facts AS stored FULL JOIN ({incoming}) AS incoming USING (location_id, local_time)
    """


def facts_after_loading(hours: str) -> str:
    incoming = f"SELECT * FROM ({deduplicate_hours(hours)}) SEMI JOIN locations USING (location_id)"
    return upserted_facts(incoming, "coalesce(stored.data_granularity, 'historical')")


FACTS_AFTER_GOLD_LOAD = facts_after_loading(CLEANED_HOURS)

QUALITY_CHECKS = """
SELECT 'duplicate_locations' AS check_name, count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT location_id FROM locations GROUP BY location_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_location_rows', count(*), count(*) > 0 FROM locations
UNION ALL SELECT 'dim_date_rows', count(DISTINCT local_time::DATE), true FROM weather_facts
UNION ALL SELECT 'dim_time_rows', 24, true
UNION ALL SELECT 'fact_rows', count(*), count(*) > 0 FROM weather_facts
"""

CONSTRAINT_VIOLATIONS = f"""
WITH facts AS (
    SELECT location_id, local_time FROM weather_facts UNION ALL SELECT location_id, local_time FROM ({CLEANED_HOURS})
)
SELECT *, violations = 0 AS passed FROM (
    SELECT 'location_id_not_null' AS constraint_name, count(*) - count(location_id) AS violations FROM location_edits
    UNION ALL SELECT 'location_id_unique', count(*)
              FROM (FROM location_edits QUALIFY count(location_id) OVER (PARTITION BY location_id) > 1)
    UNION ALL SELECT 'city_not_null', count(*) - count(city) FROM location_edits
    UNION ALL SELECT 'text_length', count(*) FROM location_edits
              WHERE greatest(length(city), length(district), length(state)) > 150
                 OR greatest(length(country), length(timezone)) > 100
    UNION ALL SELECT 'fact_key_unique', count(*)
              FROM (FROM facts QUALIFY count(*) OVER (PARTITION BY location_id, local_time) > 1)
    UNION ALL SELECT 'fact_location_fk', count(*) FROM facts ANTI JOIN location_edits USING (location_id)
    UNION ALL SELECT 'fact_date_fk', count(*) FROM facts
              WHERE local_time::DATE NOT IN (SELECT local_time::DATE FROM weather_facts)
    UNION ALL SELECT 'fact_time_fk', count(*) FROM facts WHERE hour(local_time) NOT BETWEEN 0 AND 23
)
"""
