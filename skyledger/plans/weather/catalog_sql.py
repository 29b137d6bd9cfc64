"""DuckDB reference queries for the catalog jobs. Tests compare the job output against them.

DuckDB lacks Unicode decomposition, so queries that use ``NORMALIZED_LOCATION_COLUMNS`` need a registered ``tidy`` UDF.
"""

from skyledger.plans.snapshots_sql import request_batches, nan_to_null
from skyledger.plans.weather.tables import MAX_TEXT_LENGTHS
from skyledger.schemas import COORDINATES, LOCATION, LOCATION_ATTRIBUTES

NORMALIZED_LOCATION_COLUMNS = ", ".join(
    f"tidy({name}) AS {name}" if name in MAX_TEXT_LENGTHS else name
    for name in LOCATION_ATTRIBUTES
)

_MISSING = {
    name: f"{nan_to_null(name) if name in COORDINATES else name} IS NULL"
    for name in LOCATION
}

CATALOG_VIOLATIONS = """
SELECT line_id, 'duplicate_id' AS rule_name, 'location_id' AS column_name, location_id
FROM location_edits QUALIFY count(location_id) OVER (PARTITION BY location_id) > 1
""" + "".join(
    f"UNION ALL SELECT line_id, 'null_value', '{name}', location_id FROM location_edits WHERE {is_missing}\n"
    for name, is_missing in _MISSING.items()
)

EDITED_LOCATIONS = f"""
WITH stored AS (SELECT location_id, {NORMALIZED_LOCATION_COLUMNS} FROM locations),
accepted AS (
    SELECT * FROM (SELECT location_id, {NORMALIZED_LOCATION_COLUMNS} FROM location_edits
                   QUALIFY count(*) OVER (PARTITION BY location_id) = 1)
    WHERE NOT ({" OR ".join(_MISSING.values())})
      AND greatest(length(city), length(district), length(state)) <= 150
      AND greatest(length(country), length(timezone)) <= 100
)
SELECT accepted.*, CASE WHEN stored.location_id IS NULL THEN 'inserted'
                        WHEN accepted <> stored THEN 'updated' ELSE 'unchanged' END AS outcome
FROM accepted LEFT JOIN stored ON stored.location_id = accepted.location_id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN accepted USING (location_id)
"""

REQUEST_BATCHES = request_batches("locations", "location")
