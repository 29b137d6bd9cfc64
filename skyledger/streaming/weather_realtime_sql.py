"""DuckDB reference query for the facts after all snapshots, omitting new IDs. Used in tests to verify the streaming job."""

from skyledger.plans.weather.gold_sql import upserted_facts
from skyledger.plans.weather.landing_sql import OBSERVATIONS

_LATEST_OBSERVATIONS = f"""
FROM ({OBSERVATIONS}) QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY location_id, local_time)
"""

FACTS_AFTER_SNAPSHOTS = upserted_facts(_LATEST_OBSERVATIONS, "'realtime'")
