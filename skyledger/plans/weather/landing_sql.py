"""DuckDB statements of what snapshots give. Tests compare the jobs with them."""

from skyledger.plans.snapshots_sql import (
    join_results_to_locations,
    parse_snapshot_results,
    parse_local_time,
)
from skyledger.plans.weather.documents_sql import MEASURES
from skyledger.schemas import LOCATION, WEATHER_MEASURES

OBSERVATIONS = f"""
SELECT snapshot_id, strftime(make_timestamp(epoch_us(polled_at)), '%Y%m%dT%H%M%SZ') AS run_stamp, {", ".join(LOCATION)},
       {parse_local_time("time")} AS local_time, 'realtime' AS data_granularity, {MEASURES}, polled_at
FROM ({join_results_to_locations("weather_snapshots", "locations", "location_id", WEATHER_MEASURES)})
WHERE local_time IS NOT NULL
"""

LANDED_ROWS = f"SELECT * EXCLUDE (polled_at) FROM ({OBSERVATIONS})"

SKIPPED_SNAPSHOTS = f"""
SELECT snapshot_id, batch_id, polled_at,
       CASE WHEN results IS NULL THEN 'unreadable'
            WHEN len(results) <> (SELECT count(*) FROM locations WHERE batch_id = poll.batch_id) THEN 'count_mismatch'
            ELSE 'no_valid_time' END AS reason
FROM ({parse_snapshot_results("weather_snapshots")}) AS poll ANTI JOIN ({OBSERVATIONS}) USING (snapshot_id)
"""
