"""DuckDB statements of what the collector publishes and reports. Tests compare the jobs with them."""

from skyledger.plans.snapshots_sql import (
    join_results_to_locations,
    request_batches,
    parse_snapshot_results,
)
from skyledger.schemas import AIR_MEASURES


def _format_iso_timestamp(minutes: int, offset: str) -> str:
    clock = f"make_timestamp(epoch_us(polled_at)) + INTERVAL {minutes} MINUTE"
    return f"replace(strftime({clock}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '{offset}'"


REQUEST_BATCHES = request_batches("aqi_cities", "site")

PUBLISHED_EVENTS = f"""
SELECT snapshot_id, site_id, md5(concat_ws('/', site_id, epoch_us(polled_at), 'grid-model')) AS event_id,
       city, latitude, longitude, {_format_iso_timestamp(0, "+00:00")} AS timestamp_utc,
       {_format_iso_timestamp(330, "+05:30")} AS timestamp_ist,
       time AS api_timestamp_utc, {", ".join(AIR_MEASURES)}, 'grid-model' AS source
FROM ({join_results_to_locations("aqi_snapshots", "aqi_cities", "site_id", AIR_MEASURES)})
WHERE time IS NOT NULL AND {" + ".join(AIR_MEASURES)} IS NOT NULL
"""

POLL_REPORT = f"""
SELECT poll.snapshot_id, count(site.site_id)::INT AS site_count, any_value(len(results))::INT AS result_count,
       CASE WHEN result_count IS NULL THEN 'unreadable' WHEN result_count <> site_count THEN 'count_mismatch'
            WHEN count(event_id) = 0 THEN 'no_events' ELSE 'sent' END AS status,
       count(event_id)::INT AS events_sent,
       coalesce(list(site.site_id ORDER BY site.site_id) FILTER (site.site_id IS NOT NULL AND event_id IS NULL), [])
           AS skipped_sites
FROM ({parse_snapshot_results("aqi_snapshots")}) AS poll
LEFT JOIN aqi_cities AS site USING (batch_id)
LEFT JOIN ({PUBLISHED_EVENTS}) AS sent ON sent.snapshot_id = poll.snapshot_id AND sent.site_id = site.site_id
GROUP BY poll.snapshot_id
"""
