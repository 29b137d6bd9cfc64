"""DuckDB reference query for the IDs emitted by the event feed, used in tests to verify the streaming job."""

from skyledger.plans.air.events_sql import MESSAGE_EVENTS

VALID_EVENT_IDS = f"SELECT event_id FROM ({MESSAGE_EVENTS})"
