"""Schemas for the inputs and layers, as ordered mappings of column name to SQL type."""

from collections.abc import Iterable, Mapping

Columns = Mapping[str, str]


def columns_of_type(names: Iterable[str], sql_type: str) -> dict[str, str]:
    """Map each column name to the same SQL type."""
    return dict.fromkeys(names, sql_type)


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def to_struct_type(columns: Columns) -> str:
    """Format columns as a struct type string for JSON schemas."""
    return f"struct<{to_ddl(columns)}>"


# Locations

COORDINATES = columns_of_type(("latitude", "longitude"), "double")
LOCATION_ATTRIBUTES = {
    **columns_of_type(("city", "district", "state", "country"), "string"),
    **COORDINATES,
    "timezone": "string",
}
LOCATION = {"location_id": "bigint", **LOCATION_ATTRIBUTES}
SITE = {"city": "string", **COORDINATES}

# Weather. Observation times are local wall-clock times. Measure names match the provider's field names.

WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "weather_code",
    "cloud_cover",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
)

DOCUMENT_KEY = {"location_id": "bigint", "data_year": "int"}
DATE_RANGE = columns_of_type(("start_date", "end_date"), "date")
WEATHER_DOCUMENT = {**DOCUMENT_KEY, "body": "string"}
WEATHER_MANIFEST = {
    **DOCUMENT_KEY,
    **LOCATION_ATTRIBUTES,
    **DATE_RANGE,
    "record_count": "int",
    "ingested_at_utc": "timestamp",
    "source": "string",
    "api_url": "string",
    "last_incremental_start": "date",
    "last_incremental_end": "date",
}
WEATHER_RESPONSE = {
    "response_id": "bigint",
    **DOCUMENT_KEY,
    "request_kind": "string",
    **DATE_RANGE,
    "fetched_at": "timestamp",
    "body": "string",
}
WEATHER_FACT_MEASURES = {
    **columns_of_type(WEATHER_MEASURES, "double"),
    "weather_code": "int",
}
WEATHER_OBSERVATION = {
    "weather_id": "bigint",
    "location_id": "bigint",
    "local_time": "timestamp_ntz",
    "data_granularity": "string",
    **WEATHER_FACT_MEASURES,
}

# One raw API response with the current conditions for a batch of locations.
SNAPSHOT = {
    "snapshot_id": "bigint",
    "batch_id": "bigint",
    "polled_at": "timestamp",
    "body": "string",
}

# Air quality. Timestamps are absolute instants. Measure names match the provider's field names.

POLLUTANTS = (
    "pm2_5",
    "pm10",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
)
AIR_MEASURES = ("us_aqi", *POLLUTANTS)
EVENT_TIMES = ("timestamp_utc", "timestamp_ist", "api_timestamp_utc")

AIR_EVENT = {
    "event_id": "string",
    **SITE,
    **columns_of_type(EVENT_TIMES, "timestamp"),
    **columns_of_type(AIR_MEASURES, "double"),
    "source": "string",
}
AIR_PAYLOAD = {**AIR_EVENT, **columns_of_type(EVENT_TIMES, "string")}
AIR_BRONZE = {"arrival_id": "bigint", **AIR_EVENT, "ingestion_timestamp": "timestamp"}
MESSAGE = {"message_id": "bigint", "enqueued_at": "timestamp", "payload": "binary"}

# Schemas of the tables in an input directory, each stored as <name>.parquet.
INPUT_TABLES: Mapping[str, Columns] = {
    "locations": {**LOCATION, "batch_id": "bigint"},
    "location_edits": {"line_id": "bigint", **LOCATION},
    "weather_archive": WEATHER_DOCUMENT,
    "weather_manifests": WEATHER_MANIFEST,
    "weather_responses": WEATHER_RESPONSE,
    "weather_snapshots": SNAPSHOT,
    "weather_facts": WEATHER_OBSERVATION,
    "aqi_cities": {"site_id": "bigint", **SITE, "batch_id": "bigint"},
    "aqi_snapshots": SNAPSHOT,
    "aqi_messages": MESSAGE,
    "aqi_events": AIR_BRONZE,
}
