"""Table definitions for the air-quality layers."""

from dataclasses import replace

from skyledger.schemas import AIR_BRONZE, EVENT_TIMES, POLLUTANTS, SITE, columns_of_type
from skyledger.sources.layout import (
    TableSpec,
    partition_by_utc_date,
    partition_by_value,
)

_TIMES_AND_MEASURES = {
    **columns_of_type(EVENT_TIMES, "timestamp"),
    "us_aqi": "double",
    "aqi_category": "string",
    **columns_of_type(POLLUTANTS, "double"),
}
_BY_INGESTION_DATE = (partition_by_utc_date("ingestion_date", "ingestion_timestamp"),)

BRONZE = TableSpec(
    "air_bronze",
    "aqi_events",
    "Every message that arrived, typed but unchecked",
    AIR_BRONZE,
    key=("ingestion_timestamp", "arrival_id"),
    partitions=_BY_INGESTION_DATE,
    split_by="arrival_id",
    behind_view=True,
)

QUARANTINE = TableSpec(
    "air_bronze",
    "rejected_events",
    "Arrivals that did not become facts, with the reason",
    {**AIR_BRONZE, "reason": "string"},
    key=BRONZE.key,
    partitions=_BY_INGESTION_DATE,
)

SILVER = TableSpec(
    "air_silver",
    "aqi_events",
    "The first valid arrival of each event, classified",
    {
        "event_id": "string",
        **SITE,
        **_TIMES_AND_MEASURES,
        "source": "string",
        "ingestion_timestamp": "timestamp",
    },
    key=("event_id",),
    partitions=(partition_by_utc_date("event_date", "timestamp_utc"),),
    sort_by=("city", "timestamp_utc"),
    behind_view=True,
)

LIVE_EVENTS = replace(
    SILVER,
    layer="air_live",
    name="events",
    comment="The first valid arrival of each event however late it came, from which the live views are fed",
    sort_by=("timestamp_utc",),
)

DIM_LOCATION = TableSpec(
    "air_gold",
    "dim_location",
    "Places at which air quality was measured",
    {"location_key": "bigint", **SITE},
    key=tuple(SITE),
)

DIM_DATE = TableSpec(
    "air_gold",
    "dim_date",
    "UTC dates with readings; weeks begin on Sunday",
    {
        "date_key": "int",
        "date": "date",
        **columns_of_type(("year", "quarter", "month"), "int"),
        "month_name": "string",
        **columns_of_type(("day", "day_of_week"), "int"),
        "day_name": "string",
    },
    key=("date",),
    tiny=True,
)

DIM_SOURCE = TableSpec(
    "air_gold",
    "dim_source",
    "Providers of readings",
    {"source_key": "int", "source": "string"},
    key=("source",),
)

# An event's timestamp is immutable in Silver, so a duplicate fact can only be in the same date partition.
FACT = TableSpec(
    "air_gold",
    "fact_air_quality",
    "One reading per event, keyed to the dimensions",
    {
        "event_id": "string",
        "location_key": "bigint",
        **columns_of_type(("date_key", "source_key"), "int"),
        **_TIMES_AND_MEASURES,
        "ingestion_timestamp": "timestamp",
    },
    key=("date_key", "event_id"),
    partitions=(partition_by_value("date_key"),),
    sort_by=("location_key", "timestamp_utc"),
)

LAYERS = (BRONZE, SILVER, DIM_LOCATION, DIM_DATE, DIM_SOURCE, FACT)
