"""Table definitions for the Bronze, Silver and Gold weather layers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import (
    COORDINATES,
    DATE_RANGE,
    DOCUMENT_KEY,
    LOCATION,
    SNAPSHOT,
    WEATHER_DOCUMENT,
    WEATHER_FACT_MEASURES,
    WEATHER_MANIFEST,
    WEATHER_MEASURES,
    WEATHER_RESPONSE,
    columns_of_type,
)
from skyledger.sources.layout import (
    SINGLE_PARTITION,
    Partition,
    TableSpec,
    partition_by_utc_date,
    partition_by_value,
)

# Values of data_granularity for rows from the hourly archive and from current-weather snapshots.
HISTORICAL, REALTIME = "historical", "realtime"

# Maximum length, in characters, that the warehouse accepts for each location string column.
MAX_TEXT_LENGTHS = {
    "city": 150,
    "district": 150,
    "state": 150,
    "country": 100,
    "timezone": 100,
}

DOCUMENT_KEY_COLUMNS = list(DOCUMENT_KEY)

# History up to this date is backfilled in yearly batches; later data is fetched and loaded daily.
BACKFILL_CUTOFF = date(2026, 8, 31)


def _by_location_block(location_blocks: str) -> Partition:
    """Assign ranges of 256 location IDs round-robin to at most ``location_blocks`` partitions.

    More partitions mean less data is rewritten when only a few locations change. However, a daily load touches
    every partition, and each costs a file write, a listing and a swap regardless of its row count.
    """

    def compute_block(location_id: str) -> Column:
        return F.pmod(F.shiftright(location_id, 8), F.lit(int(location_blocks)))

    return Partition("location_block", "int", ["location_id"], compute_block)


def _document_partitions(location_blocks: str) -> tuple[Partition, ...]:
    return partition_by_value("data_year"), _by_location_block(location_blocks)


def _fact_partitions(
    cutoff: str, live_hours: str, location_blocks: str
) -> tuple[Partition, ...]:
    """Partition facts by period (yearly up to ``cutoff``, every ``live_hours`` after it), then by location block.

    A period is identified by its end date, so it only contains facts from that date or earlier in the same year.
    """
    cutoff_date = F.lit(date.fromisoformat(cutoff))

    def compute_period_end(local_time: str) -> Column:
        day = F.to_date(local_time)
        end_of_year = F.make_date(F.year(local_time), F.lit(12), F.lit(31))
        return F.when(day <= cutoff_date, F.least(end_of_year, cutoff_date)).otherwise(
            day
        )

    def compute_first_hour(local_time: str) -> Column:
        hour = F.hour(local_time)
        return F.when(F.to_date(local_time) <= cutoff_date, 0).otherwise(
            hour - hour % int(live_hours)
        )

    intraday = (
        [Partition("first_hour", "int", ["local_time"], compute_first_hour)]
        if int(live_hours) < 24
        else []
    )
    return (
        Partition("period_end", "date", ["local_time"], compute_period_end),
        *intraday,
        _by_location_block(location_blocks),
    )


_BLOCKS = {"location_blocks": "16"}
_FORMER_BLOCKS = {"location_blocks": "256"}
_BY_POLL_DATE = partition_by_utc_date("poll_date", "polled_at")
_MEASURES = columns_of_type(WEATHER_MEASURES, "double")

# Bronze

# Each yearly document is close to 1 MB of text. Small row groups keep readers from loading thousands at once.
DOCUMENTS = TableSpec(
    "weather_bronze",
    "documents",
    "The provider's hourly JSON, one document per location and year, with its number of entries and its last hour",
    {**WEATHER_DOCUMENT, "stored_count": "int", "latest_time": "timestamp_ntz"},
    key=DOCUMENT_KEY_COLUMNS,
    settings=_BLOCKS,
    former_settings=_FORMER_BLOCKS,
    partitions_for=_document_partitions,
    row_group_mb=8,
)

MANIFESTS = TableSpec(
    "weather_bronze",
    "manifests",
    "Place, date range, entry count and lineage of each document",
    WEATHER_MANIFEST,
    key=DOCUMENT_KEY_COLUMNS,
    partitions=(partition_by_value("data_year"),),
)

REJECTED_RESPONSES = TableSpec(
    "weather_bronze",
    "rejected_responses",
    "Archive responses that were not applied, with the reason",
    {**WEATHER_RESPONSE, "status": "string"},
    key=("response_id",),
)

HANDLED_RESPONSES = TableSpec(
    "weather_bronze",
    "handled_responses",
    "A line when Bronze has taken or rejected a response, and a second when the run has finished with it",
    {
        "response_id": "bigint",
        **DOCUMENT_KEY,
        **columns_of_type(("is_full", "accepted", "finished"), "boolean"),
    },
    key=("response_id", "finished"),
)

REQUESTS = TableSpec(
    "weather_bronze",
    "requests",
    "What a fetcher should ask the provider for, as planned on each run date",
    {
        **DOCUMENT_KEY,
        "request_kind": "string",
        **DATE_RANGE,
        "expected_hours": "int",
        **COORDINATES,
        "timezone": "string",
        "run_date": "date",
    },
    key=(*DOCUMENT_KEY_COLUMNS, "request_kind", "run_date"),
    partitions=(partition_by_value("run_date", "date"),),
    split_by="location_id",
)

RAW_SNAPSHOTS = TableSpec(
    "weather_bronze",
    "snapshots",
    "The provider's JSON on current weather, as it was landed",
    {**SNAPSHOT, "run_stamp": "string"},
    key=("polled_at", "snapshot_id"),
    partitions=(_BY_POLL_DATE,),
)

# Silver

HOURLY_ROWS = TableSpec(
    "weather_silver",
    "hourly",
    "Typed and cleaned hours of each document, with their place",
    {**LOCATION, "local_time": "timestamp_ntz", **_MEASURES, "data_year": "int"},
    key=(*DOCUMENT_KEY_COLUMNS, "local_time"),
    settings=_BLOCKS,
    former_settings=_FORMER_BLOCKS,
    partitions_for=_document_partitions,
)

CLEANED_DOCUMENTS = TableSpec(
    "weather_silver",
    "cleaned_documents",
    "The documents that the finished daily runs of each date cleaned",
    {**DOCUMENT_KEY, "run_date": "date"},
    key=(*DOCUMENT_KEY_COLUMNS, "run_date"),
    partitions=(partition_by_value("run_date", "date"),),
)

REALTIME_ROWS = TableSpec(
    "weather_silver",
    "realtime",
    "One row per snapshot and location",
    {
        "snapshot_id": "bigint",
        "run_stamp": "string",
        **LOCATION,
        "local_time": "timestamp_ntz",
        "data_granularity": "string",
        **_MEASURES,
        "polled_at": "timestamp",
    },
    key=("polled_at", "snapshot_id", "location_id", "local_time"),
    partitions=(_BY_POLL_DATE, Partition("local_date", "date", ["local_time"])),
)

SKIPPED_SNAPSHOTS = TableSpec(
    "weather_silver",
    "skipped_snapshots",
    "Snapshots that gave no rows, with the reason",
    {
        "snapshot_id": "bigint",
        "batch_id": "bigint",
        "polled_at": "timestamp",
        "reason": "string",
    },
    key=("snapshot_id",),
)

# Gold

DIM_LOCATION = TableSpec(
    "weather_gold",
    "dim_location",
    "The catalogue's places, with tidied names",
    LOCATION,
    key=("location_id",),
    partitions=SINGLE_PARTITION,
)

DIM_DATE = TableSpec(
    "weather_gold",
    "dim_date",
    "Local dates with observations; weeks are ISO weeks and begin on Monday",
    {
        "date_key": "int",
        "full_date": "date",
        **columns_of_type(("year", "quarter", "month"), "int"),
        "month_name": "string",
        "day": "int",
        "day_name": "string",
        **columns_of_type(("day_of_week", "week_of_year"), "int"),
    },
    key=("date_key",),
    partitions=SINGLE_PARTITION,
    tiny=True,
)

DIM_TIME = TableSpec(
    "weather_gold",
    "dim_time",
    "The 24 hours of the day",
    {
        **columns_of_type(("time_key", "hour", "minute", "hour_12"), "int"),
        **columns_of_type(("am_pm", "time_label", "day_period"), "string"),
    },
    key=("time_key",),
    partitions=SINGLE_PARTITION,
    tiny=True,
)

# Partitioning matches the load pattern: per affected location block, a realtime batch rewrites one live period
# and a backfill rewrites one year. With many locations and frequent polls, create the lake with live_hours=1.
FACT = TableSpec(
    "weather_gold",
    "fact_weather_hourly",
    "One observation per location and local time",
    {
        **columns_of_type(("weather_id", "location_id"), "bigint"),
        **columns_of_type(("date_key", "time_key"), "int"),
        "local_time": "timestamp_ntz",
        "data_granularity": "string",
        **WEATHER_FACT_MEASURES,
    },
    key=("location_id", "local_time"),
    settings={"cutoff": BACKFILL_CUTOFF.isoformat(), "live_hours": "24", **_BLOCKS},
    former_settings=_FORMER_BLOCKS,
    partitions_for=_fact_partitions,
    defaults={"data_granularity": HISTORICAL},
)

FACT_LOADS = TableSpec(
    "weather_gold",
    "fact_loads",
    "Each attempt to load facts, with the highest weather_id that it reserved",
    {
        "started_at": "timestamp",
        **columns_of_type(("offered", "set_aside", "last_weather_id"), "bigint"),
        "latest_time": "timestamp_ntz",
    },
    tiny=True,
)

REJECTED_FACTS = TableSpec(
    "weather_gold",
    "rejected_facts",
    "Observations that violate a constraint of the star, with the reason",
    {
        "location_id": "bigint",
        "local_time": "timestamp_ntz",
        **WEATHER_FACT_MEASURES,
        "reason": "string",
    },
    key=FACT.key,
)
