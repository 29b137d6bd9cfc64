"""Builders for small test input rows. All locations, readings and payloads are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import AIR_MEASURES, INPUT_TABLES, WEATHER_MEASURES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2026, 9, 1, tzinfo=UTC)
CALM_WEATHER = {
    **dict.fromkeys(WEATHER_MEASURES, 1),
    "temperature_2m": 20.0,
    "surface_pressure": 1000.0,
}
CLEAN_AIR = dict.fromkeys(AIR_MEASURES, 10.0)


def at(hours: float = 0, **delta_kwargs: float) -> datetime:
    """Return the UTC datetime at the given offset from ``START``."""
    return START + timedelta(hours=hours, **delta_kwargs)


def wall_clock_time(hours: float = 0, **delta_kwargs: float) -> datetime:
    """Return the naive datetime at the given offset from ``START``."""
    return at(hours, **delta_kwargs).replace(tzinfo=None)


def format_iso_minutes(hours: float) -> str:
    return wall_clock_time(hours).isoformat(timespec="minutes")


def _make_arrow_table(columns: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a flat DDL schema such as ``"key string, step bigint"``."""
    columns = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        _make_arrow_table(columns, [dict(zip(columns, row)) for row in rows]), schema
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    columns = INPUT_TABLES[table_name]
    schema = ", ".join(map(" ".join, columns.items()))
    return make_df(
        spark, schema, [tuple(row.get(name) for name in columns) for row in rows]
    )


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given input table. Any other missing input table is created empty."""
    for name, columns in INPUT_TABLES.items():
        table_dir = Path(input_dir, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(_make_arrow_table(columns, tables.get(name, [])), part_file)
    return str(input_dir)


def location(location_id: int | None, **fields) -> dict:
    defaults = {
        "city": "Alder",
        "district": "North",
        "state": "Vale",
        "country": "Testland",
        "timezone": "UTC",
    }
    coordinates = {"latitude": 10.0, "longitude": 20.0 + (location_id or 0) % 100}
    return {
        "location_id": location_id,
        **defaults,
        **coordinates,
        "batch_id": 1,
        **fields,
    }


def site(site_id: int, **fields) -> dict:
    return {
        "site_id": site_id,
        "city": "Alder",
        "latitude": 10.0,
        "longitude": 21.0,
        "batch_id": 1,
        **fields,
    }


def make_hourly_body(times: list, **arrays) -> str:
    """Build an hourly weather JSON body. Integers in ``times`` are hour offsets from ``START``."""
    timestamps = [
        format_iso_minutes(time) if isinstance(time, int) else time for time in times
    ]
    hourly = {
        "time": timestamps,
        **{name: [value] * len(timestamps) for name, value in CALM_WEATHER.items()},
        **arrays,
    }
    return json.dumps(
        {
            "elevation": 12,
            "timezone": "UTC",
            "hourly_units": {"rain": "mm"},
            "hourly": hourly,
        }
    )


def make_document(location_id: int, body: str, data_year: int = 2026) -> dict:
    return {"location_id": location_id, "data_year": data_year, "body": body}


def manifest(
    location_id: int, record_count: int = 2, data_year: int = 2026, **fields
) -> dict:
    lineage = {
        "ingested_at_utc": START,
        "source": "archive",
        "api_url": "https://archive.invalid",
    }
    coverage = {
        "start_date": START.date(),
        "end_date": START.date(),
        "record_count": record_count,
    }
    return location(location_id, data_year=data_year, **coverage, **lineage, **fields)


def make_response(
    response_id: int,
    location_id: int,
    body: str | None,
    kind: str = "incremental",
    **fields,
) -> dict:
    request = {
        "request_kind": kind,
        "start_date": date(2026, 9, 1),
        "end_date": date(2026, 9, 1),
    }
    return {
        "response_id": response_id,
        **make_document(location_id, body),
        **request,
        "fetched_at": START,
        **fields,
    }


def make_snapshot(
    snapshot_id: int, results, batch_id: int = 1, polled_at: datetime = START
) -> dict:
    """Build a snapshot row with ``results`` as its body, serialized to JSON unless it is a string or None."""
    body = (
        results if results is None or isinstance(results, str) else json.dumps(results)
    )
    return {
        "snapshot_id": snapshot_id,
        "batch_id": batch_id,
        "polled_at": polled_at,
        "body": body,
    }


def weather_now(hours: float = 0, **fields) -> dict:
    return {"current": {"time": format_iso_minutes(hours), **CALM_WEATHER, **fields}}


def air_now(**fields) -> dict:
    return {"current": {"time": format_iso_minutes(0), **CLEAN_AIR, **fields}}


def make_fact(
    weather_id: int,
    location_id: int,
    local_time: datetime,
    label: str = "historical",
    **measures,
) -> dict:
    key = {
        "weather_id": weather_id,
        "location_id": location_id,
        "local_time": local_time,
    }
    return {**key, "data_granularity": label, **CALM_WEATHER, **measures}


def make_event(arrival_id: int, time: datetime | None = START, **fields) -> dict:
    """Build a valid Bronze row. ``event_id`` is derived from ``arrival_id`` unless overridden."""
    times = dict.fromkeys(("timestamp_utc", "timestamp_ist", "api_timestamp_utc"), time)
    metadata = {
        "event_id": f"e{arrival_id:04d}",
        "city": "Alder",
        "latitude": 10.0,
        "longitude": 21.0,
        "source": "net",
    }
    return {
        "arrival_id": arrival_id,
        **metadata,
        **times,
        **CLEAN_AIR,
        "ingestion_timestamp": time or START,
        **fields,
    }


def payload(event_id: str, time: datetime = START, **fields) -> str:
    times = {
        "timestamp_utc": time.isoformat(),
        "timestamp_ist": time.isoformat(),
        "api_timestamp_utc": format_iso_minutes(0),
    }
    metadata = {
        "event_id": event_id,
        "city": "Alder",
        "latitude": 10.0,
        "longitude": 21.0,
        "source": "net",
    }
    return json.dumps({**metadata, **times, **CLEAN_AIR, **fields})


def message(
    message_id: int, content: str | bytes | None, enqueued_at: datetime = START
) -> dict:
    payload_bytes = content.encode() if isinstance(content, str) else content
    return {
        "message_id": message_id,
        "enqueued_at": enqueued_at,
        "payload": payload_bytes,
    }
