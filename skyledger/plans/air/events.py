"""Transform broker messages into *events* and *readings*.

An event is the first valid arrival of an ``event_id`` and is stored in Silver. A reading is an event that
also has coordinates and a source. Readings are stored in the star schema and feed all reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.air import (
    aqi_category,
    has_location_and_source,
    is_valid_event,
)
from skyledger.functions.columns import nan_to_null
from skyledger.functions.payloads import parse_json_strict
from skyledger.functions.times import parse_instant, parse_utc_minute
from skyledger.operators.dedup import first_per_key
from skyledger.operators.reshape import with_computed_once
from skyledger.plans.air.tables import SILVER
from skyledger.schemas import (
    AIR_BRONZE,
    AIR_MEASURES,
    AIR_PAYLOAD,
    COORDINATES,
    to_struct_type,
)
from skyledger.sources.inputs import read_input


def unpack_payloads(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the 15 event fields, leaving timestamps as strings. All are null if it is malformed."""
    event = parse_json_strict(
        F.try_validate_utf8(F.col("payload").cast("string")),
        to_struct_type(AIR_PAYLOAD),
    )
    return (
        with_computed_once(messages, {"payload": event})
        .select("*", "payload.*")
        .drop("payload")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the 15 typed event fields. Malformed messages are kept and never raise an error."""
    return unpack_payloads(messages).withColumns(
        {
            "timestamp_utc": parse_instant("timestamp_utc"),
            "timestamp_ist": parse_instant("timestamp_ist"),
            "api_timestamp_utc": parse_utc_minute("api_timestamp_utc"),
        }
    )


def build_bronze_rows(messages: DataFrame, clock: Column) -> DataFrame:
    """Build one Bronze row per message, using ``clock`` as the ingestion timestamp."""
    bronze = parse_messages(messages).withColumns(
        {"arrival_id": F.col("message_id"), "ingestion_timestamp": clock}
    )
    return bronze.select(*AIR_BRONZE)


def build_silver_events(bronze: DataFrame) -> DataFrame:
    """Validate, deduplicate and classify Bronze rows, converting NaN to null.

    Validation runs before deduplication so that an invalid first arrival does not mask a valid redelivery.
    """
    events = first_per_key(bronze.filter(is_valid_event()), ["event_id"], "arrival_id")
    numeric_cols = {name: nan_to_null(name) for name in (*COORDINATES, *AIR_MEASURES)}
    return events.withColumns(
        {**numeric_cols, "aqi_category": aqi_category("us_aqi")}
    ).select(*SILVER.columns)


def filter_fact_eligible(events: DataFrame) -> DataFrame:
    """Return events that have the coordinates and source required by the fact table."""
    return events.filter(has_location_and_source())


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events from the Bronze table in ``data_dir``."""
    return build_silver_events(read_input(spark, data_dir, "aqi_events"))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from the Bronze table in ``data_dir`` as a single query plan, without persisting anything."""
    return filter_fact_eligible(load_events(spark, data_dir))
