"""An always-on feed of valid events, for consumers that cannot wait for the next scheduled Silver run.

Deduplication needs no table lookups. Spark's state store retains each ID until the watermark passes it, so batch
cost does not grow with history. One complete row is kept from the first batch containing the ID; if duplicates
within that batch differ, the choice is nondeterministic. A duplicate timestamped more than the allowed lateness
after the original is emitted again. Silver, which always keeps the first arrival, remains the source of truth.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.air import aqi_category, is_valid_event
from skyledger.plans.air.events import parse_messages
from skyledger.schemas import AIR_EVENT
from skyledger.sources.inputs import stream_input
from skyledger.sources.lake import Lake
from skyledger.sources.layout import TableSpec, partition_by_utc_date
from skyledger.streaming.air_layers import ALLOWED_LATENESS
from skyledger.streaming.runner import append_stream_to_table

EVENT_FEED = TableSpec(
    "air_live",
    "event_feed",
    "Valid events as they arrive, without redeliveries",
    {**AIR_EVENT, "aqi_category": "string"},
    partitions=(partition_by_utc_date("event_date", "timestamp_utc"),),
)


def deduplicate_events(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Deduplicate a stream by ``event_id`` and drop rows older than the watermark."""
    watermark_delay = f"{int(lateness.total_seconds())} seconds"
    return events.withWatermark(
        "timestamp_utc", watermark_delay
    ).dropDuplicatesWithinWatermark(["event_id"])


def run_event_feed(lake: Lake, messages: DataFrame, every: str | None = None) -> None:
    """Append valid, deduplicated events from a message stream to the feed."""
    events = deduplicate_events(parse_messages(messages).filter(is_valid_event()))
    classified = events.withColumn("aqi_category", aqi_category("us_aqi"))
    append_stream_to_table(
        classified, lake.checkpoint("air_event_feed"), lake.table(EVENT_FEED), every
    )


def aqi_watermark_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages in an input directory and return the resulting event feed."""
    lake = Lake.scratch(spark)
    run_event_feed(lake, stream_input(spark, data_dir, "aqi_messages"))
    return lake.table(EVENT_FEED).read()
