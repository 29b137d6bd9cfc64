"""Streaming jobs that publish air-quality snapshots to a topic and load Bronze, Silver and the Gold star schema.

Each job reads the previous stage's output and is append-only, so every layer can itself be read as a stream.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.plans.air.collector import (
    DEFAULT_SOURCE,
    DEFAULT_TOPIC,
    publish_snapshots,
)
from skyledger.plans.air.events import (
    build_bronze_rows,
    filter_fact_eligible,
    build_silver_events,
)
from skyledger.plans.air.layers import set_up_layers
from skyledger.plans.air.reports import city_summary
from skyledger.plans.air.star import load_star, read_star_readings
from skyledger.plans.air.tables import BRONZE, LIVE_EVENTS, SILVER
from skyledger.session import cached, spread
from skyledger.sources.inputs import read_input, stream_input
from skyledger.sources.lake import Lake
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.event_store import EventStore
from skyledger.streaming.runner import run_foreach_batch
from skyledger.streaming.silver_log import BatchFigures, SilverBatchLog

log = logging.getLogger(__name__)

ALLOWED_LATENESS = timedelta(hours=24)


def run_collector(
    lake: Lake,
    snapshots_df: DataFrame,
    sites_df: DataFrame,
    topic: Topic,
    source: str = DEFAULT_SOURCE,
) -> None:
    """Publish events from newly landed snapshots. A replay resends the same IDs, which Silver deduplicates."""

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        publish_snapshots(spread(batch_df), sites_df, topic, source)

    run_foreach_batch(snapshots_df, lake.checkpoint("air_collector"), publish_batch)


def run_bronze(
    lake: Lake, messages_df: DataFrame, trigger_interval: str | None = None
) -> None:
    """Ingest every message in a stream into Bronze, including malformed ones.

    A replayed batch gets its original timestamp from the checkpoint, so its rows are deduplicated by key.
    Unlike Spark's file sink, this allows the table to also contain history from batch backfills.
    """
    bronze_table = lake.table(BRONZE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(spread(batch_df)) as incoming_df:
            row_count, batch_time_micros = incoming_df.agg(
                F.count("*"), F.unix_micros(F.max("batch_time"))
            ).first()
            if row_count:
                is_same_batch = F.col("ingestion_timestamp") == timestamp_literal(
                    batch_time_micros
                )
                bronze_table.insert_new(
                    build_bronze_rows(incoming_df, clock=F.col("batch_time")),
                    row_count,
                    among=is_same_batch,
                )
                log.info("Bronze batch %d: %d messages", batch_id, row_count)

    timestamped_df = messages_df.withColumn("batch_time", F.current_timestamp())
    run_foreach_batch(
        timestamped_df,
        lake.checkpoint("air_bronze"),
        write_batch,
        every=trigger_interval,
    )


def run_silver(
    lake: Lake,
    bronze_df: DataFrame | None = None,
    lateness: timedelta | None = ALLOWED_LATENESS,
) -> None:
    """Deduplicate new Bronze events and insert them into Silver, then stop.

    ``bronze_df`` is the source stream and defaults to the lake's Bronze table. A row is dropped if it is at least
    ``lateness`` behind the latest valid row from all completed runs; ``None`` disables this filter. Spark's
    watermark would advance after each micro-batch and drop parts of a backlog that spans several batches. This
    cutoff is fixed during a run, advances only when the run completes, and needs no state store.
    """
    batch_log = SilverBatchLog(lake)
    silver_store = EventStore(lake, SILVER)
    is_late = batch_log.is_late(lateness)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            metrics = BatchFigures.of(batch_df, is_late)
            if metrics.valid > metrics.late:
                silver_store.insert_new(
                    build_silver_events(batch_df.filter(~is_late)), metrics.valid
                )
        if metrics.received:
            batch_log.record_batch(batch_id, metrics)
            log.info("Silver batch %d: %s", batch_id, metrics)

    run_foreach_batch(
        lake.table(BRONZE).stream() if bronze_df is None else bronze_df,
        lake.checkpoint("air_silver"),
        write_batch,
    )
    batch_log.close_run()


def run_gold(lake: Lake, max_files: int | None = None) -> None:
    """Load new Silver events into the star schema, then stop."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            load_star(lake, batch_df)

    run_foreach_batch(
        lake.table(SILVER).stream(max_files), lake.checkpoint("air_gold"), write_batch
    )


def run_air_pipeline(lake: Lake, messages_df: DataFrame) -> DataFrame:
    """Set up Bronze, Silver and Gold, process all available messages, and return the city summary."""
    set_up_layers(lake)
    run_bronze(lake, messages_df)
    run_silver(lake)
    run_gold(lake)
    return city_summary(read_star_readings(lake))


def run_live_events(lake: Lake, bronze_df: DataFrame | None = None) -> None:
    """Store new Bronze events for the live views, then stop. Unlike Silver, this retains late-arriving rows."""
    event_store = EventStore(lake, LIVE_EVENTS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            event_store.insert_new(build_silver_events(batch_df), batch_df.count())

    run_foreach_batch(
        lake.table(BRONZE).stream() if bronze_df is None else bronze_df,
        lake.checkpoint("air_live_events"),
        write_batch,
    )


def stream_readings(
    lake: Lake, *columns: str, max_files: int | None = None
) -> DataFrame:
    """Stream the selected columns of the valid, deduplicated readings written by ``run_live_events``."""
    return filter_fact_eligible(lake.table(LIVE_EVENTS).stream(max_files)).select(
        *columns
    )


def build_silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and stream the Bronze table in ``data_dir`` into its Silver table."""
    lake = Lake.scratch(spark)
    run_silver(lake, stream_input(spark, data_dir, "aqi_events"))
    return lake


def build_live_events_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and stream the Bronze table in ``data_dir`` into its live events table."""
    lake = Lake.scratch(spark)
    run_live_events(lake, stream_input(spark, data_dir, "aqi_events"))
    return lake


# Queries over an input directory


def aqi_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pending messages into Bronze and return the Bronze table."""
    lake = Lake.scratch(spark)
    run_bronze(lake, stream_input(spark, data_dir, "aqi_messages"))
    return lake.table(BRONZE).read()


def aqi_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all Bronze rows into Silver and return the Silver table."""
    return build_silver_lake(spark, data_dir).table(SILVER).read()


def aqi_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze through Silver into the star schema and return the facts with their location and source."""
    lake = build_silver_lake(spark, data_dir)
    run_gold(lake)
    return read_star_readings(lake)


def aqi_messages_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending messages through all three layers and return the cities with the worst air quality."""
    return run_air_pipeline(
        Lake.scratch(spark), stream_input(spark, data_dir, "aqi_messages")
    )


def aqi_snapshots_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city summary end to end by publishing landed snapshots to a topic that feeds all three layers."""
    lake = Lake.scratch(spark)
    topic = FolderTopic(lake, DEFAULT_TOPIC)
    sites_df = read_input(spark, data_dir, "aqi_cities")
    run_collector(lake, stream_input(spark, data_dir, "aqi_snapshots"), sites_df, topic)
    return run_air_pipeline(lake, topic.stream())
