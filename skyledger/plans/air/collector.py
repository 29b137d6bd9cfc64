"""Collector that reads landed air-quality snapshots and publishes one event per site and poll."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import all_of, all_not_null, first_match
from skyledger.functions.times import format_iso_timestamp
from skyledger.operators.joins import salted_join
from skyledger.plans.air.events import unpack_payloads
from skyledger.plans.snapshots import (
    current_conditions,
    pair_with_places,
    request_batches,
    snapshot_faults,
    with_results,
)
from skyledger.schemas import AIR_MEASURES, AIR_PAYLOAD
from skyledger.session import cached
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.lake import Lake
from skyledger.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

DEFAULT_SOURCE = "grid-model"
DEFAULT_TOPIC = "aqi_events"

# Every event also includes its poll time in India Standard Time.
_IST_OFFSET_MINUTES = 330
_REQUIRED_FIELDS = ("time", *AIR_MEASURES)


def build_poll_events(
    snapshots: DataFrame, sites: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Build one event, with ``snapshot_id`` and ``site_id``, for each result that has a time and all measures.

    The event id is a hash of source, site and poll time, so a poll that is landed or published twice produces
    the same ids and is deduplicated in Silver.
    """
    natural_key = F.concat_ws("/", "site_id", F.unix_micros("polled_at"), F.lit(source))
    return (
        pair_with_places(snapshots, sites, "site_id", AIR_MEASURES)
        .filter(all_not_null(_REQUIRED_FIELDS))
        .withColumns(
            {
                "event_id": F.md5(natural_key),
                "timestamp_utc": format_iso_timestamp("polled_at"),
                "timestamp_ist": format_iso_timestamp("polled_at", _IST_OFFSET_MINUTES),
                "api_timestamp_utc": F.col("time"),
                "source": F.lit(source),
            }
        )
        .select("snapshot_id", "site_id", *AIR_PAYLOAD)
    )


def serialize_events(events: DataFrame) -> DataFrame:
    """Serialize each event's 15 fields as a JSON message keyed by event id, with snapshot and site id headers."""
    headers = F.create_map(
        F.lit("snapshot_id"), "snapshot_id", F.lit("site_id"), "site_id"
    )
    return events.select(
        F.col("event_id").alias("key"),
        F.to_json(F.struct(*AIR_PAYLOAD)).cast("binary").alias("payload"),
        headers.cast("map<string, string>").alias("headers"),
        F.col("snapshot_id").alias("sequence"),
    )


def build_poll_report(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    """Report each snapshot's event count, skipped sites and status (the failure reason if it has no events)."""

    def is_complete(current: Column) -> Column:
        return all_of(current[name].isNotNull() for name in _REQUIRED_FIELDS)

    batches = sites.groupBy("batch_id").agg(
        F.sort_array(F.collect_list("site_id")).alias("site_ids")
    )
    conditions = F.transform(
        "results", lambda result: current_conditions(result, AIR_MEASURES)
    )
    site_count = F.array_size("site_ids")
    complete_flags = F.col("complete")
    is_sent = F.col("status") == "sent"
    failure_rules = {
        **snapshot_faults(site_count),
        "no_events": ~F.array_contains(complete_flags, True),
    }
    return (
        salted_join(
            with_results(snapshots),
            batches,
            ["batch_id"],
            spread_by="snapshot_id",
            how="left",
        )
        .withColumns(
            {
                "site_ids": F.coalesce("site_ids", F.array()),
                "complete": F.transform(conditions, is_complete),
            }
        )
        .withColumn("status", first_match(failure_rules, "sent"))
        .withColumn(
            "skipped_sites",
            F.filter(
                "site_ids", lambda _, idx: ~(is_sent & F.get(complete_flags, idx))
            ),
        )
        .select(
            "snapshot_id",
            site_count.alias("site_count"),
            F.array_size("results").alias("result_count"),
            "status",
            (site_count - F.array_size("skipped_sites")).alias("events_sent"),
            "skipped_sites",
        )
    )


@dataclass(frozen=True)
class PublishSummary:
    """Totals for a collector run. See ``build_poll_report`` for per-snapshot details."""

    events_sent: int
    sites_skipped: int


def publish_snapshots(
    snapshots: DataFrame, sites: DataFrame, topic: Topic, source: str = DEFAULT_SOURCE
) -> PublishSummary:
    """Publish the snapshots' events, if there are any."""
    with cached(build_poll_events(snapshots, sites, source)) as events:
        if sent_count := events.count():
            topic.publish(serialize_events(events))
    polled_count = (
        sites.join(snapshots.groupBy("batch_id").count(), "batch_id")
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    summary = PublishSummary(sent_count, polled_count - sent_count)
    log.info("Finished %s", summary)
    return summary


# Queries over an input directory


def aqi_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-site requests that the collector's fetcher sends on each poll."""
    return request_batches(read_input(spark, data_dir, "aqi_cities"), "site")


def aqi_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all landed snapshots to a file-backed topic, then read back and parse the messages."""
    topic = FolderTopic(Lake.scratch(spark), DEFAULT_TOPIC)
    publish_snapshots(
        *read_inputs(spark, data_dir, "aqi_snapshots", "aqi_cities"), topic
    )
    header_cols = (
        F.col("headers")[name].cast("bigint").alias(name)
        for name in ("snapshot_id", "site_id")
    )
    return unpack_payloads(topic.table.read().select(*header_cols, "payload"))


def aqi_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each landed poll."""
    return build_poll_report(
        *read_inputs(spark, data_dir, "aqi_snapshots", "aqi_cities")
    )
