"""Join live air-quality readings to weather observations polled at the same location in the preceding hour.

Spark's stream-stream join must either drop late rows or keep unbounded state for both feeds. Both feeds are
already stored in date-partitioned tables, so this job uses the streams only to identify locations and hours with
new data, joins the stored tables for those keys, and inserts the new pairs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import any_of
from skyledger.functions.times import (
    HOUR,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from skyledger.plans.air.events import filter_fact_eligible
from skyledger.plans.air.tables import LIVE_EVENTS
from skyledger.plans.weather.tables import REALTIME_ROWS
from skyledger.schemas import COORDINATES, columns_of_type
from skyledger.session import cached
from skyledger.sources.inputs import read_input, stream_input
from skyledger.sources.lake import Lake
from skyledger.sources.layout import TableSpec, partition_by_utc_date
from skyledger.streaming.air_layers import build_live_events_lake, stream_readings
from skyledger.streaming.runner import run_foreach_batch
from skyledger.streaming.weather_realtime import run_snapshot_landing

FEED_PAIRS = TableSpec(
    "air_live",
    "weather_pairs",
    "Readings paired with the weather polled at their place in the hour before",
    {
        "event_id": "string",
        **columns_of_type(("snapshot_id", "location_id"), "bigint"),
        **columns_of_type(("timestamp_utc", "polled_at"), "timestamp"),
        **columns_of_type(
            ("us_aqi", "pm2_5", "temperature_2m", "wind_speed_10m"), "double"
        ),
    },
    key=("timestamp_utc", "event_id", "snapshot_id", "location_id"),
    partitions=(partition_by_utc_date("event_date", "timestamp_utc"),),
)

_JOIN_KEYS = [*COORDINATES, "hour"]


def _reading_hour() -> Column:
    return period_index("timestamp_utc", HOUR).alias("hour")


def _candidate_hours() -> Column:
    """Explode each observation into the two hourly buckets that may contain matching readings."""
    hour = period_index("polled_at", HOUR)
    return F.explode(F.array(hour, hour + 1)).alias("hour")


def join_feeds(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Join readings to observations polled at the same coordinates at most one hour earlier."""
    return (
        readings.select("*", _reading_hour())
        .join(observations.select("*", _candidate_hours()), _JOIN_KEYS)
        .filter(seconds_between("polled_at", "timestamp_utc").between(0, HOUR))
        .select(*_JOIN_KEYS, *FEED_PAIRS.columns)
    )


def _in_hour_ranges(
    time_column: str, hour_ranges: list[tuple[int, int]], back: int = 0
) -> Column:
    """Build a pushdown-friendly predicate matching any of the hour ranges, with a lookback of ``back`` hours."""

    def hour_start(hour: int) -> Column:
        return F.timestamp_seconds(F.lit(hour * HOUR))

    return any_of(
        (F.col(time_column) >= hour_start(first - back))
        & (F.col(time_column) < hour_start(last + 1))
        for first, last in hour_ranges
    )


def run_feed_join(lake: Lake, max_files: int | None = None) -> None:
    """Incrementally join readings and weather observations as either arrives, and insert the new pairs."""
    events = lake.table(LIVE_EVENTS)
    observations = lake.table(REALTIME_ROWS)

    def join_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.distinct()) as affected_keys:
            daily_bounds = (
                affected_keys.groupBy(utc_date(period_start("hour", HOUR)))
                .agg(F.min("hour"), F.max("hour"))
                .collect()
            )
            if not daily_bounds:
                return
            hour_ranges = [(first, last) for _, first, last in daily_bounds]
            poll_partitions = (
                f"poll_date={day - timedelta(days=offset)}"
                for day, *_ in daily_bounds
                for offset in (0, 1)
            )
            readings = filter_fact_eligible(
                events.read_partitions(f"event_date={day}" for day, *_ in daily_bounds)
            )
            pairs = join_feeds(
                readings.filter(_in_hour_ranges("timestamp_utc", hour_ranges)),
                observations.read_partitions(poll_partitions).filter(
                    _in_hour_ranges("polled_at", hour_ranges, back=1)
                ),
            )
            new_pairs = pairs.join(affected_keys, _JOIN_KEYS, "left_semi")
            lake.table(FEED_PAIRS).insert_new(
                new_pairs, among=_in_hour_ranges("timestamp_utc", hour_ranges)
            )

    new_readings = stream_readings(
        lake, *COORDINATES, "timestamp_utc", max_files=max_files
    )
    join_key_stream = new_readings.select(*COORDINATES, _reading_hour()).union(
        observations.stream(max_files).select(*COORDINATES, _candidate_hours())
    )
    run_foreach_batch(join_key_stream, lake.checkpoint("air_weather_pairs"), join_batch)


def aqi_weather_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and weather snapshots in an input directory and return the joined pairs."""
    lake = build_live_events_lake(spark, data_dir)
    snapshots = stream_input(spark, data_dir, "weather_snapshots")
    run_snapshot_landing(lake, snapshots, read_input(spark, data_dir, "locations"))
    run_feed_join(lake)
    return lake.table(FEED_PAIRS).read()
