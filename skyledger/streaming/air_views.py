"""Materialized views for live dashboards, maintained by streaming jobs.

Late data must always be included, so no view uses a watermark. Aggregates with bounded key cardinality (sites
or hours) use Spark's state store. When cardinality grows with the data (per-city windows and sessions), the
target table holds the only state and each micro-batch is merged into it.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.air import is_valid_event
from skyledger.functions.columns import all_of
from skyledger.functions.times import (
    DAY,
    HOUR,
    floor_timestamp,
    period_index,
    seconds_between,
)
from skyledger.plans.air.events import parse_messages
from skyledger.plans.air.reports import latest_reading
from skyledger.schemas import AIR_EVENT, SITE, columns_of_type
from skyledger.session import cached
from skyledger.sources.inputs import stream_input
from skyledger.sources.lake import Lake
from skyledger.sources.layout import (
    SINGLE_PARTITION,
    Partition,
    TableSpec,
    partition_by_utc_date,
    partition_by_utc_month,
)
from skyledger.streaming.air_layers import (
    ALLOWED_LATENESS,
    build_live_events_lake,
    stream_readings,
)
from skyledger.streaming.runner import run_foreach_batch

SESSION_GAP = timedelta(hours=2)

WINDOW_TREND = TableSpec(
    "air_live",
    "window_trend",
    "Totals per city and one-hour window, starting every 15 minutes",
    {
        "city": "string",
        **columns_of_type(("window_start", "window_end"), "timestamp"),
        "readings": "bigint",
        **columns_of_type(("sum_aqi", "max_aqi", "sum_pm2_5"), "double"),
        "batch_id": "bigint",
    },
    key=("city", "window_start"),
    partitions=(
        partition_by_utc_date("window_date", "window_start"),
        Partition(
            "window_hour",
            "int",
            ["window_start"],
            lambda start: F.pmod(period_index(start, HOUR), F.lit(24)),
        ),
    ),
)

LIVE_BOARD = TableSpec(
    "air_live",
    "board",
    "Each site's newest reading and running totals",
    {
        **SITE,
        "event_id": "string",
        "timestamp_utc": "timestamp",
        **columns_of_type(("us_aqi", "pm2_5"), "double"),
        "readings": "bigint",
        "peak_aqi": "double",
    },
    key=tuple(SITE),
    partitions=SINGLE_PARTITION,
)

FEED_SESSIONS = TableSpec(
    "air_live",
    "feed_sessions",
    "Periods in which a city's feed was alive, cut at midnight UTC",
    {
        "city": "string",
        **columns_of_type(("session_start", "session_end"), "timestamp"),
        "readings": "bigint",
        "sum_aqi": "double",
        "batch_id": "bigint",
    },
    key=("city", "session_start"),
    partitions=(partition_by_utc_date("session_date", "session_start"),),
)

MESSAGE_QUALITY = TableSpec(
    "air_live",
    "message_quality",
    "Unreadable, invalid and delayed messages per hour",
    {
        "hour_start": "timestamp",
        **columns_of_type(
            ("messages", "unreadable", "invalid", "valid", "delayed"), "bigint"
        ),
        "alert": "boolean",
    },
    key=("hour_start",),
    partitions=(partition_by_utc_month("month", "hour_start"),),
)


def _upsert_stream(lake: Lake, spec: TableSpec, aggregates: DataFrame) -> None:
    """Upsert a streaming aggregate into a table. Updates are absolute values, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Repartition to drop the aggregation's sort order, which makes Spark 4.1 fail to reuse a cached batch.
        with cached(batch_df.repartition(*spec.key)) as updates:
            lake.table(spec).upsert(updates)

    run_foreach_batch(
        aggregates, lake.checkpoint(f"air_{spec.name}"), upsert_batch, "update"
    )


def _merge_partial_aggregates(
    lake: Lake,
    spec: TableSpec,
    parts: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a stream of partial aggregates into a table, applying ``combine`` both within and across batches."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.table(spec).accumulate(batch_df, batch_id, combine)

    run_foreach_batch(parts, lake.checkpoint(f"air_{spec.name}"), merge_batch)


# Sliding windows


def _aggregate_window_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("city", "window_start", "window_end").agg(
        *(F.sum(name).alias(name) for name in ("readings", "sum_aqi", "sum_pm2_5")),
        F.max("max_aqi").alias("max_aqi"),
    )


def run_window_trend(lake: Lake, max_files: int | None = None) -> None:
    """Add each new reading to its four sliding windows, rewriting only the affected hourly partitions."""
    readings = stream_readings(
        lake, "city", "timestamp_utc", "us_aqi", "pm2_5", max_files=max_files
    )
    parts = readings.withColumn(
        "window", F.window("timestamp_utc", "1 hour", "15 minutes")
    ).select(
        "city",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.lit(1).alias("readings"),
        F.col("us_aqi").alias("sum_aqi"),
        F.col("us_aqi").alias("max_aqi"),
        F.col("pm2_5").alias("sum_pm2_5"),
    )
    _merge_partial_aggregates(lake, WINDOW_TREND, parts, _aggregate_window_totals)


def window_trend(lake: Lake) -> DataFrame:
    """Return the stored window aggregates with average AQI and PM2.5."""
    averages = {
        "avg_aqi": F.col("sum_aqi") / F.col("readings"),
        "avg_pm2_5": F.col("sum_pm2_5") / F.col("readings"),
    }
    windows = lake.table(WINDOW_TREND).read().withColumns(averages)
    return windows.select(
        "city",
        "window_start",
        "window_end",
        "readings",
        "avg_aqi",
        "max_aqi",
        "avg_pm2_5",
    )


# Latest reading per site


def run_live_board(lake: Lake, max_files: int | None = None) -> None:
    """Update the live board. A late reading counts toward a site's totals but never replaces a newer reading."""
    reading_columns = ("event_id", "timestamp_utc", "us_aqi", "pm2_5")
    board = (
        stream_readings(lake, *SITE, *reading_columns, max_files=max_files)
        .groupBy(*SITE)
        .agg(
            latest_reading(*reading_columns).alias("newest"),
            F.count("*").alias("readings"),
            F.max("us_aqi").alias("peak_aqi"),
        )
    )
    _upsert_stream(
        lake, LIVE_BOARD, board.select(*SITE, "newest.*", "readings", "peak_aqi")
    )


def live_board(lake: Lake) -> DataFrame:
    """Return the live board table, with one row per site."""
    return lake.table(LIVE_BOARD).read()


# Sessions


def _merge_sessions(intervals: DataFrame, within: Column) -> DataFrame:
    """Merge each city's intervals (single readings or existing sessions) that are at most ``SESSION_GAP`` apart.

    Only intervals with the same ``within`` value are merged.
    Intervals starting in the same gap-sized time bucket always share a session, so they are pre-aggregated.
    The window function then processes at most one row per bucket, regardless of the city's reading count.
    """
    gap_seconds = int(SESSION_GAP.total_seconds())
    agg_exprs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings"),
        F.sum("sum_aqi").alias("sum_aqi"),
    )
    window_spec = Window.partitionBy("city", "within").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(
            "city", within.alias("within"), period_index("session_start", gap_seconds)
        )
        .agg(*agg_exprs)
        .withColumn("pause", seconds_between(previous_max_end, "session_start"))
        .withColumn(
            "session", F.count_if(F.col("pause") > gap_seconds).over(window_spec)
        )
        .groupBy("city", "within", "session")
        .agg(*agg_exprs)
        .drop("within", "session")
    )


def run_feed_sessions(lake: Lake, max_files: int | None = None) -> None:
    """Create, extend or merge stored sessions from new readings, scanning only the affected date partitions."""
    intervals = stream_readings(
        lake, "city", "timestamp_utc", "us_aqi", max_files=max_files
    ).select(
        "city",
        F.col("timestamp_utc").alias("session_start"),
        F.col("timestamp_utc").alias("session_end"),
        F.lit(1).alias("readings"),
        F.col("us_aqi").alias("sum_aqi"),
    )
    day = period_index("session_start", DAY)
    _merge_partial_aggregates(
        lake, FEED_SESSIONS, intervals, lambda parts: _merge_sessions(parts, within=day)
    )


def feed_sessions(lake: Lake) -> DataFrame:
    """Return the stored sessions, merged across midnight, with average AQI. Gaps between sessions are outages."""
    sessions = _merge_sessions(lake.table(FEED_SESSIONS).read(), within=F.lit(True))
    return sessions.withColumn("avg_aqi", F.col("sum_aqi") / F.col("readings")).drop(
        "sum_aqi"
    )


# Message quality


def compute_hourly_message_quality(
    messages: DataFrame, min_messages_per_error: int = 20
) -> DataFrame:
    """Count messages per hour by validation status, for batch or streaming input.

    ``alert`` is set when the share of unreadable or invalid messages exceeds ``1 / min_messages_per_error``.
    """
    is_unreadable = all_of(F.isnull(name) for name in AIR_EVENT)
    is_valid = is_valid_event()
    is_delayed = (
        seconds_between("timestamp_utc", "enqueued_at")
        > ALLOWED_LATENESS.total_seconds()
    )
    return (
        parse_messages(messages)
        .groupBy(floor_timestamp("enqueued_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_unreadable).alias("unreadable"),
            F.count_if(~is_unreadable & ~is_valid).alias("invalid"),
            F.count_if(is_valid).alias("valid"),
            F.count_if(is_valid & is_delayed).alias("delayed"),
        )
        .withColumn(
            "alert",
            (F.col("unreadable") + F.col("invalid")) * min_messages_per_error
            > F.col("messages"),
        )
    )


def run_message_quality(lake: Lake, messages: DataFrame) -> None:
    """Update the hourly data quality metrics from a message stream."""
    _upsert_stream(lake, MESSAGE_QUALITY, compute_hourly_message_quality(messages))


# Queries over an input directory


def aqi_window_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all Bronze data and return per-city one-hour windows that slide every 15 minutes."""
    lake = build_live_events_lake(spark, data_dir)
    run_window_trend(lake)
    return window_trend(lake)


def aqi_live_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all Bronze data and return the live board."""
    lake = build_live_events_lake(spark, data_dir)
    run_live_board(lake)
    return live_board(lake)


def aqi_feed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all Bronze data and return the sessions during which each city's feed was active."""
    lake = build_live_events_lake(spark, data_dir)
    run_feed_sessions(lake)
    return feed_sessions(lake)


def aqi_quality_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available messages and return the hourly data quality metrics."""
    lake = Lake.scratch(spark)
    run_message_quality(lake, stream_input(spark, data_dir, "aqi_messages"))
    return lake.table(MESSAGE_QUALITY).read()
