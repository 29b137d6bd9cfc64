"""Air-quality alerts, raised when a city's AQI becomes unhealthy and cleared only at moderate or better.

The rule is a state machine over each city's readings in event-time order, so a late reading can move an
alert's start earlier or split it in two. To handle this, the job stores a compact daily summary per city as
*segments*. Each micro-batch recomputes only the affected days, then derives alerts by merging segments from
the first affected day, or from the start of an alert that was open at that point. An alert superseded by one
with an earlier start is soft-deleted with ``withdrawn``, so downstream consumers can detect the retraction.

A segment aggregates consecutive readings, of which only the last may clear an alert. ``size`` counts the
non-clearing readings, ``raised`` is the position of the first unhealthy reading, and ``readings`` counts the
non-clearing readings from that position onwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.air import MODERATE_MAX_AQI, UNHEALTHY_AQI_THRESHOLD
from skyledger.functions.times import (
    DAY,
    MINUTE,
    floor_timestamp,
    timestamp_literal,
    period_index,
    utc_date,
)
from skyledger.operators.joins import lookup_join
from skyledger.operators.merge import find_changed_rows
from skyledger.plans.air.events import filter_fact_eligible
from skyledger.plans.air.tables import LIVE_EVENTS
from skyledger.schemas import columns_of_type
from skyledger.session import cached
from skyledger.sources.lake import Lake
from skyledger.sources.layout import SINGLE_PARTITION, TableSpec, partition_by_utc_date
from skyledger.streaming.air_layers import build_live_events_lake, stream_readings
from skyledger.streaming.runner import run_foreach_batch

_SLICE_SECONDS = 10 * MINUTE

ALERT_SEGMENTS = TableSpec(
    "air_live",
    "alert_stretches",
    "Each city's day, summed up as far as alerts are concerned",
    {
        "city": "string",
        "day": "timestamp",
        **columns_of_type(
            ("start", "raised"), "struct<timestamp_utc: timestamp, event_id: string>"
        ),
        "cleared_at": "timestamp",
        **columns_of_type(("size", "readings"), "bigint"),
        "peak_aqi": "double",
        "whole": "boolean",
    },
    key=("city", "start"),
    partitions=(partition_by_utc_date("event_date", "day"),),
)

ALERTS = TableSpec(
    "air_live",
    "alerts",
    "Periods of unhealthy air per city",
    {
        **columns_of_type(("city", "raised_by"), "string"),
        **columns_of_type(("raised_at", "cleared_at"), "timestamp"),
        "readings": "bigint",
        "peak_aqi": "double",
        "withdrawn": "boolean",
    },
    key=("raised_at", "raised_by"),
    partitions=(partition_by_utc_date("raised_date", "raised_at"),),
)

ALERT_END_TIMES = TableSpec(
    "air_live",
    "alert_reach",
    "Until when the alerts raised on each date lasted; null while one of them is open",
    {"raised_date": "date", "lasted_until": "timestamp"},
    key=("raised_date",),
    partitions=SINGLE_PARTITION,
    tiny=True,
)


def _readings_to_segments(readings_df: DataFrame) -> DataFrame:
    position = F.struct("timestamp_utc", "event_id")
    us_aqi = F.col("us_aqi")
    return readings_df.select(
        "city",
        position.alias("start"),
        F.when(us_aqi > UNHEALTHY_AQI_THRESHOLD, position).alias("raised"),
        F.when(us_aqi <= MODERATE_MAX_AQI, F.col("timestamp_utc")).alias("cleared_at"),
        (us_aqi > MODERATE_MAX_AQI).cast("long").alias("size"),
        (us_aqi > UNHEALTHY_AQI_THRESHOLD).cast("long").alias("readings"),
        us_aqi.alias("peak_aqi"),
        F.lit(False).alias("whole"),
    )


def _merge_segments(segments_df: DataFrame, period: Column) -> DataFrame:
    """Merge consecutive segments up to the next clearing reading, within each city and period.

    A segment is marked ``whole`` once it is bounded by clearing readings on both sides. It is then excluded
    from further merging, and dropped unless it contains an alert. Each period therefore produces at most two
    open-ended segments.
    """
    group_cols = ("city", "period", "apart")
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_open_after = F.when(F.isnotnull("cleared_at"), False).when(
        F.isnotnull("raised"), True
    )
    return (
        segments_df.withColumns(
            {"period": period, "apart": F.when(F.col("whole"), F.col("start.event_id"))}
        )
        .withColumn("clearings", F.count("cleared_at").over(preceding_window))
        .withColumn(
            "open", F.last(is_open_after, ignorenulls=True).over(preceding_window)
        )
        .groupBy(*group_cols, "clearings")
        .agg(
            F.min("start").alias("start"),
            F.min("raised").alias("raised"),
            F.max("cleared_at").alias("cleared_at"),
            F.sum("size").alias("size"),
            F.sum(
                F.when(F.col("open"), F.col("size")).otherwise(F.col("readings"))
            ).alias("readings"),
            F.max("peak_aqi").alias("peak_aqi"),
        )
        .withColumn(
            "whole",
            F.isnotnull("apart")
            | ((F.col("clearings") > 0) & F.isnotnull("cleared_at")),
        )
        .filter(~F.col("whole") | F.isnotnull("raised"))
    )


def build_daily_segments(readings_df: DataFrame) -> DataFrame:
    """Aggregate readings into segments per city and day.

    Short time slices are pre-aggregated so that no single task processes a high-volume city's entire day.
    """
    start_time = F.col("start.timestamp_utc")
    slices_df = _merge_segments(
        _readings_to_segments(readings_df), period_index(start_time, _SLICE_SECONDS)
    )
    return _merge_segments(
        slices_df, floor_timestamp(start_time, DAY)
    ).withColumnRenamed("period", "day")


def build_alerts(segments_df: DataFrame) -> DataFrame:
    """Derive each city's alerts from ``build_daily_segments`` output, assuming no alert is initially open."""
    return (
        _merge_segments(segments_df, period=F.lit(None).cast("int"))
        .filter(F.isnotnull("raised"))
        .withColumns(
            {
                "raised_by": F.col("raised.event_id"),
                "raised_at": F.col("raised.timestamp_utc"),
            }
        )
        .select("city", "raised_by", "raised_at", "cleared_at", "readings", "peak_aqi")
    )


def current_alerts(lake: Lake) -> DataFrame:
    """Return the stored alerts that have not been withdrawn. Open alerts have a null ``cleared_at``."""
    return lake.table(ALERTS).read(~F.col("withdrawn")).drop("withdrawn")


def _get_alert_end_times(alerts_df: DataFrame) -> DataFrame:
    end_time = F.when(F.col("withdrawn"), F.col("raised_at")).otherwise(
        F.col("cleared_at")
    )
    by_date = alerts_df.groupBy(utc_date("raised_at").alias("raised_date"))
    return by_date.agg(
        F.when(F.every(end_time.isNotNull()), F.max(end_time)).alias("lasted_until")
    )


def _recompute_alerts(lake: Lake, affected_df: DataFrame) -> None:
    """Recompute the alerts that overlap or follow each city's earliest day in ``affected_df``.

    Partitions whose alerts all ended before the earliest affected day are pruned. ``ALERT_END_TIMES`` is written
    last, so a replayed batch still reads every partition that its interrupted attempt may have changed.
    """
    alerts_table = lake.table(ALERTS)
    first_days_df = affected_df.groupBy("city").agg(F.min("day").alias("first_day"))
    alerts_table.finish_interrupted_swap()
    (earliest_micros,) = affected_df.agg(F.unix_micros(F.min("day"))).first()
    if earliest_micros is None:
        return

    def ends_on_or_after(day: Column) -> Column:
        return F.isnull("cleared_at") | (F.col("cleared_at") >= day)

    end_times_table = lake.table(ALERT_END_TIMES)
    (pruned_dates,) = (
        end_times_table.read(F.col("lasted_until") < timestamp_literal(earliest_micros))
        .agg(F.collect_set("raised_date"))
        .first()
    )

    def read_candidates() -> DataFrame:
        return alerts_table.read_partitions(
            set(alerts_table.top_folders())
            - {f"raised_date={day}" for day in pruned_dates}
        )

    recent_df = (
        read_candidates()
        .filter(
            ~F.col("withdrawn") & ends_on_or_after(timestamp_literal(earliest_micros))
        )
        .drop("withdrawn")
    )
    to_recompute_df = lookup_join(
        recent_df, first_days_df, ["city"], "raised_by"
    ).filter(ends_on_or_after(F.col("first_day")))
    with cached(to_recompute_df.select(*recent_df.columns)) as existing_df:
        alert_start = F.struct(
            F.col("raised_at").alias("timestamp_utc"),
            F.col("raised_by").alias("event_id"),
        )
        day_start = F.struct(
            F.col("day").alias("timestamp_utc"), F.lit("").alias("event_id")
        )
        starts_df = existing_df.select("city", alert_start.alias("since")).union(
            affected_df.select("city", day_start)
        )
        with cached(
            starts_df.groupBy("city").agg(F.min("since").alias("since"))
        ) as lower_bounds_df:
            (first_date,) = lower_bounds_df.agg(
                utc_date(F.min("since.timestamp_utc"))
            ).first()
            segments_df = lookup_join(
                lake.table(ALERT_SEGMENTS).read_range(first_date, None),
                lower_bounds_df,
                ["city"],
                "start",
            )
            recomputed_df = build_alerts(
                segments_df.filter(F.coalesce("raised", "start") >= F.col("since"))
            )
            with cached(
                find_changed_rows(
                    existing_df, recomputed_df, ALERTS.key, gone="withdrawn"
                )
            ) as changes_df:
                alerts_table.upsert(changes_df)
    end_times_table.upsert(_get_alert_end_times(read_candidates()))


def run_alerts(lake: Lake, max_files: int | None = None) -> None:
    """Incrementally update the stored alerts from new readings."""
    events_table = lake.table(LIVE_EVENTS)
    segments_table = lake.table(ALERT_SEGMENTS)
    day = floor_timestamp("timestamp_utc", DAY).alias("day")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.select("city", day).distinct()) as affected_df:
            eligible_df = filter_fact_eligible(
                events_table.read_partitions_of(
                    affected_df.withColumnRenamed("day", "timestamp_utc")
                )
            )
            readings_df = lookup_join(
                eligible_df.select("*", day),
                affected_df,
                affected_df.columns,
                "event_id",
            )
            segments_table.replace(
                build_daily_segments(readings_df), affected_df.columns
            )
            _recompute_alerts(lake, affected_df)

    new_readings_df = stream_readings(
        lake, "city", "timestamp_utc", max_files=max_files
    )
    run_foreach_batch(new_readings_df, lake.checkpoint("air_alerts"), process_batch)


def aqi_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire Bronze table in ``data_dir`` and return the resulting alerts."""
    lake = build_live_events_lake(spark, data_dir)
    run_alerts(lake)
    return current_alerts(lake)
