"""Hourly and daily air-quality trends per city.

Readings can be heavily skewed by city, so each analysis aggregates by hour or day before applying window
functions. Window partition size is then bounded by the time range, regardless of the number of readings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.air import UNHEALTHY_AQI_THRESHOLD
from skyledger.functions.times import HOUR, period_index, period_start, utc_date
from skyledger.operators.ranks import (
    approximate_percentiles,
    count_greater_values,
    value_counts,
)
from skyledger.operators.series import (
    aggregate_consecutive_runs,
    with_lookback_columns,
    run_length,
    lag_by_steps,
)
from skyledger.plans.air.events import load_readings
from skyledger.plans.air.reports import pollution_metrics
from skyledger.session import materialize


def aggregate_by_city_hour(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate readings by city and ``hour``, the UTC hour index."""
    return readings.groupBy(
        "city", period_index("timestamp_utc", HOUR).alias("hour")
    ).agg(*aggregates)


def compute_daily_history(readings: DataFrame) -> DataFrame:
    """Compute metrics per city and UTC date, with the day-over-day change and daily rank by peak AQI."""
    by_day = readings.groupBy("city", utc_date("timestamp_utc").alias("reading_date"))
    daily = materialize(by_day.agg(*pollution_metrics()))
    ranks = count_greater_values(
        value_counts(daily, ["reading_date"], "max_aqi"), ["reading_date"]
    ).select(
        "reading_date",
        F.col("value").alias("max_aqi"),
        (F.col("greater") + 1).cast("int").alias("day_rank"),
    )

    def compute_daily_change(window: WindowSpec) -> dict[str, Column]:
        return {"aqi_change": F.col("avg_aqi") - lag_by_steps("avg_aqi", 1, window)}

    changes = with_lookback_columns(
        daily, ["city"], F.unix_date("reading_date"), 1, compute_daily_change
    )
    return changes.join(ranks, ["reading_date", "max_aqi"]).select(
        *changes.columns, "day_rank"
    )


def compute_rolling_particulates(readings: DataFrame) -> DataFrame:
    """Compute rolling 24-hour means from hourly means, so hours have equal weight at any polling frequency."""
    hourly = aggregate_by_city_hour(
        readings,
        F.avg("pm2_5").alias("hourly_pm2_5"),
        F.avg("pm10").alias("hourly_pm10"),
    )

    def compute_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        window_24h = window.rangeBetween(-23, 0)
        return {
            "hours_covered": F.count("*").over(window_24h).cast("int"),
            "pm2_5_24h": F.avg("hourly_pm2_5").over(window_24h),
            "pm10_24h": F.avg("hourly_pm10").over(window_24h),
        }

    return with_lookback_columns(
        hourly, ["city"], "hour", 23, compute_rolling_metrics
    ).select(
        "city",
        period_start("hour", HOUR).alias("hour_start"),
        "hourly_pm2_5",
        "hours_covered",
        "pm2_5_24h",
        "pm10_24h",
    )


def find_pollution_episodes(
    readings: DataFrame, threshold: float = UNHEALTHY_AQI_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive hours with mean AQI above ``threshold``. An hour without readings ends a run."""
    hourly = aggregate_by_city_hour(
        readings,
        F.avg("us_aqi").alias("avg_aqi"),
        F.count("*").alias("readings"),
        F.max("us_aqi").alias("peak_aqi"),
    )
    unhealthy = hourly.filter(F.col("avg_aqi") > threshold)
    return aggregate_consecutive_runs(
        unhealthy, ["city"], "hour", {"readings": F.sum, "peak_aqi": F.max}
    ).select(
        "city",
        period_start("first_step", HOUR).alias("episode_start"),
        period_start(F.col("last_step") + 1, HOUR).alias("episode_end"),
        run_length().alias("duration_hours"),
        "readings",
        "peak_aqi",
    )


def estimate_particulate_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles of PM2.5 per city using mergeable sketches."""
    return approximate_percentiles(
        readings, ["city"], "pm2_5", (50, 90, 98), size="readings"
    )


# Query entry points that read from an input directory


def aqi_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily air-quality metrics per city."""
    return compute_daily_history(load_readings(spark, data_dir))


def aqi_rolling_particulates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 24-hour means of PM2.5 and PM10 per city."""
    return compute_rolling_particulates(load_readings(spark, data_dir))


def aqi_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of consecutive unhealthy hours per city."""
    return find_pollution_episodes(load_readings(spark, data_dir))


def aqi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate PM2.5 percentiles per city."""
    return estimate_particulate_percentiles(load_readings(spark, data_dir))
