"""Gaps-and-islands analysis per location: heat spells, rain events, missing hours and gap interpolation."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import to_hour_index, from_hour_index, is_on_the_hour
from skyledger.operators.series import (
    aggregate_consecutive_runs,
    with_lookback_columns,
    run_length,
)
from skyledger.plans.weather.reports import first_peak
from skyledger.sources.inputs import read_input

_SERIES_KEY = ["location_id"]


def filter_on_the_hour(facts: DataFrame) -> DataFrame:
    """Keep facts timestamped exactly on the hour and add their hour index as ``hour``."""
    return facts.filter(is_on_the_hour("local_time")).withColumn(
        "hour", to_hour_index("local_time")
    )


def find_heat_spells(
    facts: DataFrame, temperature_threshold: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days that reach the threshold. A day without data ends a run."""
    hot_days = (
        facts.filter(F.col("temperature_2m") >= temperature_threshold)
        .groupBy("location_id", F.unix_date(F.to_date("local_time")).alias("day"))
        .agg(first_peak("temperature_2m").alias("peak"))
    )
    spells = aggregate_consecutive_runs(
        hot_days, _SERIES_KEY, "day", {"peak": F.min}
    ).filter(run_length() >= min_days)
    return spells.select(
        "location_id",
        F.date_from_unix_date("first_step").alias("start_date"),
        F.date_from_unix_date("last_step").alias("end_date"),
        run_length().alias("hot_days"),
        F.col("peak.value").alias("peak_temperature"),
        F.col("peak.local_time").alias("peak_time"),
    )


def find_rain_events(facts: DataFrame) -> DataFrame:
    """Find runs of consecutive wet hours, with total and peak precipitation and hours since the previous run."""
    aggregations = {"total_precipitation": F.sum, "peak_precipitation": F.max}
    wet_hours = filter_on_the_hour(facts).filter(F.col("precipitation") > 0)
    hourly_precipitation = wet_hours.withColumns(
        dict.fromkeys(aggregations, F.col("precipitation"))
    )
    return aggregate_consecutive_runs(
        hourly_precipitation, _SERIES_KEY, "hour", aggregations
    ).select(
        "location_id",
        from_hour_index("first_step").alias("first_hour"),
        from_hour_index("last_step").alias("last_hour"),
        run_length().alias("wet_hours"),
        *aggregations,
        (F.col("first_step") - F.col("previous_step")).alias("hours_since_previous"),
    )


def missing_hours(facts: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each location's first and last hourly fact."""
    runs = aggregate_consecutive_runs(
        filter_on_the_hour(facts), _SERIES_KEY, "hour"
    ).filter(F.isnotnull("previous_step"))
    gap_start = F.col("previous_step") + 1
    gap_end = F.col("first_step") - 1
    return runs.select(
        "location_id",
        from_hour_index(gap_start).alias("gap_start"),
        from_hour_index(gap_end).alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_hours"),
    )


def interpolate_gaps(
    facts: DataFrame, measure: str = "temperature_2m", max_gap_hours: int = 6
) -> DataFrame:
    """Return a measure's hourly values, linearly interpolating gaps of up to ``max_gap_hours``."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "distance": F.col("hour") - F.lag("hour").over(window),
            "value_before": F.lag(measure).over(window),
        }

    observations = (
        filter_on_the_hour(facts)
        .filter(F.isnotnull(measure))
        .select("location_id", "hour", measure)
    )
    distance = F.col("distance")
    hours_back = F.col("hours_back")
    value = F.col(measure)
    hours_to_fill = F.when(
        distance.between(2, max_gap_hours + 1), distance - 1
    ).otherwise(0)
    interpolated_value = value + (F.col("value_before") - value) * hours_back / distance
    return (
        with_lookback_columns(
            observations, _SERIES_KEY, "hour", max_gap_hours + 1, build_lag_columns
        )
        .withColumn("hours_back", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "location_id",
            from_hour_index(F.col("hour") - hours_back).alias("local_time"),
            F.when(hours_back > 0, interpolated_value).otherwise(value).alias(measure),
            (hours_back > 0).alias("interpolated"),
        )
    )


# Queries over an input directory


def weather_heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat spells of three or more consecutive days."""
    return find_heat_spells(read_input(spark, data_dir, "weather_facts"))


def weather_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain events for each location."""
    return find_rain_events(read_input(spark, data_dir, "weather_facts"))


def weather_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each location's hourly time series."""
    return missing_hours(read_input(spark, data_dir, "weather_facts"))


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures with short gaps interpolated."""
    return interpolate_gaps(read_input(spark, data_dir, "weather_facts"))
