"""Dashboard panels built from the weather facts. Values are used as stored, without rounding; nulls are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import day_period, month_name
from skyledger.functions.weather import hourly_precipitation
from skyledger.operators.joins import salted_join
from skyledger.plans.weather.catalog import normalize_locations
from skyledger.plans.weather.coverage import load_archive
from skyledger.plans.weather.silver import one_row_per_time, silver_rows
from skyledger.plans.weather.tables import HISTORICAL
from skyledger.schemas import COORDINATES
from skyledger.session import materialize
from skyledger.sources.inputs import read_input, read_inputs

# Wind direction is undefined when the mean vector's magnitude is below this threshold.
_CALM_WIND_THRESHOLD = 1e-9


def local_date() -> Column:
    return F.to_date("local_time").alias("local_date")


def first_peak(measure: str) -> Column:
    """Aggregate a measure into a struct with its maximum ``value`` and the earliest ``local_time`` of that maximum.

    Take the minimum of several such structs to get their overall peak.
    """
    peak = F.struct(
        (-F.col(measure)).alias("order"), "local_time", F.col(measure).alias("value")
    )
    return F.min(F.when(F.isnotnull(measure), peak))


def daily_trends(facts: DataFrame) -> DataFrame:
    """Aggregate temperature range, humidity and precipitation by location and local date."""
    return facts.groupBy("location_id", local_date()).agg(
        F.count("*").alias("observations"),
        F.min("temperature_2m").alias("min_temperature"),
        F.avg("temperature_2m").alias("avg_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.avg("relative_humidity_2m").alias("avg_humidity"),
        F.sum(hourly_precipitation()).alias("total_precipitation"),
    )


def _sum_and_count(name: str, value: Column | str) -> list[Column]:
    """Return the partial sum and count that ``_pooled_mean`` combines into a mean across groups."""
    return [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_count")]


def _pooled_mean(name: str) -> Column:
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def compute_monthly_trends(hourly_rows: DataFrame) -> DataFrame:
    """Aggregate Silver rows into long-term statistics by location and calendar month."""
    month_keys = ("location_id", "month_start")
    daily_stats = (
        one_row_per_time(hourly_rows)
        .groupBy(*month_keys, local_date())
        .agg(
            F.count("*").alias("hours"),
            F.max("temperature_2m").alias("high"),
            F.min("temperature_2m").alias("low"),
            F.sum("precipitation").alias("precipitation"),
            *_sum_and_count("temperature", "temperature_2m"),
            *_sum_and_count("humidity", "relative_humidity_2m"),
        )
    )
    return daily_stats.groupBy(*month_keys).agg(
        F.sum("hours").alias("observed_hours"),
        F.count("*").cast("int").alias("observed_days"),
        _pooled_mean("temperature").alias("avg_temperature"),
        F.avg("high").alias("avg_daily_high"),
        F.avg("low").alias("avg_daily_low"),
        _pooled_mean("humidity").alias("avg_humidity"),
        F.sum("precipitation").alias("total_precipitation"),
        F.count_if(F.col("precipitation") > 0).cast("int").alias("wet_days"),
    )


def temperature_patterns(facts: DataFrame) -> DataFrame:
    """Compute mean measured and apparent temperature by month of year and period of day, across all locations."""
    period = day_period(F.hour("local_time")).alias("day_period")
    patterns = facts.groupBy(F.month("local_time").alias("month_number"), period).agg(
        F.count("*").alias("observations"),
        F.avg("temperature_2m").alias("avg_temperature"),
        F.avg("apparent_temperature").alias("avg_apparent_temperature"),
    )
    return patterns.select(
        "month_number",
        month_name("month_number").alias("month_name"),
        *patterns.columns[1:],
    )


def wind_conditions(facts: DataFrame) -> DataFrame:
    """Compute mean wind speed, peak gust and prevailing direction (circular mean of unit vectors) per location."""
    angle = F.radians("wind_direction_10m")
    wind_stats = facts.groupBy("location_id").agg(
        F.count("*").alias("observations"),
        F.avg("wind_speed_10m").alias("avg_wind_speed"),
        first_peak("wind_gusts_10m").alias("gust"),
        F.avg(F.sin(angle)).alias("east"),
        F.avg(F.cos(angle)).alias("north"),
    )
    direction = (F.degrees(F.atan2("east", "north")) + 360) % 360
    return wind_stats.select(
        "location_id",
        "observations",
        "avg_wind_speed",
        F.col("gust.value").alias("peak_gust"),
        F.col("gust.local_time").alias("peak_gust_time"),
        F.when(F.hypot("east", "north") >= _CALM_WIND_THRESHOLD, direction).alias(
            "mean_direction"
        ),
    )


def by_place(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each location's weather with its state's. State names are normalized so variants group together."""
    location_stats = facts.groupBy("location_id").agg(
        F.count("*").alias("observations"),
        F.avg("temperature_2m").alias("avg_temperature"),
        F.avg("relative_humidity_2m").alias("avg_humidity"),
        F.sum(hourly_precipitation()).alias("total_precipitation"),
        *_sum_and_count("temperature", "temperature_2m"),
    )
    locations = normalize_locations(catalog).select(
        "location_id", "city", "state", "country", *COORDINATES
    )
    city_stats = materialize(locations.join(location_stats, "location_id"))
    state_stats = city_stats.groupBy("country", "state").agg(
        F.count("*").alias("state_locations"),
        _pooled_mean("temperature").alias("state_avg_temperature"),
    )
    joined = salted_join(
        city_stats, state_stats, ["country", "state"], spread_by="location_id"
    )
    result = joined.select(
        *city_stats.columns, "state_locations", "state_avg_temperature"
    )
    return result.drop("temperature_sum", "temperature_count")


def recent_vs_historical(facts: DataFrame) -> DataFrame:
    """Compare each location's latest observation with its historical means, overall and for the same hour of day.

    Uses one scan and no join: hour-of-day aggregates are rolled up, and the same-hour mean comes from the latest group.
    """
    is_historical = F.col("data_granularity") == HISTORICAL
    historical_temperature = F.when(is_historical, F.col("temperature_2m"))
    hourly_stats = facts.groupBy("location_id", F.hour("local_time")).agg(
        F.max(
            F.struct(
                "local_time",
                "data_granularity",
                "temperature_2m",
                "relative_humidity_2m",
            )
        ).alias("latest"),
        F.count_if(is_historical).alias("historical_rows"),
        F.avg(historical_temperature).alias("usual"),
        *_sum_and_count("temperature", historical_temperature),
        *_sum_and_count(
            "humidity", F.when(is_historical, F.col("relative_humidity_2m"))
        ),
    )
    latest = F.max("latest")
    return hourly_stats.groupBy("location_id").agg(
        latest["local_time"].alias("latest_time"),
        latest["data_granularity"].alias("latest_granularity"),
        latest["temperature_2m"].alias("latest_temperature"),
        latest["relative_humidity_2m"].alias("latest_humidity"),
        F.sum("historical_rows").alias("historical_rows"),
        _pooled_mean("temperature").alias("historical_temperature"),
        _pooled_mean("humidity").alias("historical_humidity"),
        F.max_by("usual", "latest.local_time").alias("same_hour_temperature"),
    )


def aggregate_by_grid_cell(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate daily weather by one-degree grid cell, weighting the locations in each cell equally."""
    daily_stats = facts.groupBy("location_id", local_date()).agg(
        F.avg("temperature_2m").alias("temperature"),
        F.sum(hourly_precipitation()).alias("precipitation"),
        F.max("wind_gusts_10m").alias("gust"),
    )
    cells = catalog.select(
        "location_id",
        *(F.floor(name).cast("int").alias(f"cell_{name}") for name in COORDINATES),
    )
    return (
        daily_stats.join(cells, "location_id")
        .groupBy("cell_latitude", "cell_longitude", "local_date")
        .agg(
            F.count("*").alias("location_count"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("precipitation").alias("avg_precipitation"),
            F.max("gust").alias("peak_gust"),
        )
    )


# Queries over an input directory


def weather_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather statistics per location."""
    return daily_trends(read_input(spark, data_dir, "weather_facts"))


def weather_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly weather statistics per location, computed directly from the raw archive."""
    return compute_monthly_trends(silver_rows(load_archive(spark, data_dir)))


def weather_temperature_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperatures by month and period of day."""
    return temperature_patterns(read_input(spark, data_dir, "weather_facts"))


def weather_wind_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind statistics per location."""
    return wind_conditions(read_input(spark, data_dir, "weather_facts"))


def weather_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's weather with its state's."""
    return by_place(*read_inputs(spark, data_dir, "weather_facts", "locations"))


def weather_recent_vs_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest observations with historical means."""
    return recent_vs_historical(read_input(spark, data_dir, "weather_facts"))


def weather_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather statistics per map grid cell."""
    return aggregate_by_grid_cell(
        *read_inputs(spark, data_dir, "weather_facts", "locations")
    )
