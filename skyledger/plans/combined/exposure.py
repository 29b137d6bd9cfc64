"""Join air quality readings with weather observations by location and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import first_match
from skyledger.functions.times import valid_timezone_or_null, to_local_time
from skyledger.operators.dedup import first_per_key
from skyledger.operators.joins import as_of_join, lookup_join
from skyledger.operators.models import fit_ols_per_key
from skyledger.operators.spatial import nearest_neighbours
from skyledger.plans.air.events import load_readings
from skyledger.schemas import COORDINATES
from skyledger.sources.inputs import read_inputs

WEATHER_OUTPUT_COLUMNS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "wind_direction_10m",
)

# Clockwise from north, each 45 degrees wide.
WIND_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

_EFFECTS = {
    "wind_effect": "wind_speed_10m",
    "humidity_effect": "relative_humidity_2m",
    "temperature_effect": "temperature_2m",
}


def find_nearest_locations(
    sites: DataFrame, catalog: DataFrame, k: int = 3, max_km: float = 100.0
) -> DataFrame:
    """Return the ``k`` nearest weather locations for each air quality site.

    A site with no location within ``max_km`` is kept as a single unmatched row.
    """
    nearest = nearest_neighbours(
        sites.select("site_id", *COORDINATES), catalog, "location_id", k, max_km
    )
    return nearest.fillna({"nearness": 1}).select(
        "site_id", "nearness", "location_id", "distance_km"
    )


def join_readings_with_weather(
    readings: DataFrame, catalog: DataFrame, facts: DataFrame, max_age_hours: int = 2
) -> DataFrame:
    """As-of join each reading to the latest weather at its exact coordinates, keeping unmatched readings.

    Readings are in UTC and weather is in local time, so readings are converted to the location's time zone.
    """
    locations = first_per_key(catalog, COORDINATES, "location_id")
    timezones = locations.select(
        *COORDINATES, "location_id", valid_timezone_or_null("timezone").alias("zone")
    )
    local_readings = lookup_join(
        readings, timezones, list(COORDINATES), spread_by="event_id", how="left"
    ).select(
        "event_id",
        "us_aqi",
        "pm2_5",
        "location_id",
        to_local_time("timestamp_utc", "zone").alias("local_time"),
    )
    weather = facts.select(
        "location_id",
        F.col("local_time").alias("weather_time"),
        *WEATHER_OUTPUT_COLUMNS
    )
    return as_of_join(
        local_readings,
        weather,
        ["location_id"],
        "local_time",
        "weather_time",
        max_age_hours,
    )


def aggregate_by_wind_sector(enriched_df: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per location and wind sector (the direction the wind blew from).

    Expects the output of ``join_readings_with_weather``.
    """
    direction = F.col("wind_direction_10m")
    sector = first_match(
        {name: direction < 22.5 + 45 * i for i, name in enumerate(WIND_SECTORS)},
        WIND_SECTORS[0],
    )
    sector_stats = (
        enriched_df.filter(direction.between(0, 360))
        .groupBy("location_id", sector.alias("sector"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("pm2_5").alias("avg_pm2_5"),
            F.avg("wind_speed_10m").alias("avg_wind_speed"),
        )
    )
    share = F.col("readings") / F.sum("readings").over(
        Window.partitionBy("location_id")
    )
    return sector_stats.select(
        "location_id",
        "sector",
        "readings",
        share.alias("reading_share"),
        "avg_pm2_5",
        "avg_wind_speed",
    )


def fit_weather_effects(enriched_df: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a linear regression of PM2.5 on wind speed, humidity and temperature for each location.

    Expects the output of ``join_readings_with_weather``.
    """
    models = fit_ols_per_key(
        enriched_df.dropna(subset=list(_EFFECTS.values())),
        ["location_id"],
        "pm2_5",
        _EFFECTS,
    )
    return models.filter(F.col("size") >= min_readings).withColumnRenamed(
        "size", "readings"
    )


# Queries over an input directory


def aqi_nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match air quality sites to weather locations by distance, since the catalogs share no join key."""
    return find_nearest_locations(
        *read_inputs(spark, data_dir, "aqi_cities", "locations")
    )


def aqi_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading enriched with the weather at its location."""
    catalog, facts = read_inputs(spark, data_dir, "locations", "weather_facts")
    return join_readings_with_weather(load_readings(spark, data_dir), catalog, facts)


def aqi_by_wind_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PM2.5 per location and wind sector."""
    return aggregate_by_wind_sector(aqi_with_weather(spark, data_dir))


def aqi_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of wind speed, humidity and temperature on PM2.5 at each location."""
    return fit_weather_effects(aqi_with_weather(spark, data_dir))
