"""Dashboard reports on current air quality.

Each report takes readings from either the star schema (``read_star_readings``) or directly from Bronze
(``load_readings``). City names are matched exactly, and sites with the same name are aggregated together.
"""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.air import UNHEALTHY_AQI_THRESHOLD
from skyledger.functions.times import MINUTE, floor_timestamp, seconds_between
from skyledger.plans.air.events import load_readings
from skyledger.session import materialize


def _metric_aggregates(*names: str, decimals: int | None = None) -> list[Column]:
    metrics = {
        "avg_aqi": F.avg("us_aqi"),
        "max_aqi": F.max("us_aqi"),
        "avg_pm2_5": F.avg("pm2_5"),
        "avg_pm10": F.avg("pm10"),
    }
    selected = {name: metrics[name] for name in names or metrics}
    return [
        (value if decimals is None else F.round(value, decimals)).alias(name)
        for name, value in selected.items()
    ]


def pollution_metrics(decimals: int | None = None) -> list[Column]:
    """Return the aggregates ``readings``, ``avg_aqi``, ``max_aqi``, ``avg_pm2_5`` and ``avg_pm10``."""
    return [F.count("*").alias("readings"), *_metric_aggregates(decimals=decimals)]


def latest_reading(*columns: str) -> Column:
    """Aggregate to a struct of ``columns`` from the latest reading, breaking ties by lowest ``event_id``."""
    return F.min_by(
        F.struct(*columns), F.struct(-F.unix_micros("timestamp_utc"), "event_id")
    )


def filter_by_cities(readings: DataFrame, cities: Collection[str] | None) -> DataFrame:
    """Filter readings to ``cities``, or keep all if ``None``. Can be applied before any report."""
    return readings if cities is None else readings.filter(F.col("city").isin(*cities))


def city_summary(readings: DataFrame) -> DataFrame:
    """Return rounded pollution metrics per city, ordered by mean AQI descending."""
    return (
        readings.groupBy("city")
        .agg(*pollution_metrics(decimals=2))
        .orderBy(F.desc("avg_aqi"), "city")
    )


def category_distribution(readings: DataFrame, decimals: int | None = 2) -> DataFrame:
    """Return reading counts and means per AQI category, most frequent first."""
    means = _metric_aggregates("avg_aqi", "avg_pm2_5", "avg_pm10", decimals=decimals)
    categories = readings.groupBy("aqi_category").agg(
        F.count("*").alias("record_count"), *means
    )
    return categories.orderBy(F.desc("record_count"), "aqi_category")


def latest_readings(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest readings across all cities, for checking data freshness."""
    columns = (
        "event_id",
        "city",
        "timestamp_utc",
        "timestamp_ist",
        "us_aqi",
        "aqi_category",
        "pm2_5",
        "pm10",
        "source",
    )
    return (
        readings.select(*columns)
        .orderBy(F.desc("timestamp_utc"), "event_id")
        .limit(count)
    )


def headline_figures(
    readings: DataFrame, cities: Collection[str] | None = None
) -> DataFrame:
    """Return a single row of KPIs over all readings, optionally filtered to ``cities``."""
    counts = F.count("*").alias("readings"), F.count_distinct("city").alias("cities")
    return filter_by_cities(readings, cities).agg(*counts, *_metric_aggregates())


def current_by_city(readings: DataFrame) -> DataFrame:
    """Return each city's latest reading and its lag in minutes behind the latest reading overall."""
    latest = latest_reading(
        "event_id", "timestamp_utc", "us_aqi", "aqi_category", "pm2_5", "pm10"
    )
    current = materialize(
        readings.groupBy("city").agg(latest.alias("newest")).select("city", "newest.*")
    )
    lag_seconds = seconds_between(
        "timestamp_utc", current.select(F.max("timestamp_utc")).scalar()
    )
    return current.withColumn("minutes_behind", F.floor(lag_seconds / MINUTE))


def compute_recent_trend(
    readings: DataFrame,
    until: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
    bucket_size: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compute mean AQI per city and time bucket over the ``lookback`` ending at ``until`` or the latest reading."""
    readings = readings.select("city", "timestamp_utc", "us_aqi")
    if until is None:
        readings = materialize(readings)
    end = (
        readings.select(F.max("timestamp_utc")).scalar()
        if until is None
        else F.lit(until)
    )
    return (
        readings.filter(
            (F.col("timestamp_utc") > end - lookback) & (F.col("timestamp_utc") <= end)
        )
        .groupBy(
            "city",
            floor_timestamp("timestamp_utc", int(bucket_size.total_seconds())).alias(
                "bucket_start"
            ),
        )
        .agg(F.count("*").alias("readings"), *_metric_aggregates("avg_aqi"))
    )


def most_polluted_cities(readings: DataFrame, count: int = 10) -> DataFrame:
    """Rank the top ``count`` cities by mean AQI, with each city's fraction of unhealthy readings."""
    unhealthy_share = F.avg(
        (F.col("us_aqi") > UNHEALTHY_AQI_THRESHOLD).cast("int")
    ).alias("unhealthy_share")
    cities = readings.groupBy("city").agg(
        F.count("*").alias("readings"), *_metric_aggregates("avg_aqi"), unhealthy_share
    )
    top_cities = cities.orderBy(F.desc("avg_aqi"), "city").limit(count)
    ranking = top_cities.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("avg_aqi"), *cities.columns))
        ).alias("podium")
    )
    return ranking.select(F.posexplode("podium")).select(
        (F.col("pos") + 1).alias("pollution_rank"),
        *(f"col.{name}" for name in cities.columns),
    )


# Query entry points that read from an input directory


def aqi_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollution metrics per city, ordered by mean AQI descending."""
    return city_summary(load_readings(spark, data_dir))


def aqi_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of readings across the six AQI categories."""
    return category_distribution(load_readings(spark, data_dir))


def aqi_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings."""
    return latest_readings(load_readings(spark, data_dir))


def aqi_kpis(
    spark: SparkSession, data_dir: str, cities: Collection[str] | None = None
) -> DataFrame:
    """Return the dashboard KPIs."""
    return headline_figures(load_readings(spark, data_dir), cities)


def aqi_current_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city."""
    return current_by_city(load_readings(spark, data_dir))


def aqi_last_hour_trend(
    spark: SparkSession, data_dir: str, until: datetime | None = None
) -> DataFrame:
    """Return mean AQI per city for the last hour in five-minute buckets."""
    return compute_recent_trend(load_readings(spark, data_dir), until)


def aqi_most_polluted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted cities."""
    return most_polluted_cities(load_readings(spark, data_dir))
