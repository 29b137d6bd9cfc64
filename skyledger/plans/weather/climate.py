"""Climate statistics per location: percentiles, anomalies, realtime drift and clusters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.clustering import fit_kmeans
from skyledger.operators.ranks import approximate_percentiles
from skyledger.operators.reshape import unpivot_groups
from skyledger.plans.weather.coverage import load_archive
from skyledger.plans.weather.silver import one_row_per_time, silver_rows
from skyledger.plans.weather.spells import filter_on_the_hour
from skyledger.plans.weather.tables import FACT, HISTORICAL, REALTIME
from skyledger.session import materialize
from skyledger.sources.inputs import read_input

DRIFT_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "surface_pressure",
    "wind_speed_10m",
)

_CLIMATE_MEANS = {
    "avg_temperature": "temperature_2m",
    "avg_humidity": "relative_humidity_2m",
    "avg_cloud_cover": "cloud_cover",
    "avg_wind_speed": "wind_speed_10m",
}


def compute_temperature_percentiles(facts: DataFrame) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of hourly temperature per location and month of year."""
    hourly = (
        filter_on_the_hour(facts)
        .filter(F.isnotnull("temperature_2m"))
        .withColumn("month_number", F.month("local_time"))
    )
    group_keys = ["location_id", "month_number"]
    return approximate_percentiles(
        hourly, group_keys, "temperature_2m", (5, 50, 95), size="observations"
    )


def detect_temperature_anomalies(
    facts: DataFrame, max_deviation: float = 12.0, min_peers: int = 5
) -> DataFrame:
    """Return temperatures more than ``max_deviation`` from the median for their location, month and hour of day.

    Facts are unique per location and time, so each window partition grows by only a few dozen rows a year
    and a plain window function can compute the exact median.
    """
    peer_window = Window.partitionBy("location_id", "month", "hour")
    median_temperature = F.median("temperature_2m").over(peer_window)
    return (
        facts.filter(F.isnotnull("temperature_2m"))
        .withColumns({"month": F.month("local_time"), "hour": F.hour("local_time")})
        .withColumns(
            {
                "usual_temperature": median_temperature,
                "peer_count": F.count("*").over(peer_window),
            }
        )
        .withColumn("deviation", F.col("temperature_2m") - F.col("usual_temperature"))
        .filter(
            (F.col("peer_count") >= min_peers) & (F.abs("deviation") > max_deviation)
        )
        .select(
            *FACT.key, "temperature_2m", "usual_temperature", "deviation", "peer_count"
        )
    )


def compute_realtime_drift(facts: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compare realtime facts with the Silver rows that will overwrite them, per location and measure."""
    realtime = facts.filter(F.col("data_granularity") == REALTIME).select(
        *FACT.key, F.struct(*DRIFT_MEASURES).alias("live")
    )
    # Spark estimates the size of exploded rows from their compressed documents and may broadcast them without the hint.
    joined = silver_df.join(realtime.hint("merge"), list(FACT.key))
    measure_pairs = {
        name: {"live": F.col(f"live.{name}"), "archived": F.col(name)}
        for name in DRIFT_MEASURES
    }
    abs_difference = F.abs(F.col("live") - F.col("archived"))
    return (
        one_row_per_time(joined)
        .select("location_id", unpivot_groups("measure_name", measure_pairs))
        .groupBy("location_id", "measure_name")
        .agg(
            F.count("*").alias("pairs"),
            F.count(abs_difference).alias("compared"),
            F.count_if(F.isnotnull("live") & F.isnull("archived")).alias("lost_values"),
            F.avg(abs_difference).alias("mean_abs_difference"),
            F.max(abs_difference).alias("max_abs_difference"),
        )
    )


def cluster_by_climate(facts: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster locations with k-means on standardized historical means. ``cluster_id`` runs from coldest to warmest."""
    historical = facts.filter(F.col("data_granularity") == HISTORICAL).groupBy(
        "location_id"
    )
    means = materialize(
        historical.agg(
            *(F.avg(column).alias(name) for name, column in _CLIMATE_MEANS.items())
        ).dropna()
    )
    feature_stats = means.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _CLIMATE_MEANS)
    ).first()
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_CLIMATE_MEANS, feature_stats)
    }
    features = means.withColumns(z_scores)
    clustered = features.withColumn(
        "cluster", fit_kmeans(features, "location_id", list(z_scores), num_clusters)
    )

    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(F.avg("avg_temperature"), F.min("location_id"))
        .collect()
    )
    coldest_first = F.lit(
        [cluster for cluster, *_ in sorted(cluster_stats, key=lambda row: row[1:])]
    ).cast("array<int>")
    cluster_id = (F.array_position(coldest_first, F.col("cluster")) - 1).cast("int")
    return clustered.select(*means.columns, cluster_id.alias("cluster_id"))


# Queries over an input directory


def weather_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate temperature percentiles per location and month."""
    return compute_temperature_percentiles(read_input(spark, data_dir, "weather_facts"))


def weather_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature outliers that range checks would miss."""
    return detect_temperature_anomalies(read_input(spark, data_dir, "weather_facts"))


def weather_realtime_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare realtime facts with the archive."""
    return compute_realtime_drift(
        read_input(spark, data_dir, "weather_facts"),
        silver_rows(load_archive(spark, data_dir)),
    )


def weather_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four climate types."""
    return cluster_by_climate(read_input(spark, data_dir, "weather_facts"))
