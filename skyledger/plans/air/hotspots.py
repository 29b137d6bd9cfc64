"""Pollution hotspots: connected components of nearby sites with high AQI."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.air import MODERATE_MAX_AQI
from skyledger.operators.joins import salted_join
from skyledger.operators.spatial import with_proximity_group
from skyledger.plans.air.events import load_readings
from skyledger.schemas import SITE
from skyledger.session import materialize


def find_hotspot_regions(
    readings: DataFrame, threshold: float = MODERATE_MAX_AQI, radius_km: float = 50.0
) -> DataFrame:
    """Return each site with mean AQI above ``threshold``, with its region's size and most polluted site.

    A region is a connected component of these sites, with edges between sites at most ``radius_km`` apart.
    """
    sites = readings.groupBy(*SITE).agg(F.avg("us_aqi").alias("avg_aqi"))
    polluted = materialize(sites.filter(F.col("avg_aqi") > threshold))
    sort_key = F.struct(-F.col("avg_aqi"), *SITE)
    grouped = materialize(
        with_proximity_group(polluted, "region", radius_km)
    ).withColumn("site", sort_key)
    regions = grouped.groupBy("region").agg(
        F.count("*").alias("size"), F.min("site").alias("worst")
    )
    return salted_join(
        grouped, regions, ["region"], spread_by="site", how="left"
    ).select(
        *sites.columns,
        F.coalesce("size", F.lit(1)).alias("region_sites"),
        *(F.coalesce("worst", "site")[name].alias(f"region_{name}") for name in SITE),
    )


def aqi_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polluted sites in the input data, grouped into regions."""
    return find_hotspot_regions(load_readings(spark, data_dir))
