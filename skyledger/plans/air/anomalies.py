"""Anomaly detection for readings that pass validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import finite
from skyledger.operators.gaussian import Gaussian
from skyledger.operators.joins import salted_join
from skyledger.operators.ranks import medians, value_counts
from skyledger.plans.air.events import load_readings
from skyledger.schemas import POLLUTANTS
from skyledger.session import materialize

# Ratio of the median absolute deviation (MAD) to the standard deviation for a normal distribution.
_MAD_TO_SIGMA = 0.6745

# Chi-squared quantiles for one to six degrees of freedom, at 99.9% and at 99.999%.
_CHI2_CRITICAL_VALUES = (10.83, 13.82, 16.27, 18.47, 20.52, 22.46)
_CHI_SQUARED_THRESHOLDS = (19.51, 23.03, 25.90, 28.47, 30.86, 33.11)
_FIT_ITERATIONS = 3
# The variance of a 10% sensor error.
_MEASUREMENT_NOISE = 0.01


def detect_robust_anomalies(
    readings: DataFrame, min_readings: int = 20, max_score: float = 3.5
) -> DataFrame:
    """Return PM2.5 outliers by modified z-score, using each city's median and median absolute deviation.

    Both medians are exact and are computed from the same per-city value counts.
    """
    readings = materialize(
        readings.select("event_id", "city", "timestamp_utc", "pm2_5")
    )
    pm2_5_counts = materialize(value_counts(readings, ["city"], "pm2_5"))
    city_medians = medians(pm2_5_counts, ["city"]).filter(F.col("size") >= min_readings)
    city_medians = materialize(
        city_medians.select("city", F.col("median").alias("median_pm2_5"))
    )

    keys = city_medians.columns
    abs_deviation = F.abs(F.col("value") - F.col("median_pm2_5"))
    deviation_counts = value_counts(
        pm2_5_counts.join(city_medians, "city"), keys, abs_deviation, weight="copies"
    )
    stats = (
        medians(deviation_counts, keys)
        .filter(F.col("median") > 0)
        .select(*keys, F.col("median").alias("mad_pm2_5"))
    )

    score = (
        _MAD_TO_SIGMA * (F.col("pm2_5") - F.col("median_pm2_5")) / F.col("mad_pm2_5")
    )
    return (
        salted_join(readings, stats, ["city"], spread_by="event_id")
        .select(*readings.columns, "median_pm2_5", "mad_pm2_5", score.alias("score"))
        .filter(F.abs("score") > max_score)
    )


def _exceeds_threshold(
    thresholds: tuple[float, ...], score: Column, dof: Column
) -> Column:
    return score > F.get(F.lit(list(thresholds)), dof - 1)


def _log_concentration(name: str) -> Column:
    """Return ``log1p`` of the concentration, or null if it is missing, negative or non-finite."""
    return F.when(F.col(name) >= 0, F.log1p(finite(name)))


def detect_multivariate_anomalies(readings: DataFrame) -> DataFrame:
    """Return readings with an anomalous combination of pollutants, even if each value is normal on its own.

    Fits a multivariate Gaussian to the six log concentrations, then refits without outliers so that faults
    do not bias the model. Readings with missing pollutants are scored on the available ones.
    ``suspect`` is the pollutant worst predicted by the others, with its ``observed`` and ``expected`` concentration.
    ``diagnosis`` is 'sensor_fault' if the reading is not an outlier without it, otherwise 'unusual_source'.
    A negative or infinite concentration is always a sensor fault; it has no ``expected`` value and is
    excluded from ``score``.
    """
    output_cols = ("event_id", "city", "timestamp_utc", "source", *POLLUTANTS)
    features = {f"log_{name}": _log_concentration(name) for name in POLLUTANTS}
    features_df = materialize(readings.select(*output_cols).withColumns(features))
    score, dof = F.col("score"), F.col("freedom")
    inliers_df = features_df
    for _ in range(_FIT_ITERATIONS):
        scored_df = Gaussian.fit(inliers_df, list(features), _MEASUREMENT_NOISE).score(
            features_df
        )
        inliers_df = scored_df.filter(
            ~_exceeds_threshold(_CHI2_CRITICAL_VALUES, score, dof)
        )

    suspect_idx = F.col("worst")
    still_outlier = _exceeds_threshold(
        _CHI2_CRITICAL_VALUES, score - F.array_max("surprise"), dof - 1
    )
    expected = F.greatest(
        F.expm1(F.array(*features)[suspect_idx] - F.col("excess")[suspect_idx]),
        F.lit(0.0),
    )
    invalid_flags = (
        F.isnotnull(name) & F.isnull(feature)
        for name, feature in zip(POLLUTANTS, features)
    )
    invalid_idx = F.coalesce(
        *(F.when(is_invalid, idx) for idx, is_invalid in enumerate(invalid_flags))
    )
    return (
        scored_df.filter(
            F.isnotnull(invalid_idx)
            | _exceeds_threshold(_CHI_SQUARED_THRESHOLDS, score, dof)
        )
        .withColumn(
            "worst",
            F.coalesce(
                invalid_idx, F.array_position("surprise", F.array_max("surprise")) - 1
            ),
        )
        .select(
            *output_cols,
            "score",
            F.when(F.isnull(invalid_idx) & still_outlier, "unusual_source")
            .otherwise("sensor_fault")
            .alias("diagnosis"),
            F.lit(list(POLLUTANTS))[suspect_idx].alias("suspect"),
            F.array(*POLLUTANTS)[suspect_idx].alias("observed"),
            expected.alias("expected"),
        )
    )


# Queries over an input directory


def aqi_robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PM2.5 readings that are outliers for their city."""
    return detect_robust_anomalies(load_readings(spark, data_dir))


def aqi_mixture_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose pollutant mix suggests a faulty sensor or an unusual source."""
    return detect_multivariate_anomalies(load_readings(spark, data_dir))
