"""Air-quality forecasts, trained on dates before ``holdout_start`` and evaluated on the remaining dates.

Each forecast uses one global model for all cities. Features are based on each city's recent AQI level, so a
new city needs no training history of its own. AQI is not capped, and infinite values are treated as missing.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.air import UNHEALTHY_AQI_THRESHOLD
from skyledger.functions.columns import ColumnOrName, finite
from skyledger.functions.times import HOUR, period_start, utc_date
from skyledger.operators.models import fit_linear, fit_logistic, log_forecast_errors
from skyledger.operators.series import (
    with_lookback_columns,
    lag_by_steps,
    trailing_mean,
)
from skyledger.plans.air.events import load_readings
from skyledger.plans.air.history import aggregate_by_city_hour
from skyledger.plans.air.reports import latest_reading
from skyledger.session import materialize

HOLDOUT_START = date(2026, 9, 9)

_HORIZON_HOURS = 6
_WEEK_HOURS = 7 * 24
_LOOKBACK_DAYS = 14
# Shrink each weekday effect toward zero with a prior equivalent to this many average days.
_WEEKDAY_PRIOR_DAYS = 5


def _weekend_flag(day: ColumnOrName) -> Column:
    return (F.weekday(day) >= 5).cast("int")


def forecast_hourly_aqi(readings: DataFrame, holdout_start: date) -> DataFrame:
    """Forecast each city's hourly mean AQI six hours ahead.

    The baseline is a persistence forecast. A linear regression adjusts it using the city's trailing means,
    the time of day, and whether a weekend starts or ends within the forecast horizon.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def lagged_mean(num_hours: int) -> Column:
            return trailing_mean("actual_aqi", num_hours, _HORIZON_HOURS, window)

        return {
            "baseline_aqi": lag_by_steps("actual_aqi", _HORIZON_HOURS, window),
            "last_hours": lagged_mean(3),
            "last_day": lagged_mean(24),
            "last_week": lagged_mean(_WEEK_HOURS),
        }

    hourly = aggregate_by_city_hour(readings, F.avg("us_aqi").alias("actual_aqi"))
    samples = with_lookback_columns(
        hourly, ["city"], "hour", _WEEK_HOURS + _HORIZON_HOURS, build_lag_features
    )
    samples = materialize(
        samples.filter(F.isnotnull("baseline_aqi")).withColumn(
            "hour_start", period_start("hour", HOUR)
        )
    )

    day = utc_date("hour_start")
    angle = F.col("hour") % 24 * (math.tau / 24)
    weekend_shift = _weekend_flag(day) - _weekend_flag(
        utc_date(period_start(F.col("hour") - _HORIZON_HOURS, HOUR))
    )
    mean_columns = ("last_hours", "last_day", "last_week")
    baseline = F.coalesce(
        finite("baseline_aqi"), *map(finite, mean_columns), F.lit(0.0)
    )
    level = F.col("last_day")
    # Each calendar effect has an additive term and an interaction with the city's AQI level.
    features = [
        *(F.col(name) - baseline for name in mean_columns),
        *(scale * trig_fn(angle) for scale in (1, level) for trig_fn in (F.sin, F.cos)),
        *(scale * weekend_shift for scale in (1, F.col("last_week"))),
    ]
    delta = fit_linear(
        samples.filter(day < holdout_start), features, F.col("actual_aqi") - baseline
    )
    predicted = F.greatest(
        F.coalesce(finite(baseline + delta), baseline), F.lit(0.0)
    ).alias("predicted_aqi")
    forecast = samples.filter(day >= holdout_start).select(
        "city", "hour_start", "actual_aqi", "baseline_aqi", predicted
    )
    log_forecast_errors(
        "Six-hour AQI", forecast, "actual_aqi", "predicted_aqi", "baseline_aqi"
    )
    return forecast


def _fit_weekday_effects(daily: DataFrame) -> DataFrame:
    """Fit the daily deviation from the city's mean AQI as ``shift + slope * level`` for each weekday.

    Inverse-variance weighting limits the influence of noisy cities.
    """
    weight = 1 / (F.col("variance") + 1)
    level = F.col("level")
    deviation = finite("actual_aqi") - level

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    slope = (
        weighted_mean(level * deviation)
        - weighted_mean(level) * weighted_mean(deviation)
    ) / (F.abs(weighted_mean(level**2) - weighted_mean(level) ** 2) + 1)
    shrinkage = F.count("*") / (F.count("*") + _WEEKDAY_PRIOR_DAYS)
    return (
        daily.filter(F.isnotnull(weight * deviation))
        .groupBy(F.weekday("forecast_date").alias("weekday"))
        .agg(
            (
                shrinkage * (weighted_mean(deviation) - slope * weighted_mean(level))
            ).alias("shift"),
            (shrinkage * slope).alias("slope"),
        )
    )


def forecast_daily_aqi(
    readings: DataFrame, holdout_start: date, min_days: int = 7
) -> DataFrame:
    """Forecast daily mean AQI for seven days as the city's historical mean plus a weekday effect.

    Weekday effects are fitted across all cities because two weeks of data from one city would be too noisy.
    """
    by_day = readings.groupBy("city", utc_date("timestamp_utc").alias("forecast_date"))
    daily = materialize(by_day.agg(F.avg("us_aqi").alias("actual_aqi")))
    training = daily.filter(F.col("forecast_date") < holdout_start)
    city_stats = training.groupBy("city").agg(
        F.count("*").alias("days"),
        F.avg("actual_aqi").alias("baseline_aqi"),
        finite(F.avg(finite("actual_aqi"))).alias("level"),
        finite(F.var_pop(finite("actual_aqi"))).alias("variance"),
    )
    city_stats = city_stats.filter(F.col("days") >= min_days)

    weekday_effects = _fit_weekday_effects(training.join(city_stats, "city"))
    level = F.col("level")
    forecast_dates = F.lit(
        [holdout_start + timedelta(days=offset) for offset in range(7)]
    )
    adjusted = F.coalesce(
        finite(level + F.col("shift") + F.col("slope") * level), level
    )
    predicted = F.greatest(adjusted, F.lit(0.0)).alias("predicted_aqi")
    forecast = materialize(
        city_stats.withColumn("forecast_date", F.explode(forecast_dates))
        .join(
            daily.filter(F.col("forecast_date") >= holdout_start),
            ["city", "forecast_date"],
            "left",
        )
        .withColumn("weekday", F.weekday("forecast_date"))
        .join(F.broadcast(weekday_effects), "weekday", "left")
        .select("city", "forecast_date", "actual_aqi", "baseline_aqi", predicted)
    )
    log_forecast_errors(
        "Seven-day AQI", forecast, "actual_aqi", "predicted_aqi", "baseline_aqi"
    )
    return forecast


def predict_unhealthy_day_risk(readings: DataFrame, holdout_start: date) -> DataFrame:
    """Predict the probability, as of midnight UTC, that a city will have an unhealthy reading that day.

    Uses logistic regression on the previous day's metrics and final reading, two-week trailing means, and
    weekend flags. The baseline is the fraction of unhealthy days in the training set.
    """
    daily = readings.groupBy(
        "city", utc_date("timestamp_utc").alias("forecast_date")
    ).agg(
        (F.max("us_aqi") > UNHEALTHY_AQI_THRESHOLD).alias("unhealthy"),
        F.log1p(finite(F.max("us_aqi"))).alias("peak"),
        F.log1p(finite(F.avg("us_aqi"))).alias("mean"),
        F.log1p(finite(latest_reading("us_aqi")["us_aqi"])).alias("closing"),
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rangeBetween(-_LOOKBACK_DAYS, -1)
        return {
            **{
                f"last_{name}": lag_by_steps(name, 1, window)
                for name in ("unhealthy", "peak", "mean", "closing")
            },
            "unhealthy_share": F.avg(F.col("unhealthy").cast("int")).over(
                lookback_window
            ),
            "usual_mean": F.avg("mean").over(lookback_window),
        }

    day = F.col("forecast_date")
    samples = with_lookback_columns(
        daily, ["city"], F.unix_date(day), _LOOKBACK_DAYS, build_lag_features
    )
    samples = materialize(samples.filter(F.isnotnull("last_unhealthy")))
    features = [
        *map(F.col, ("last_unhealthy", "unhealthy_share", "usual_mean")),
        *(
            F.coalesce(f"last_{name}", "usual_mean")
            for name in ("peak", "mean", "closing")
        ),
        _weekend_flag(day),
        _weekend_flag(day - 1),
    ]
    training = samples.filter(day < holdout_start)
    forecast = samples.filter(day >= holdout_start).select(
        "city",
        "forecast_date",
        "unhealthy",
        fit_logistic(training, features, F.col("unhealthy")).alias("risk"),
    )
    base_rate = training.select(F.avg(F.col("unhealthy").cast("int"))).scalar()
    log_forecast_errors(
        "Unhealthy day",
        forecast.withColumn("base_rate", base_rate),
        "unhealthy",
        "risk",
        "base_rate",
    )
    return forecast


# Query entry points that read from an input directory


def aqi_six_hour_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return hourly AQI forecasts with the actual values."""
    return forecast_hourly_aqi(load_readings(spark, data_dir), holdout_start)


def aqi_seven_day_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return seven days of daily AQI forecasts with the actual values."""
    return forecast_daily_aqi(load_readings(spark, data_dir), holdout_start)


def aqi_unhealthy_day_risk(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return predicted unhealthy-day probabilities with the actual outcomes."""
    return predict_unhealthy_day_risk(load_readings(spark, data_dir), holdout_start)
