"""Six-hour-ahead temperature forecast, evaluated on a holdout period starting at ``holdout_start``."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import finite
from skyledger.operators.models import fit_linear, log_forecast_errors
from skyledger.operators.series import (
    with_lookback_columns,
    lag_by_steps,
    trailing_mean,
)
from skyledger.plans.weather.spells import filter_on_the_hour
from skyledger.session import materialize
from skyledger.sources.inputs import read_input

HOLDOUT_START = date(2026, 9, 9)

_HORIZON_HOURS = 6
_LOOKBACK_HOURS = 72


def _median_of_three(column: str, frame: WindowSpec) -> Column:
    """Compute the median over a window frame of at most three values, avoiding the cost of a general percentile."""
    count, total, minimum, maximum = (
        aggregate(column).over(frame) for aggregate in (F.count, F.sum, F.min, F.max)
    )
    return F.when(count == 3, total - minimum - maximum).otherwise(
        (minimum + maximum) / 2
    )


def forecast_temperature(facts: DataFrame, holdout_start: date) -> DataFrame:
    """Forecast each hourly temperature from the data available six hours earlier.

    The seasonal naive baseline is the temperature 24 hours earlier. A single regression across all locations
    corrects it, mainly using the recent day-over-day change. Three-hour medians make the model robust to isolated
    spikes. Temperatures are used as stored; only infinite values are treated as missing.
    """
    observations = filter_on_the_hour(facts).filter(F.isnotnull("temperature_2m"))
    series = observations.select(
        "location_id",
        "local_time",
        "hour",
        F.col("temperature_2m").alias("actual_temperature"),
        finite("temperature_2m").alias("value"),
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def centered_median(hours_ago: int) -> Column:
            return _median_of_three(
                "value", window.rangeBetween(-hours_ago - 1, -hours_ago + 1)
            )

        return {
            "baseline_temperature": lag_by_steps("actual_temperature", 24, window),
            "latest": lag_by_steps("value", _HORIZON_HOURS, window),
            "lately": centered_median(_HORIZON_HOURS + 1),
            "yesterday": centered_median(24),
            "lately_yesterday": centered_median(_HORIZON_HOURS + 25),
            "level": trailing_mean("value", _LOOKBACK_HOURS, _HORIZON_HOURS, window),
        }

    samples = with_lookback_columns(
        series,
        ["location_id"],
        "hour",
        _LOOKBACK_HOURS + _HORIZON_HOURS,
        build_lag_features,
    )
    samples = materialize(samples.dropna(subset=["baseline_temperature", "latest"]))
    yesterday = F.coalesce(*map(finite, ("yesterday", "lately", "level")), F.lit(0.0))
    hour_angle = F.hour("local_time") * (math.tau / 24)
    features = [
        F.col("lately") - F.col("lately_yesterday"),
        *(F.col(name) - yesterday for name in ("latest", "lately", "level")),
        F.sin(hour_angle),
        F.cos(hour_angle),
    ]
    local_date = F.to_date("local_time")
    predicted_change = fit_linear(
        samples.filter(local_date < holdout_start), features, F.col("value") - yesterday
    )
    output_columns = (
        "location_id",
        "local_time",
        "actual_temperature",
        "baseline_temperature",
    )
    predicted = F.coalesce(finite(yesterday + predicted_change), yesterday).alias(
        "predicted_temperature"
    )
    forecast = samples.filter(local_date >= holdout_start).select(
        *output_columns, predicted
    )
    log_forecast_errors(
        "Temperature",
        forecast,
        "actual_temperature",
        "predicted_temperature",
        "baseline_temperature",
    )
    return forecast


def weather_temperature_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return hourly forecasts and actual temperatures for the facts in an input directory."""
    return forecast_temperature(
        read_input(spark, data_dir, "weather_facts"), holdout_start
    )
