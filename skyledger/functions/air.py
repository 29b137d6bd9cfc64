"""Validation rules for air-quality events, and US AQI categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import (
    ColumnOrName,
    all_of,
    all_not_null,
    first_match,
    nan_to_null,
)

# Inclusive upper bound of each US AQI category. Anything above the last finite bound is hazardous.
AQI_CATEGORIES = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": 200,
    "Very Unhealthy": 300,
    "Hazardous": float("inf"),
}
MODERATE_MAX_AQI = AQI_CATEGORIES["Moderate"]
UNHEALTHY_AQI_THRESHOLD = AQI_CATEGORIES["Unhealthy for Sensitive Groups"]


def aqi_category(us_aqi: ColumnOrName) -> Column:
    """Return the category of a US AQI value, or null if the value is null or NaN."""
    value = nan_to_null(us_aqi)
    return first_match(
        {name: value <= upper_bound for name, upper_bound in AQI_CATEGORIES.items()}
    )


def _is_valid_measurement(col_name: str) -> Column:
    return F.isnotnull(col_name) & (F.col(col_name) >= 0) & ~F.isnan(col_name)


def event_validation_rules() -> dict[str, Column]:
    """Return the Silver validation rules, keyed by rejection reason. No rule evaluates to null."""
    return {
        "no_event_id": F.isnotnull("event_id"),
        "no_city": F.isnotnull("city"),
        "no_timestamp": F.isnotnull("timestamp_utc"),
        "bad_us_aqi": _is_valid_measurement("us_aqi"),
        "bad_pm2_5": _is_valid_measurement("pm2_5"),
        "bad_pm10": _is_valid_measurement("pm10"),
    }


def is_valid_event() -> Column:
    return all_of(event_validation_rules().values())


def has_location_and_source() -> Column:
    """Return true if a Silver event has the coordinates and source required by the fact table."""
    return all_not_null(("latitude", "longitude", "source"))
