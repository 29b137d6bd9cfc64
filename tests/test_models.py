"""Test queries with no SQL equivalent: approximations against exact values, and models against held-out data."""

import math
import random
from datetime import date

import numpy as np
import pytest

from skyledger.plans.air import forecasts
from skyledger.plans.air.anomalies import aqi_mixture_anomalies
from skyledger.plans.air.audits import aqi_distinct_events_approx
from skyledger.plans.air.events_sql import READINGS
from skyledger.plans.air.history import aqi_percentiles_approx
from skyledger.plans.combined.exposure import aqi_weather_regression
from skyledger.plans.combined.exposure_sql import READINGS_WITH_WEATHER
from skyledger.plans.weather.climate import (
    cluster_by_climate,
    weather_climate_clusters,
    weather_percentiles_approx,
)
from skyledger.plans.weather.forecasts import weather_temperature_forecast
from skyledger.plans.weather.reports_sql import ON_THE_HOUR
from skyledger.schemas import POLLUTANTS
from skyledger.sources.inputs import read_input
from tests.builders import at, wall_clock_time, make_event, make_fact, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_rows,
)

HOURLY_CASES = f"""
WITH hours AS (SELECT city, date_trunc('hour', timestamp_utc) AS hour_start, avg(us_aqi) AS actual_aqi
               FROM ({READINGS}) GROUP BY ALL)
SELECT a.*, b.actual_aqi AS baseline_aqi
FROM hours a JOIN hours b ON a.city = b.city AND b.hour_start = a.hour_start - INTERVAL 6 HOUR
WHERE a.hour_start >= '2026-09-09'
"""
DAYS = f"""
SELECT city, timestamp_utc::DATE AS forecast_date, avg(us_aqi) AS actual_aqi, max(us_aqi) > 150 AS unhealthy
FROM ({READINGS}) GROUP BY ALL
"""
WEEK_CASES = f"""
SELECT city, forecast_date, actual_aqi, baseline_aqi
FROM (SELECT city, DATE '2026-09-09' + unnest(range(7))::INT AS forecast_date, avg(actual_aqi) AS baseline_aqi
      FROM ({DAYS}) AS past WHERE past.forecast_date < '2026-09-09' GROUP BY city HAVING count(*) >= 7)
LEFT JOIN ({DAYS}) USING (city, forecast_date)
"""
RISK_CASES = f"""
SELECT a.city, a.forecast_date, a.unhealthy
FROM ({DAYS}) a JOIN ({DAYS}) b ON a.city = b.city AND b.forecast_date = a.forecast_date - 1
"""
TEMPERATURE_CASES = f"""
WITH points AS (SELECT location_id, local_time, temperature_2m AS actual_temperature
                FROM weather_facts WHERE temperature_2m IS NOT NULL AND {ON_THE_HOUR})
SELECT a.*, b.actual_temperature AS baseline_temperature FROM points a
JOIN points b ON a.location_id = b.location_id AND b.local_time = a.local_time - INTERVAL 24 HOUR
JOIN points c ON a.location_id = c.location_id AND c.local_time = a.local_time - INTERVAL 6 HOUR
WHERE a.local_time >= '2026-09-09'
"""
CASES = {
    forecasts.aqi_six_hour_forecast: HOURLY_CASES,
    forecasts.aqi_seven_day_forecast: WEEK_CASES,
    forecasts.aqi_unhealthy_day_risk: RISK_CASES
    + "WHERE a.forecast_date >= '2026-09-09'",
    weather_temperature_forecast: TEMPERATURE_CASES,
}


@pytest.fixture
def larger_dir(samples) -> str:
    return str(samples / "sf0.01")


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb_query(sql, data_dir).to_pylist()]


def run_and_validate_forecast(spark, data_dir: str, query) -> np.ndarray:
    """Check that the forecast cases match SQL and all predictions are finite, then return the numeric columns."""
    forecast_df = query(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop(forecast_df.columns[-1]), CASES[query], data_dir
    )
    numeric_columns = np.array(
        [row[2:] for row in collect_sorted_rows(forecast_df)], dtype=float
    ).T
    assert np.isfinite(numeric_columns[-1]).all()
    return numeric_columns


@pytest.mark.parametrize(
    "query", [forecasts.aqi_six_hour_forecast, forecasts.aqi_seven_day_forecast]
)
def test_aqi_forecasts_beat_their_baseline(spark, larger_dir, query):
    actual, baseline, predicted = run_and_validate_forecast(spark, larger_dir, query)
    assert predicted.min() >= 0
    assert (
        np.sqrt(
            np.nanmean((predicted - actual) ** 2) / np.nanmean((baseline - actual) ** 2)
        )
        < 0.85
    )


def test_unhealthy_day_risk_beats_base_rate(spark, larger_dir):
    unhealthy, risk = run_and_validate_forecast(
        spark, larger_dir, forecasts.aqi_unhealthy_day_risk
    )
    base_rate_sql = f"SELECT avg(unhealthy::INT) FROM ({RISK_CASES}) WHERE forecast_date < '2026-09-09'"
    ((base_rate,),) = fetch_sql_rows(base_rate_sql, larger_dir)
    assert 0 <= risk.min() and risk.max() <= 1
    assert np.mean((risk - unhealthy) ** 2) < 0.6 * np.mean(
        (base_rate - unhealthy) ** 2
    )


def test_temperature_forecast_beats_previous_day_baseline(spark, larger_dir):
    actual, baseline, predicted = run_and_validate_forecast(
        spark, larger_dir, weather_temperature_forecast
    )
    assert np.abs(predicted - actual).mean() < 0.75 * np.abs(baseline - actual).mean()


@pytest.mark.parametrize("query", CASES)
def test_forecasts_handle_infinite_values_and_do_not_leak_future_data(
    spark, tmp_path, query
):
    def get_first_predictions(scenario: str, shift: float) -> np.ndarray:
        hours = range(10 * 24)
        values = [
            20 + hour % 24 + hour // 24 % 3 * 5 + shift * (hour >= 8 * 24)
            for hour in hours
        ]
        values[30] = math.inf
        events = [
            make_event(hour, at(hour), us_aqi=3.2 * values[hour]) for hour in hours
        ]
        facts = [
            make_fact(hour, 1, wall_clock_time(hour), temperature_2m=values[hour])
            for hour in hours
        ]
        input_dir = write_tables(
            tmp_path / scenario, aqi_events=events, weather_facts=facts
        )
        predictions = run_and_validate_forecast(spark, input_dir, query)[-1]
        return (
            predictions[:1]
            if query is forecasts.aqi_unhealthy_day_risk
            else predictions[:6]
        )

    assert get_first_predictions("steady", 0) == pytest.approx(
        get_first_predictions("changed", 15)
    )


@pytest.mark.parametrize("swing", ["fixed", "proportional"])
def test_forecasts_beat_baseline_with_extreme_city_and_outlier_reading(
    spark, tmp_path, swing
):
    rng, events = random.Random(2), []
    for city, base_aqi in enumerate([1400, *range(85, 120, 5)]):
        for hour in range(-6 * 24, 15 * 24):
            variation = (
                0.2 * math.sin(hour * math.tau / 24)
                - 0.05 * (at(hour).weekday() >= 5)
                + rng.gauss(0, 0.03)
            )
            us_aqi = base_aqi + variation * (100 if swing == "fixed" else base_aqi)
            events.append(
                make_event(len(events), at(hour), city=str(city), us_aqi=us_aqi)
            )
    events += [
        make_event(
            -1 - hour, at(hour), city="glitch", us_aqi=1e12 if hour == 30 else 50
        )
        for hour in range(192)
    ]
    input_dir = write_tables(tmp_path, aqi_events=events)
    for query in (forecasts.aqi_six_hour_forecast, forecasts.aqi_seven_day_forecast):
        actual, baseline, predicted = run_and_validate_forecast(spark, input_dir, query)
        assert (
            np.sqrt(
                np.nanmean((predicted - actual) ** 2)
                / np.nanmean((baseline - actual) ** 2)
            )
            < 0.9
        )


def test_temperature_forecast_preserves_input_units(spark, tmp_path):
    kelvin_facts = [
        make_fact(hour, 1, wall_clock_time(hour), temperature_2m=290.0 + hour % 24)
        for hour in range(10 * 24)
    ]
    input_dir = write_tables(tmp_path, weather_facts=kelvin_facts)
    actual, _, predicted = run_and_validate_forecast(
        spark, input_dir, weather_temperature_forecast
    )
    assert np.abs(predicted - actual).mean() < 1


def assert_within_one_percent(
    estimates: list[tuple], groups: list[tuple], quantiles: tuple[float, ...]
) -> None:
    values_by_key = {tuple(key): np.array(values) for *key, values in groups}
    assert {row[:-4] for row in estimates} == set(values_by_key)
    for row in estimates:
        values = values_by_key[row[:-4]]
        assert row[-4] == len(values)
        for quantile, estimate in zip(quantiles, row[-3:]):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_approx_particulate_percentiles_are_within_tolerance(spark, data_dir):
    groups = fetch_sql_rows(
        f"SELECT city, list(pm2_5) FROM ({READINGS}) GROUP BY ALL", data_dir
    )
    assert_within_one_percent(
        collect_sorted_rows(aqi_percentiles_approx(spark, data_dir)),
        groups,
        (0.5, 0.9, 0.98),
    )


def test_approx_temperature_percentiles_are_within_tolerance(spark, data_dir):
    valid_facts_sql = (
        f"weather_facts WHERE temperature_2m IS NOT NULL AND {ON_THE_HOUR}"
    )
    monthly_sql = f"SELECT location_id, month(local_time), list(temperature_2m) FROM {valid_facts_sql} GROUP BY ALL"
    groups = fetch_sql_rows(monthly_sql, data_dir)
    assert_within_one_percent(
        collect_sorted_rows(weather_percentiles_approx(spark, data_dir)),
        groups,
        (0.05, 0.5, 0.95),
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    events = fetch_sql_rows(
        "SELECT ingestion_timestamp::DATE, event_id, city FROM aqi_events", data_dir
    )

    def count_distinct(day: date, days: int, column: int) -> int:
        return len(
            {row[column] for row in events if 0 <= (day - row[0]).days < days} - {None}
        )

    estimates = collect_sorted_rows(aqi_distinct_events_approx(spark, data_dir))
    assert [row[0] for row in estimates] == sorted({row[0] for row in events})
    for day, row_count, *counts in estimates:
        assert row_count == sum(row[0] == day for row in events)
        assert counts == pytest.approx(
            [count_distinct(day, days, column) for days in (1, 7) for column in (1, 2)],
            rel=0.03,
        )


def test_weather_regression_matches_numpy_least_squares(spark, data_dir):
    feature_cols = "wind_speed_10m, relative_humidity_2m, temperature_2m"
    groups_sql = f"""SELECT location_id, list([pm2_5, 1, {feature_cols}]) FROM ({READINGS_WITH_WEATHER})
                 WHERE {feature_cols.replace(",", " +")} IS NOT NULL GROUP BY ALL HAVING count(*) >= 30"""
    expected = []
    for location_id, rows in fetch_sql_rows(groups_sql, data_dir):
        label = np.array(rows)[:, 0]
        features = np.array(rows)[:, 1:]
        coefficients, (residual,), *_ = np.linalg.lstsq(features, label)
        expected.append(
            (
                location_id,
                len(rows),
                *coefficients,
                1 - residual / (len(rows) * label.var()),
            )
        )
    assert expected
    assert_same_rows(
        collect_sorted_rows(aqi_weather_regression(spark, data_dir)), expected
    )


def test_climate_clusters_converge_and_are_ordered_and_deterministic(spark, larger_dir):
    clustered_rows = collect_sorted_rows(weather_climate_clusters(spark, larger_dir))
    means = np.array(clustered_rows)[:, 1:5]
    labels = np.array(clustered_rows)[:, 5]
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    repartitioned_df = read_input(spark, larger_dir, "weather_facts").repartition(5)
    assert_same_rows(
        collect_sorted_rows(cluster_by_climate(repartitioned_df)), clustered_rows
    )


def test_clustering_groups_identical_climates_and_excludes_incomplete_locations(
    spark, tmp_path
):
    facts = [
        *(
            make_fact(i, i, wall_clock_time(0), temperature_2m=temperature)
            for i, temperature in enumerate((30, 5, 30))
        ),
        make_fact(3, 3, wall_clock_time(0), cloud_cover=None),
        make_fact(4, 4, wall_clock_time(0), "realtime"),
    ]
    clustered_df = weather_climate_clusters(
        spark, write_tables(tmp_path, weather_facts=facts)
    )
    assert collect_sorted_rows(clustered_df, "location_id", "cluster_id") == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]


def test_anomaly_detection_flags_sensor_faults_and_unusual_sources_but_not_smog(
    spark, tmp_path
):
    rng = random.Random(6)

    def make_mixture(level: float, **factors: float) -> dict[str, float]:
        ratios = dict(zip(POLLUTANTS, (1, 1.8, 8, 0.5, 0.3, 1.2)))
        return {
            name: level * ratio * factors.get(name, 1) * rng.uniform(0.8, 1.2)
            for name, ratio in ratios.items()
        }

    events = [
        *(make_event(i, **make_mixture(rng.uniform(20, 200))) for i in range(500)),
        make_event(501, event_id="dead ozone", **make_mixture(80, ozone=0)),
        make_event(502, event_id="dust storm", **make_mixture(60, pm2_5=5, pm10=9)),
        make_event(503, event_id="smog", **make_mixture(220)),
        make_event(
            504,
            event_id="sound but partial",
            **make_mixture(80) | {"ozone": None, "sulphur_dioxide": math.nan},
        ),
        make_event(
            505,
            event_id="partial and stuck",
            **make_mixture(80) | {"ozone": None, "carbon_monoxide": -1.0},
        ),
        make_event(506, event_id="wild", **make_mixture(80, ozone=math.inf)),
    ]
    anomalies_df = aqi_mixture_anomalies(
        spark, write_tables(tmp_path, aqi_events=events)
    )
    assert collect_sorted_rows(anomalies_df, "event_id", "diagnosis", "suspect") == [
        ("dead ozone", "sensor_fault", "ozone"),
        ("dust storm", "unusual_source", "pm10"),
        ("partial and stuck", "sensor_fault", "carbon_monoxide"),
        ("wild", "sensor_fault", "ozone"),
    ]
    assert collect_sorted_rows(anomalies_df, "event_id", "expected")[0][
        1
    ] == pytest.approx(80 * 1.2, rel=0.2)
