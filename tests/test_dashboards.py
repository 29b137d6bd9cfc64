"""Tests that dashboard panels match their reference SQL for the selected facts and read only the requested dates."""

import re

import pytest

from skyledger.plans.air import reports_sql as air_sql
from skyledger.plans.air.dashboard import (
    air_panels,
    aqi_dashboard_refresh,
    select_readings,
)
from skyledger.plans.air.events import build_silver_events
from skyledger.plans.air.events_sql import READINGS
from skyledger.plans.air.star import load_star
from skyledger.plans.selections import Selection
from skyledger.plans.weather import reports_sql as weather_sql
from skyledger.plans.weather.dashboard import weather_dashboard_refresh
from skyledger.session import materialize
from tests.builders import at, make_event, make_input_df, location
from tests.comparing import assert_matches_sql, run_duckdb_query, collect_sorted_rows

AIR_PANELS = {
    "aqi_kpis": air_sql.HEADLINE_METRICS,
    "aqi_current_by_city": air_sql.CURRENT_BY_CITY,
    "aqi_last_hour_trend": air_sql.LAST_HOUR_TREND,
    "aqi_most_polluted_cities": air_sql.MOST_POLLUTED_CITIES,
    "aqi_category_distribution": re.sub(
        r"round\((\S+), 2\)", r"\1", air_sql.CATEGORY_DISTRIBUTION
    ),
}
AIR_WEEK_SQL = f"""FROM ({READINGS}) SEMI JOIN aqi_cities USING (city)
               WHERE timestamp_utc >= '2026-09-07' AND timestamp_utc < '2026-09-14'"""
WEATHER_PANELS = {
    "weather_daily_trends": weather_sql.DAILY_TRENDS,
    "weather_temperature_patterns": weather_sql.TEMPERATURE_PATTERNS,
    "weather_wind_conditions": weather_sql.WIND_CONDITIONS,
    "weather_by_place": weather_sql.CITIES_AND_STATES,
    "weather_recent_vs_historical": weather_sql.RECENT_VS_HISTORICAL,
}
WEATHER_WEEK_SQL = """(FROM weather_facts WHERE local_time >= '2026-09-07' AND local_time < '2026-09-14' AND location_id IN
                   (SELECT location_id FROM locations WHERE tidy(city) IN (SELECT tidy(city) FROM aqi_cities)))"""


@pytest.mark.parametrize(
    ("query", "panels", "everything", "week"),
    [
        (aqi_dashboard_refresh, AIR_PANELS, READINGS, AIR_WEEK_SQL),
        (weather_dashboard_refresh, WEATHER_PANELS, "weather_facts", WEATHER_WEEK_SQL),
    ],
    ids=["air", "weather"],
)
def test_panels_match_reference_sql(spark, samples, query, panels, everything, week):
    input_dir = str(samples / "sf0.01")
    dashboard_df = materialize(query(spark, input_dir))
    for selection, facts_sql in {"all": everything, "week": week}.items():
        for panel, panel_sql in panels.items():
            panel_df = dashboard_df.filter(
                f"selection = '{selection}' AND panel = '{panel}'"
            )
            sql = panel_sql.replace(everything, facts_sql)
            assert_matches_sql(
                panel_df.select(*run_duckdb_query(sql, input_dir).column_names),
                sql,
                input_dir,
            )


def test_air_selection_prunes_date_partitions(spark, lake):
    events = [
        make_event(hour, at(hour), city="Birch" if hour == 30 else "Alder")
        for hour in (23, 24, 30, 47, 48)
    ]
    load_star(lake, build_silver_events(make_input_df(spark, "aqi_events", events)))
    readings = select_readings(
        lake, Selection(["Alder", "Alder", "alder"], at(24), at(48))
    )
    assert collect_sorted_rows(readings, "timestamp_utc") == [(at(24),), (at(47),)]
    assert sum("fact_air_quality" in file for file in readings.inputFiles()) == 1
    empty_panels = air_panels(lake, Selection(start=at(500)))
    assert [build_panel().count() for build_panel in empty_panels.values()] == [
        1,
        0,
        0,
        0,
        0,
    ]
