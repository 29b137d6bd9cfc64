"""Weather dashboard, served from the stored star schema and filtered by city and time range."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import tidy_text
from skyledger.operators.joins import lookup_join
from skyledger.operators.reshape import create_single_row_df
from skyledger.plans.selections import Selection, union_panels
from skyledger.plans.weather import reports
from skyledger.plans.weather.gold import import_facts, load_fixed_dimensions
from skyledger.plans.weather.tables import DIM_LOCATION, FACT
from skyledger.session import materialize, run_concurrently
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake

WEEK = Selection(start=datetime(2026, 9, 7), end=datetime(2026, 9, 14))

_COLUMNS = (
    "location_id local_date month_number day_period observations min_temperature avg_temperature max_temperature "
    "avg_humidity total_precipitation month_name avg_apparent_temperature avg_wind_speed peak_gust peak_gust_time "
    "mean_direction city state country latitude longitude state_locations state_avg_temperature latest_time "
    "latest_granularity latest_temperature latest_humidity historical_rows historical_temperature historical_humidity "
    "same_hour_temperature"
).split()


def _local_time_literal(time: datetime) -> Column:
    return F.lit(time.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def select_facts(lake: Lake, selection: Selection) -> DataFrame:
    """Read the facts matching a selection. Time bounds are wall-clock times; city names match after normalization.

    Partitions outside the time range are pruned without being listed or read.
    """
    table = lake.table(FACT)
    start = selection.start
    end = selection.end

    def get_partition_value(time: datetime) -> date:
        return (
            create_single_row_df(lake.spark, local_time=_local_time_literal(time))
            .select(table.spec.partitions[0].value())
            .first()[0]
        )

    facts = table.read_range(
        start and start.date(), end and get_partition_value(end - timedelta.resolution)
    )
    if start:
        facts = facts.filter(F.col("local_time") >= _local_time_literal(start))
    if end:
        facts = facts.filter(F.col("local_time") < _local_time_literal(end))
    if (cities := selection.city_table(lake.spark)) is None:
        return facts
    locations = (
        lake.table(DIM_LOCATION)
        .read()
        .join(cities.select(tidy_text("city").alias("city")), "city", "left_semi")
    )
    return lookup_join(
        facts,
        materialize(locations.select("location_id")),
        ["location_id"],
        spread_by="local_time",
    )


def weather_panels(
    lake: Lake, selection: Selection = Selection()
) -> dict[str, Callable[[], DataFrame]]:
    """Map each panel name to a function that builds the panel from only the selected facts."""
    facts = select_facts(lake, selection)
    return {
        "weather_daily_trends": partial(reports.daily_trends, facts),
        "weather_temperature_patterns": partial(reports.temperature_patterns, facts),
        "weather_wind_conditions": partial(reports.wind_conditions, facts),
        "weather_by_place": partial(
            reports.by_place, facts, lake.table(DIM_LOCATION).read()
        ),
        "weather_recent_vs_historical": partial(reports.recent_vs_historical, facts),
    }


def weather_dashboard_refresh(
    spark: SparkSession, data_dir: str, week: Selection = WEEK
) -> DataFrame:
    """Load the star schema from ``data_dir`` and build each panel for all data and one week of the monitored cities."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: load_fixed_dimensions(lake, read_input(spark, data_dir, "locations")),
        lambda: import_facts(lake, read_input(spark, data_dir, "weather_facts")),
    )
    selections = {
        "all": Selection(),
        "week": replace(week, cities=read_input(spark, data_dir, "aqi_cities")),
    }
    return union_panels(spark, partial(weather_panels, lake), selections, _COLUMNS)
