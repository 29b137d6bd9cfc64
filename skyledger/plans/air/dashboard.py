"""Air-quality dashboard queries over the persisted star schema, filtered by city and time range."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.air import reports
from skyledger.plans.air.events import load_events
from skyledger.plans.air.star import load_star, read_star_readings
from skyledger.plans.air.tables import DIM_LOCATION, FACT
from skyledger.plans.selections import Selection, union_panels
from skyledger.session import cached
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake

WEEK = Selection(
    start=datetime(2026, 9, 7, tzinfo=UTC), end=datetime(2026, 9, 14, tzinfo=UTC)
)

_COLUMNS = (
    "city aqi_category bucket_start readings cities avg_aqi max_aqi avg_pm2_5 avg_pm10 event_id timestamp_utc us_aqi "
    "pm2_5 pm10 minutes_behind pollution_rank unhealthy_share record_count"
).split()


def _to_utc(dt: datetime | None) -> datetime | None:
    return dt and dt.replace(tzinfo=dt.tzinfo or UTC).astimezone(UTC)


def select_readings(lake: Lake, selection: Selection) -> DataFrame:
    """Return the star schema readings that match ``selection``.

    Naive datetimes are treated as UTC, and city names must match exactly. Partitions outside the date range
    are neither listed nor read.
    """
    start = _to_utc(selection.start)
    end = _to_utc(selection.end)
    min_date_key, max_date_key = (
        dt and int(f"{dt:%Y%m%d}") for dt in (start, end and end - timedelta.resolution)
    )
    facts = lake.table(FACT).read_range(min_date_key, max_date_key)
    locations = lake.table(DIM_LOCATION).read()
    if start:
        facts = facts.filter(F.col("timestamp_utc") >= start)
    if end:
        facts = facts.filter(F.col("timestamp_utc") < end)
    if (cities := selection.city_table(lake.spark)) is not None:
        locations = locations.join(cities, "city", "left_semi")
    return read_star_readings(lake, facts, locations)


def _last_hour_trend(
    lake: Lake, selection: Selection, readings: DataFrame
) -> DataFrame:
    """Compute the last hour's trend, finding the latest timestamp first so full rows are read for that hour only."""
    (latest_micros,) = readings.agg(F.unix_micros(F.max("timestamp_utc"))).first()
    end = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest_micros or 0)
    start = max(filter(None, (end - timedelta(hours=1), _to_utc(selection.start))))
    return reports.compute_recent_trend(
        select_readings(lake, replace(selection, start=start)), end
    )


def air_panels(
    lake: Lake, selection: Selection = Selection()
) -> dict[str, Callable[[], DataFrame]]:
    """Map each panel name to a function that builds its DataFrame from only the selected facts."""
    readings = select_readings(lake, selection)
    return {
        "aqi_kpis": partial(reports.headline_figures, readings),
        "aqi_current_by_city": partial(reports.current_by_city, readings),
        "aqi_last_hour_trend": partial(_last_hour_trend, lake, selection, readings),
        "aqi_most_polluted_cities": partial(reports.most_polluted_cities, readings),
        "aqi_category_distribution": partial(
            reports.category_distribution, readings, decimals=None
        ),
    }


def aqi_dashboard_refresh(
    spark: SparkSession, data_dir: str, week: Selection = WEEK
) -> DataFrame:
    """Load the star schema, then compute every panel for all data and for one week of the monitored cities."""
    lake = Lake.scratch(spark)
    with cached(load_events(spark, data_dir)) as events:
        load_star(lake, events)
    selections = {
        "all": Selection(),
        "week": replace(week, cities=read_input(spark, data_dir, "aqi_cities")),
    }
    return union_panels(spark, partial(air_panels, lake), selections, _COLUMNS)
