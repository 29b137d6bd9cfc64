"""Backfill late-arriving events from Bronze that the Silver job dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import find_new_rows
from skyledger.plans.air.events import build_silver_events
from skyledger.plans.air.star import read_star_readings
from skyledger.plans.air.tables import BRONZE, SILVER
from skyledger.session import materialize
from skyledger.sources.lake import Lake
from skyledger.streaming.air_layers import run_gold


def backfill_late_events(lake: Lake) -> None:
    """Insert Bronze events missing from Silver, regardless of lateness, and load them into the star schema.

    Existing rows are unchanged. Gold resumes from its checkpoint, so this is safe to rerun after an interruption.
    """
    silver = lake.table(SILVER)
    silver.append(
        find_new_rows(
            build_silver_events(lake.table(BRONZE).read()), silver.read(), SILVER.key
        )
    )
    run_gold(lake)


def _compute_daily_metrics(lake: Lake, suffix: str) -> DataFrame:
    grouped = read_star_readings(lake).groupBy("city", "date_key")
    return grouped.agg(
        F.count("*").alias(f"readings_{suffix}"),
        F.avg("us_aqi").alias(f"avg_aqi_{suffix}"),
    )


def backfill_and_report(lake: Lake) -> DataFrame:
    """Run the backfill and return before-and-after Gold reading counts and average AQI per city and date."""
    before = materialize(_compute_daily_metrics(lake, "before"))
    backfill_late_events(lake)
    comparison = (
        _compute_daily_metrics(lake, "after")
        .join(before, ["city", "date_key"], "left")
        .fillna({"readings_before": 0})
    )
    return comparison.select(
        "city",
        "date_key",
        "readings_before",
        "readings_after",
        "avg_aqi_before",
        "avg_aqi_after",
    )
