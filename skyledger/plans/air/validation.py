"""Validation job: run data quality checks on the air-quality layers and save the standard reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.checks import (
    build_check_report,
    count_orphans,
    count_rows,
    null_counts,
    find_duplicate_keys,
)
from skyledger.operators.reshape import unpivot_groups
from skyledger.plans.air.reports import (
    category_distribution,
    city_summary,
    latest_readings,
)
from skyledger.plans.air.star import read_star_readings
from skyledger.plans.air.tables import (
    BRONZE,
    DIM_DATE,
    DIM_LOCATION,
    DIM_SOURCE,
    FACT,
    SILVER,
)
from skyledger.session import run_concurrently
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake
from skyledger.streaming.air_layers import build_silver_lake, run_gold

_DIMENSIONS = {"location": DIM_LOCATION, "date": DIM_DATE, "source": DIM_SOURCE}
_REQUIRED_COLUMNS = ("event_id", "location_key", "date_key", "source_key", "us_aqi")


def compute_layer_checks(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Compute row counts for all layers, plus fact table null, duplicate ID and orphan counts (expected to be 0)."""
    facts = lake.table(FACT).read()
    dimensions = {name: lake.table(spec).read() for name, spec in _DIMENSIONS.items()}
    fact_aggregates = {
        "Gold Fact": F.count("*"),
        "total_records": F.count("*"),
        **{
            f"null_{name}": null_count
            for name, null_count in null_counts(_REQUIRED_COLUMNS).items()
        },
    }
    fact_counts = facts.agg(
        *(count.alias(name) for name, count in fact_aggregates.items())
    ).select(
        unpivot_groups(
            "check_name", {name: {"observed": F.col(name)} for name in fact_aggregates}
        )
    )
    checks = {
        "Bronze": count_rows(bronze),
        "Silver": count_rows(lake.table(SILVER).read()),
        **{f"dim_{name}": count_rows(df) for name, df in dimensions.items()},
        "duplicate_events": count_rows(find_duplicate_keys(facts, ["event_id"])),
        **{
            f"orphan_{name}_records": count_orphans(facts, df, [f"{name}_key"])
            for name, df in dimensions.items()
        },
    }
    return build_check_report(checks).union(fact_counts)


def validate_layers(
    lake: Lake, bronze: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Save the check results and reports to the lake and return them keyed by name.

    Pass ``bronze`` if Silver was loaded from a Bronze table outside this lake.
    """
    readings = read_star_readings(lake)
    reports = {
        "checks": compute_layer_checks(
            lake, lake.table(BRONZE).read() if bronze is None else bronze
        ),
        "repeated_events": find_duplicate_keys(lake.table(FACT).read(), ["event_id"]),
        "colliding_source_keys": find_duplicate_keys(
            lake.table(DIM_SOURCE).read(), ["source_key"]
        ),
        "category_distribution": category_distribution(readings),
        "latest_readings": latest_readings(readings),
        "city_summary": city_summary(readings),
    }
    save_tasks = (
        partial(lake.save_report, f"air_{name}", df) for name, df in reports.items()
    )
    return dict(zip(reports, run_concurrently(lake.spark, *save_tasks)))


def aqi_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold from the Bronze table in ``data_dir``, validate them and return the check results."""
    lake = build_silver_lake(spark, data_dir)
    run_gold(lake)
    return validate_layers(lake, read_input(spark, data_dir, "aqi_events"))["checks"]
