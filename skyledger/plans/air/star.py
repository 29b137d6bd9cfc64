"""The air-quality star schema: a fact table and three dimensions with deterministic surrogate keys."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import DataQualityError
from skyledger.functions.times import (
    DAY,
    calendar_attributes,
    floor_timestamp,
    utc_date,
)
from skyledger.operators.checks import find_duplicate_keys
from skyledger.operators.joins import lookup_join
from skyledger.plans.air.events import load_events
from skyledger.plans.air.tables import DIM_DATE, DIM_LOCATION, DIM_SOURCE, FACT
from skyledger.schemas import SITE
from skyledger.session import cached, run_concurrently
from skyledger.sources.lake import Lake
from skyledger.sources.layout import TableSpec

log = logging.getLogger(__name__)

# Source keys are taken modulo the largest signed 32-bit integer.
_SOURCE_KEY_MODULUS = 2_147_483_647


def build_location_dimension(events: DataFrame) -> DataFrame:
    """Build one row per distinct city and coordinate pair, with a deterministic hash key."""
    locations = events.select(*SITE).dropna().distinct()
    return locations.select(F.abs(F.xxhash64(*SITE)).alias("location_key"), *SITE)


def build_date_dimension(events: DataFrame) -> DataFrame:
    """Build one row per distinct UTC event date. ``day_of_week`` starts at Sunday = 1."""
    dates = events.select(utc_date("timestamp_utc").alias("date")).distinct()
    return dates.withColumns(
        {**calendar_attributes("date"), "day_of_week": F.dayofweek("date")}
    ).select(*DIM_DATE.columns)


def build_source_dimension(events: DataFrame) -> DataFrame:
    """Build one row per distinct source, with a deterministic 31-bit hash key."""
    key = F.abs(F.xxhash64("source") % _SOURCE_KEY_MODULUS).cast("int")
    return (
        events.select("source")
        .dropna()
        .distinct()
        .select(key.alias("source_key"), "source")
    )


def insert_missing_members(
    lake: Lake, spec: TableSpec, members: DataFrame
) -> DataFrame:
    """Insert missing members into a dimension table and return the full dimension."""
    table = lake.table(spec)
    table.insert_new(members)
    return table.read()


def resolve_keys(
    events: DataFrame, locations: DataFrame, dates: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build fact rows by looking up surrogate keys. Events that fail any dimension lookup are dropped."""
    facts = events.withColumn("date", utc_date("timestamp_utc"))
    for dimension, spec in (
        (locations, DIM_LOCATION),
        (dates, DIM_DATE),
        (sources, DIM_SOURCE),
    ):
        facts = lookup_join(facts, dimension, spec.key, spread_by="event_id")
    return facts.select(*FACT.columns)


def _check_key_collisions(lake: Lake, spec: TableSpec, members: DataFrame) -> None:
    """Raise ``DataQualityError`` if new or existing members share a hash key, which would double-count facts."""
    key = next(iter(spec.columns))
    all_members = (
        lake.table(spec).read().unionByName(members).repartition(key).distinct()
    )
    if collision := find_duplicate_keys(all_members, [key]).first():
        names = sorted(
            str(row[1:])
            for row in all_members.filter(F.col(key) == collision[0]).take(2)
        )
        raise DataQualityError(
            spec.name, [f"{' and '.join(names)} share the {key} {collision[0]}"]
        )


def load_star(lake: Lake, events: DataFrame) -> None:
    """Load Silver events into the star schema, writing dimensions first to preserve referential integrity.

    Nothing is written if location keys or source keys collide.
    """
    day = floor_timestamp("timestamp_utc", DAY).alias("timestamp_utc")
    with cached(events.groupBy(*SITE, "source", day).count()) as daily_counts:
        event_count = daily_counts.agg(F.sum("count")).first()[0]
        if not event_count:
            return
        run_concurrently(
            lake.spark,
            lambda: _check_key_collisions(
                lake, DIM_LOCATION, build_location_dimension(daily_counts)
            ),
            lambda: _check_key_collisions(
                lake, DIM_SOURCE, build_source_dimension(daily_counts)
            ),
        )
        locations, dates, sources = run_concurrently(
            lake.spark,
            lambda: insert_missing_members(
                lake, DIM_LOCATION, build_location_dimension(daily_counts)
            ),
            lambda: insert_missing_members(
                lake, DIM_DATE, build_date_dimension(daily_counts)
            ),
            lambda: insert_missing_members(
                lake, DIM_SOURCE, build_source_dimension(daily_counts)
            ),
        )
    lake.table(FACT).insert_new(
        resolve_keys(events, locations, dates, sources), event_count
    )
    log.info("Gold: %d events offered to the star", event_count)


def read_star_readings(
    lake: Lake, facts: DataFrame | None = None, locations: DataFrame | None = None
) -> DataFrame:
    """Join facts to the location and source dimensions, returning readings that any report accepts.

    Pass ``facts`` or ``locations`` to use a subset instead of the full table.
    """
    readings = lake.table(FACT).read() if facts is None else facts
    locations = lake.table(DIM_LOCATION).read() if locations is None else locations
    for dimension, join_key in (
        (locations, "location_key"),
        (lake.table(DIM_SOURCE).read(), "source_key"),
    ):
        readings = lookup_join(readings, dimension, [join_key], spread_by="event_id")
    return readings.select(*FACT.columns, *SITE, "source")


# Query entry points that read from an input directory


def aqi_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension from all events and return it."""
    return insert_missing_members(
        Lake.scratch(spark),
        DIM_LOCATION,
        build_location_dimension(load_events(spark, data_dir)),
    )


def aqi_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from all events and return it."""
    return insert_missing_members(
        Lake.scratch(spark),
        DIM_DATE,
        build_date_dimension(load_events(spark, data_dir)),
    )


def aqi_source_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source dimension from all events and return it."""
    return insert_missing_members(
        Lake.scratch(spark),
        DIM_SOURCE,
        build_source_dimension(load_events(spark, data_dir)),
    )
