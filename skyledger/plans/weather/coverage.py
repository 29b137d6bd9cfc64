"""Check the hourly archive's coverage and plan the requests needed to complete it through yesterday."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import all_of, first_match, evaluate_once
from skyledger.functions.times import parse_wall_time
from skyledger.operators.reshape import unpivot_groups
from skyledger.plans.weather.documents import (
    document_error_conditions,
    entry_count,
    hours_between,
    with_parsed_body,
)
from skyledger.plans.weather.tables import (
    BACKFILL_CUTOFF,
    DOCUMENT_KEY_COLUMNS,
    REQUESTS,
)
from skyledger.session import cached
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.lake import Lake

DEFAULT_RUN_DATE = date(2026, 9, 16)


@dataclass(frozen=True)
class Backfill:
    """Backfill range from ``first_year`` to ``cutoff``, fetched a year at a time. Later dates load incrementally."""

    first_year: int = 2020
    cutoff: date = BACKFILL_CUTOFF


@dataclass(frozen=True)
class Archive:
    """Raw documents, their manifests and optional precomputed statistics from ``with_document_stats``."""

    documents: DataFrame
    manifests: DataFrame
    inventory: DataFrame | None = None


def load_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Load the archive from an input directory."""
    return Archive(
        *read_inputs(spark, data_dir, "weather_archive", "weather_manifests")
    )


def _manifest_counts(manifests: DataFrame) -> DataFrame:
    return manifests.select(
        *DOCUMENT_KEY_COLUMNS, F.col("record_count").alias("manifest_count")
    )


def _latest_time(times: Column) -> Column:
    """Return the latest timestamp, ignoring empty entries.

    Returns null if any other entry fails to parse, since the maximum would be unreliable.
    """
    parsed = F.transform(F.filter(times, lambda text: text != ""), parse_wall_time)
    return evaluate_once(
        parsed,
        lambda values: F.when(F.forall(values, F.isnotnull), F.array_max(values)),
    )


def with_document_stats(documents: DataFrame) -> DataFrame:
    """Add ``stored_count`` (the number of time entries) and ``latest_time`` to each document."""
    stats = {
        "stored_count": entry_count(),
        "latest_time": _latest_time(F.col("parsed.hourly.time")),
    }
    return with_parsed_body(documents, measures=()).withColumns(stats).drop("parsed")


def _build_inventory(archive: Archive) -> DataFrame:
    """Return ``manifest_count``, ``stored_count`` and ``latest_time`` for each document or manifest."""
    stats = (
        with_document_stats(archive.documents).drop("body")
        if archive.inventory is None
        else archive.inventory
    )
    joined = _manifest_counts(archive.manifests).join(
        stats, DOCUMENT_KEY_COLUMNS, "full"
    )
    return joined.withColumn(
        "latest_time", F.when(F.isnotnull("manifest_count"), F.col("latest_time"))
    )


def get_high_water_marks(archive: Archive) -> DataFrame:
    """Return each document's latest stored hour, or null if it is missing, unparseable or has no manifest."""
    return _build_inventory(archive).select(*DOCUMENT_KEY_COLUMNS, "latest_time")


def _date_in_data_year(month: int, day: int) -> Column:
    return F.make_date("data_year", F.lit(month), F.lit(day))


def _location_years(
    catalog: DataFrame, archive: Archive, backfill: Backfill, last_year: int
) -> DataFrame:
    """Return one row per location and year with its backfill range, archive statistics and completeness flag."""
    year_range = {
        "start_date": _date_in_data_year(1, 1),
        "end_date": F.least(_date_in_data_year(12, 31), F.lit(backfill.cutoff)),
    }
    count_checks = (
        F.equal_null(column, "expected_hours")
        for column in ("manifest_count", "stored_count")
    )
    return (
        catalog.withColumn(
            "data_year",
            F.explode(F.sequence(F.lit(backfill.first_year), F.lit(last_year))),
        )
        .withColumns(year_range)
        .withColumn("expected_hours", hours_between("start_date", "end_date"))
        .join(_build_inventory(archive), DOCUMENT_KEY_COLUMNS, "left")
        .withColumn("is_complete", all_of(count_checks))
    )


def check_partition_completeness(
    catalog: DataFrame, archive: Archive, backfill: Backfill = Backfill()
) -> DataFrame:
    """Check that document and manifest counts match the expected hours for each location and backfill year."""
    return _location_years(catalog, archive, backfill, backfill.cutoff.year).select(
        *DOCUMENT_KEY_COLUMNS,
        "start_date",
        "end_date",
        "expected_hours",
        "manifest_count",
        "stored_count",
        "is_complete"
    )


def find_missing_ranges(
    catalog: DataFrame,
    archive: Archive,
    run_date: date,
    backfill: Backfill = Backfill(),
) -> DataFrame:
    """Return the requests needed to complete the archive through the day before ``run_date``.

    Incomplete years before the cutoff year are refetched in full, as is the cutoff year if it has no high-water
    mark. From the cutoff year on, each year gets an incremental request starting the day after its high-water mark.
    """
    yesterday = run_date - timedelta(days=1)
    year = F.col("data_year")
    cutoff_year = backfill.cutoff.year
    default_start = F.greatest(
        F.lit(backfill.cutoff + timedelta(days=1)), _date_in_data_year(1, 1)
    )
    needs_full_load = F.when(year < cutoff_year, ~F.col("is_complete")).when(
        year == cutoff_year, F.isnull("latest_time")
    )
    requests = {
        "full": {
            "needed": needs_full_load,
            "start_date": F.col("start_date"),
            "end_date": F.col("end_date"),
        },
        "incremental": {
            "needed": year >= cutoff_year,
            "start_date": F.coalesce(F.to_date("latest_time") + 1, default_start),
            "end_date": F.least(_date_in_data_year(12, 31), F.lit(yesterday)),
        },
    }
    return (
        _location_years(catalog, archive, backfill, max(cutoff_year, yesterday.year))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "latitude",
            "longitude",
            "timezone",
            unpivot_groups("request_kind", requests)
        )
        .filter(F.col("needed") & (F.col("start_date") <= F.col("end_date")))
        .withColumns(
            {
                "expected_hours": hours_between("start_date", "end_date"),
                "run_date": F.lit(run_date),
            }
        )
        .select(*REQUESTS.columns)
    )


def plan_requests(
    lake: Lake,
    catalog: DataFrame,
    archive: Archive,
    run_date: date,
    backfill: Backfill = Backfill(),
    location_ids: Collection[int] | None = None,
) -> DataFrame:
    """Write and return a run date's requests for an external fetcher, optionally limited to ``location_ids``.

    Overwrites any requests already planned for that date and those locations, even if the new plan is empty.
    """
    is_selected = (
        F.lit(True)
        if location_ids is None
        else F.col("location_id").isin(*location_ids)
    )
    table = lake.table(REQUESTS)
    requests = find_missing_ranges(
        catalog.filter(is_selected), archive, run_date, backfill
    )
    table.finish_interrupted_swap()
    if table.is_empty():
        table.overwrite_partitions(requests)
    else:
        with cached(
            table.read_range(run_date, run_date)
            .filter(~is_selected)
            .unionByName(requests)
        ) as merged_requests:
            if merged_requests.isEmpty():
                table.clear_partition(run_date)
            else:
                table.overwrite_partitions(merged_requests)
    return table.read_range(run_date, run_date).filter(is_selected).drop("run_date")


def audit_archive(archive: Archive) -> DataFrame:
    """Reconcile documents with manifests. Documents with status 'ok' or 'count_mismatch' are usable in Silver."""
    document_statuses = with_parsed_body(archive.documents).select(
        *DOCUMENT_KEY_COLUMNS,
        entry_count().alias("stored_count"),
        first_match(document_error_conditions(), "ok").alias("own_status")
    )
    mismatch_rules = {
        "no_document": F.isnull("own_status"),
        "no_manifest": F.isnull("manifest_count"),
        "count_mismatch": (F.col("own_status") == "ok")
        & (F.col("manifest_count") != F.col("stored_count")),
    }
    joined = _manifest_counts(archive.manifests).join(
        document_statuses, DOCUMENT_KEY_COLUMNS, "full"
    )
    return joined.withColumn(
        "status", F.coalesce(first_match(mismatch_rules), "own_status")
    ).drop("own_status")


# Queries over an input directory


def weather_partition_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each location-year partition of the archive is complete."""
    return check_partition_completeness(
        read_input(spark, data_dir, "locations"), load_archive(spark, data_dir)
    )


def weather_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-water mark for incremental loading."""
    return get_high_water_marks(load_archive(spark, data_dir))


def weather_missing_ranges(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Plan, store and return the backfill and incremental requests."""
    catalog = read_input(spark, data_dir, "locations")
    return plan_requests(
        Lake.scratch(spark), catalog, load_archive(spark, data_dir), run_date
    )


def weather_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit status of every document and manifest."""
    return audit_archive(load_archive(spark, data_dir))
