"""Tests for persistence, validation and idempotency in the weather jobs."""

import json
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from skyledger.errors import DataQualityError
from skyledger.plans.weather import tables
from skyledger.plans.weather.catalog import apply_location_edits, get_violated_rules
from skyledger.plans.weather.coverage import Archive, Backfill, plan_requests
from skyledger.plans.weather.daily import run_daily, weather_incremental_daily_run
from skyledger.sources.catalog_csv import write_catalog_csv
from skyledger.streaming.weather_realtime import run_realtime
from tests.builders import (
    at,
    wall_clock_time,
    make_document,
    make_fact,
    make_hourly_body,
    make_input_df,
    location,
    manifest,
    make_response,
    write_tables,
)
from tests.comparing import collect_sorted_rows

RUN_DATE = date(2026, 9, 4)


@pytest.fixture
def catalog(spark):
    return make_input_df(
        spark, "locations", [location(1, city=" Álder"), location(2, batch_id=2)]
    )


def make_archive(spark, *documents: dict) -> Archive:
    manifests = [
        manifest(row["location_id"], data_year=row["data_year"]) for row in documents
    ]
    return Archive(
        make_input_df(spark, "weather_archive", documents),
        make_input_df(spark, "weather_manifests", manifests),
    )


def make_temperature_body(temps_by_hour: dict[int, float | None]) -> str:
    return make_hourly_body(
        list(temps_by_hour), temperature_2m=list(temps_by_hour.values())
    )


def read_stored_facts(lake) -> list[tuple]:
    return collect_sorted_rows(
        lake.table(tables.FACT).read(),
        "location_id",
        "local_time",
        "data_granularity",
        "temperature_2m",
    )


def test_catalog_validation_reports_duplicate_ids_before_nulls(spark, catalog):
    def get_violations(*rows):
        return get_violated_rules(make_input_df(spark, "locations", rows))

    assert get_violated_rules(catalog) == []
    assert get_violations(location(None), location(None)) == ["null_value"]
    assert get_violations(location(2, city=None), location(1), location(1)) == [
        "duplicate_id",
        "null_value",
    ]


def test_location_edits_are_idempotent_and_invalid_rows_are_rejected(spark, lake):
    rows = [
        location(1),
        location(2),
        location(2),
        location(3, state=None),
        location(4, city="x" * 151),
    ]
    edits_df = make_input_df(
        spark,
        "location_edits",
        [{"line_id": line_id, **row} for line_id, row in enumerate(rows)],
    )
    assert collect_sorted_rows(
        apply_location_edits(lake, edits_df), "location_id", "outcome"
    ) == [(1, "inserted")]
    (report_path,) = Path(lake.root, "reports/rejected_locations").iterdir()
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            spark.read.parquet(str(report_path)), "line_id", "reason"
        )
    ]
    assert reasons == ["duplicate_id", "duplicate_id", "null_value", "text_too_long"]
    assert collect_sorted_rows(
        apply_location_edits(lake, edits_df), "location_id", "outcome"
    ) == [(1, "unchanged")]


def test_requests_resume_after_watermark_and_split_at_year_boundary(
    spark, lake, catalog
):
    archive = make_archive(spark, make_document(1, make_hourly_body([13])))

    def plan_date_ranges(run_date):
        requests_df = plan_requests(
            lake,
            catalog,
            archive,
            run_date,
            Backfill(first_year=2026),
            location_ids=[1],
        )
        return collect_sorted_rows(requests_df, "data_year", "start_date", "end_date")

    assert plan_date_ranges(date(2026, 9, 2)) == []
    assert plan_date_ranges(date(2026, 9, 4)) == [
        (2026, date(2026, 9, 2), date(2026, 9, 3))
    ]
    assert plan_date_ranges(date(2027, 1, 3)) == [
        (2026, date(2026, 9, 2), date(2026, 12, 31)),
        (2027, date(2027, 1, 1), date(2027, 1, 2)),
    ]


def test_replanning_overwrites_only_selected_locations_even_with_empty_plan(
    spark, lake, catalog
):
    def plan_and_read_requests(last_hour: int, location_ids=None) -> list[tuple]:
        archive = make_archive(
            spark,
            *(
                make_document(location_id, make_hourly_body([last_hour]))
                for location_id in (1, 2)
            )
        )
        plan_requests(
            lake, catalog, archive, RUN_DATE, Backfill(first_year=2026), location_ids
        )
        return collect_sorted_rows(lake.table(tables.REQUESTS).read(), "location_id")

    assert plan_and_read_requests(last_hour=0) == [(1,), (2,)]
    assert plan_and_read_requests(last_hour=60, location_ids=[1]) == [(2,)]
    assert plan_and_read_requests(last_hour=60) == []


EXPECTED_DAILY_FACTS = [
    (1, wall_clock_time(0), "historical", None),
    (1, wall_clock_time(1), "historical", 20),
    (2, wall_clock_time(5), "historical", 6),
]


def test_incremental_run_processes_only_new_responses_and_matches_full_run(
    spark, tmp_path
):
    # Location 1's refreshed year lacks hour 24, so it falls back to the 2025 document. Location 2 gains one hour per run.
    archived_documents = [
        make_document(1, make_temperature_body({24: 5}), 2025),
        make_document(1, make_temperature_body({24: 9})),
    ]
    archived_documents.append(make_document(3, make_temperature_body({0: 3})))
    responses = [
        make_response(1, 2, make_temperature_body({0: 10})),
        make_response(2, 2, make_temperature_body({0: 99, 1: 20}), fetched_at=at(72)),
        make_response(
            3, 1, make_hourly_body(list(range(24))), "full", fetched_at=at(72)
        ),
    ]
    input_dir = write_tables(
        tmp_path,
        locations=[location(1), location(2), location(3)],
        weather_archive=archived_documents,
        weather_manifests=[
            manifest(row["location_id"], data_year=row["data_year"])
            for row in archived_documents
        ],
        weather_responses=responses,
        weather_facts=[make_fact(1, 1, wall_clock_time(0), "realtime")],
    )
    assert collect_sorted_rows(
        weather_incremental_daily_run(spark, input_dir, RUN_DATE)
    ) == [
        (1, 20260901, 24, 23, 24, 1, 20, 1),
        (1, 20260902, 1, 0, 0, 0, 5, 1),
        (2, 20260901, 2, 1, 2, 0, 15, 1),
        (3, 20260901, 1, 0, 0, 0, 3, 1),
    ]


def test_invalid_catalog_fails_daily_run_before_any_write(
    spark, lake, catalog, tmp_path
):
    write_catalog_csv(catalog.union(catalog), tmp_path / "catalog")
    with pytest.raises(DataQualityError, match="duplicate_id"):
        run_daily(
            lake,
            str(tmp_path / "catalog"),
            make_input_df(spark, "weather_responses", []),
            RUN_DATE,
        )
    assert not Path(lake.root).exists()
