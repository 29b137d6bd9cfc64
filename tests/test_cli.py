"""End-to-end tests for CLI commands, invoked as a scheduler would run them."""

import pytest

from skyledger.cli import discover_queries, main
from skyledger.plans.weather.tables import FACT
from skyledger.streaming import air_alerts, air_views, feed_join
from tests.builders import (
    air_now,
    at,
    message,
    payload,
    site,
    make_snapshot,
    weather_now,
    write_tables,
)
from tests.comparing import collect_sorted_rows

CATALOG = "location_id,city,district,state,country,latitude,longitude,timezone\n1,Alder,North,Vale,Testland,10,21,UTC\n"


@pytest.fixture
def run(lake, capsys):
    def run_command(command: str, *options) -> str:
        main([command, "--lake", lake.root, *map(str, options)])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_resumed_feed_can_overwrite_earlier_polls_with_higher_ids(run, lake, tmp_path):
    catalog_path = tmp_path / "places.csv"
    catalog_path.write_text(CATALOG)
    input_dir = write_tables(
        tmp_path / "in",
        weather_snapshots=[make_snapshot(9, weather_now(temperature_2m=31))],
    )
    run("weather-live", "--catalog", catalog_path, "--input", input_dir)
    write_tables(
        input_dir,
        weather_snapshots=[
            make_snapshot(1, weather_now(temperature_2m=7), polled_at=at(1))
        ],
    )
    run(
        "weather-live",
        "--catalog",
        catalog_path,
        "--input",
        input_dir,
        "--rivals-from",
        "2026-09-01T01:00",
    )
    assert collect_sorted_rows(lake.table(FACT).read(), "temperature_2m") == [(7,)]


def test_air_quality_pipeline_end_to_end(run, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        aqi_cities=[site(1)],
        aqi_snapshots=[make_snapshot(1, air_now(us_aqi=180))],
    )
    assert "|gold.dim_source|source_key|int|0|" in run("air-setup")
    run("air-publish", "--input", input_dir)
    assert "|Alder|1|180.0|" in run("air-flow")
    write_tables(input_dir, aqi_snapshots=[make_snapshot(2, air_now(us_aqi=180))])
    run("air-publish", "--input", input_dir)
    for command in ("air-bronze", "air-refine", "air-live", "air-quality", "air-feed"):
        run(command)
    assert "arrival_id:long" in run("air-preview")
    assert "|duplicate|1|" in run("air-quarantine")
    run(
        "air-replay",
        "--input",
        write_tables(input_dir, aqi_messages=[message(1, payload("old", at(-900)))]),
    )
    validation_output = run("air-validate")
    assert (
        "|Bronze|2|" in validation_output
        and "|Silver|2|" in validation_output
        and "|GoldFact|1|" in validation_output
    )


def test_reading_four_days_late_appears_in_all_live_views_and_can_be_backfilled(
    run, lake, tmp_path
):
    catalog_path = tmp_path / "places.csv"
    catalog_path.write_text(CATALOG)
    input_dir = write_tables(
        tmp_path / "in", weather_snapshots=[make_snapshot(1, weather_now())]
    )
    run("weather-live", "--catalog", catalog_path, "--input", input_dir)
    for message_id, body in enumerate(
        [payload("new", at(96)), payload("late", us_aqi=300)]
    ):
        write_tables(input_dir, aqi_messages=[message(message_id, body)])
        assert "|Alder|1|10.0|" in run("air-flow", "--messages", input_dir)
    run("air-live")
    assert collect_sorted_rows(
        air_views.live_board(lake), "event_id", "readings", "peak_aqi"
    ) == [("new", 2, 300)]
    assert air_views.window_trend(lake).filter("max_aqi = 300").count() == 4
    assert collect_sorted_rows(air_views.feed_sessions(lake), "avg_aqi") == [
        (10,),
        (300,),
    ]
    assert collect_sorted_rows(air_alerts.current_alerts(lake), "raised_by") == [
        ("late",)
    ]
    assert collect_sorted_rows(lake.table(feed_join.FEED_PAIRS).read(), "event_id") == [
        ("late",)
    ]
    assert "|Alder|20260901|0|1|" in run("air-backfill")
    assert "|2|1|155.0|" in run(
        "air-dashboard", "--panels", "aqi_kpis", "--cities", "Alder"
    )


def test_invalid_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="no location catalogue"):
        run("weather-plan", "--catalog", tmp_path / "absent.csv")


def test_query_command_writes_full_result(spark, awkward_dir, tmp_path):
    assert {
        "aqi_city_summary",
        "location_catalog_check",
        "weather_realtime_stream",
    } <= set(discover_queries())
    main(
        [
            "query",
            "aqi_null_audit",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 15
