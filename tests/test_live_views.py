"""Test that streaming views match batch results across micro-batch splits, late data and restarts."""

import random
from pathlib import Path

import pytest

from skyledger.sources.inputs import read_input, stream_input
from skyledger.streaming import (
    air_alerts,
    air_alerts_sql,
    air_views,
    air_views_sql,
    feed_join,
    feed_join_sql,
)
from skyledger.streaming.air_layers import run_live_events
from skyledger.streaming.weather_realtime import run_snapshot_landing
from tests.awkward_data import build_edge_case_tables
from tests.builders import at, make_event, make_df, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows

VIEWS = {
    "trend": (
        air_views.run_window_trend,
        air_views.WINDOW_TREND,
        air_views.window_trend,
        air_views_sql.WINDOW_TREND,
    ),
    "board": (
        air_views.run_live_board,
        air_views.LIVE_BOARD,
        air_views.live_board,
        air_views_sql.LIVE_BOARD,
    ),
    "sessions": (
        air_views.run_feed_sessions,
        air_views.FEED_SESSIONS,
        air_views.feed_sessions,
        air_views_sql.FEED_SESSIONS,
    ),
    "alerts": (
        air_alerts.run_alerts,
        air_alerts.ALERTS,
        air_alerts.current_alerts,
        air_alerts_sql.ALERTS,
    ),
}


def split_into_batches(table_name: str, order_col: str) -> list[list[dict]]:
    """Split an edge-case table into three batches by arrival order. Event times are out of order."""
    rows = sorted(build_edge_case_tables()[table_name], key=lambda row: row[order_col])
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(
        tmp_path / "in", locations=build_edge_case_tables()["locations"]
    )


@pytest.fixture
def deliver(spark, lake, folder):
    def ingest_to_silver(events: list[dict]) -> None:
        write_tables(folder, aqi_events=events)
        run_live_events(lake, stream_input(spark, folder, "aqi_events"))

    return ingest_to_silver


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_batch_sql_after_late_data_and_replay(
    lake, folder, deliver, stop_after_writing, view
):
    run_view, table_spec, read_view, expected_sql = VIEWS[view]
    first_batch, second_batch, third_batch = split_into_batches(
        "aqi_events", "arrival_id"
    )
    deliver(first_batch)
    run_view(lake, max_files=4)
    deliver(second_batch)
    with stop_after_writing(table_spec):
        run_view(lake)
    deliver(third_batch)
    run_view(lake)
    assert_matches_sql(read_view(lake), expected_sql, folder)


def test_alerts_from_daily_segments_match_reference_state_machine(spark):
    rng = random.Random(8)
    profiles = {
        "busy": ([100, 150, 151], 40),
        "steady": ([90, 200, *[120] * 200], 9000),
        "smoggy": ([101, 300], 9000),
    }
    readings = sorted(
        (
            city,
            at(minutes=rng.randrange(span_minutes)),
            f"{city}{i}",
            rng.choice(aqi_values),
        )
        for city, (aqi_values, span_minutes) in profiles.items()
        for i in range(900)
    )
    expected_alerts, open_alerts = [], {}
    for city, time, event_id, us_aqi in readings:
        if city not in open_alerts and us_aqi > 150:
            open_alerts[city] = {
                "city": city,
                "by": event_id,
                "from": time,
                "to": None,
                "readings": 0,
                "peak": 0.0,
            }
            expected_alerts.append(open_alerts[city])
        if city in open_alerts and us_aqi <= 100:
            open_alerts.pop(city)["to"] = time
        if alert := open_alerts.get(city):
            alert.update(
                readings=alert["readings"] + 1, peak=max(alert["peak"], float(us_aqi))
            )

    readings_df = make_df(
        spark,
        "city string, timestamp_utc timestamp, event_id string, us_aqi double",
        readings,
    )
    alerts_df = air_alerts.build_alerts(air_alerts.build_daily_segments(readings_df))
    assert_same_rows(
        collect_sorted_rows(alerts_df),
        [tuple(alert.values()) for alert in expected_alerts],
    )


def test_late_readings_backdate_and_split_open_alert(lake, deliver):
    def ingest_and_get_alerts(*readings):
        deliver(
            [make_event(hour, at(hour), us_aqi=us_aqi) for hour, us_aqi in readings]
        )
        air_alerts.run_alerts(lake)
        return collect_sorted_rows(
            air_alerts.current_alerts(lake),
            "raised_at",
            "cleared_at",
            "readings",
            "peak_aqi",
        )

    assert ingest_and_get_alerts((1, 150), (2, 151), (4, 101), (5, 190)) == [
        (at(2), None, 3, 190)
    ]
    assert ingest_and_get_alerts((-1, 160)) == [(at(-1), None, 5, 190)]
    assert ingest_and_get_alerts((3, 100), (6, 20)) == [
        (at(-1), at(3), 3, 160),
        (at(5), at(6), 1, 190),
    ]
    assert collect_sorted_rows(
        lake.table(air_alerts.ALERTS).read().filter("withdrawn"), "raised_at"
    ) == [(at(2),)]


def test_old_alert_partitions_are_read_only_when_affected_by_late_data(lake, deliver):
    def process_batch(*readings):
        deliver(
            [make_event(hour, at(hour), us_aqi=us_aqi) for hour, us_aqi in readings]
        )
        air_alerts.run_alerts(lake)

    process_batch((0, 200), (30, 50), (50, 200))
    (old_file,) = Path(lake.table(air_alerts.ALERTS).path).glob(
        "*=2026-09-01/*.parquet"
    )
    original_bytes = old_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails the job.
    old_file.write_bytes(bytes(len(original_bytes)))
    process_batch((100, 50))
    old_file.write_bytes(original_bytes)
    process_batch((26, 50))
    alerts = collect_sorted_rows(
        air_alerts.current_alerts(lake), "raised_at", "cleared_at"
    )
    assert alerts == [(at(0), at(26)), (at(50), at(100))]


def test_alert_is_recovered_when_job_stops_after_write(
    lake, deliver, stop_after_writing
):
    deliver([make_event(0, at(0), us_aqi=200), make_event(1, at(1), us_aqi=50)])
    air_alerts.run_alerts(lake)
    deliver([make_event(2, at(2), us_aqi=200)])
    with stop_after_writing(air_alerts.ALERTS):
        air_alerts.run_alerts(lake)
    deliver([make_event(60, at(60), us_aqi=50)])
    air_alerts.run_alerts(lake)
    assert collect_sorted_rows(
        air_alerts.current_alerts(lake), "raised_at", "cleared_at"
    ) == [(at(0), at(1)), (at(2), at(60))]


def test_late_reading_merges_two_sessions(lake, deliver):
    def ingest_and_get_sessions(*hours):
        deliver([make_event(hour, at(hour)) for hour in hours])
        air_views.run_feed_sessions(lake)
        return collect_sorted_rows(
            air_views.feed_sessions(lake), "session_start", "session_end", "readings"
        )

    assert ingest_and_get_sessions(0, 4) == [(at(0), at(0), 1), (at(4), at(4), 1)]
    assert ingest_and_get_sessions(2) == [(at(0), at(4), 3)]


def test_batch_does_not_read_or_rewrite_old_sessions_and_segments(lake, deliver):
    def process_batch(*readings):
        deliver(
            [make_event(hour, at(hour), us_aqi=us_aqi) for hour, us_aqi in readings]
        )
        air_views.run_feed_sessions(lake)
        air_alerts.run_alerts(lake)

    def list_first_day_files(spec) -> list[Path]:
        return list(Path(lake.table(spec).path).glob("*=2026-09-01/*.parquet"))

    process_batch((0, 200), (1, 50), (50, 200))
    old_alert_files = list_first_day_files(air_alerts.ALERTS)
    # Corrupt these files so that any attempt to read them fails the job.
    for file in (
        *list_first_day_files(air_views.FEED_SESSIONS),
        *list_first_day_files(air_alerts.ALERT_SEGMENTS),
    ):
        file.write_bytes(b"unreadable")
    process_batch((100, 120), (101, 20))
    assert list_first_day_files(air_alerts.ALERTS) == old_alert_files
    alerts = collect_sorted_rows(
        air_alerts.current_alerts(lake), "raised_at", "cleared_at", "readings"
    )
    assert alerts == [(at(0), at(1), 1), (at(50), at(101), 2)]


def test_message_quality_does_not_double_count_on_replay(
    spark, lake, folder, stop_after_writing
):
    for batch in split_into_batches("aqi_messages", "message_id"):
        write_tables(folder, aqi_messages=batch)
    message_stream = stream_input(spark, folder, "aqi_messages", max_files=2)
    with stop_after_writing(air_views.MESSAGE_QUALITY):
        air_views.run_message_quality(lake, message_stream)
    air_views.run_message_quality(lake, message_stream)
    assert_matches_sql(
        lake.table(air_views.MESSAGE_QUALITY).read(),
        air_views_sql.MESSAGE_QUALITY,
        folder,
    )


def test_feed_join_is_independent_of_arrival_order(
    spark, lake, folder, deliver, stop_after_writing
):
    def ingest_snapshots(snapshots):
        write_tables(folder, weather_snapshots=snapshots)
        catalog_df = read_input(spark, folder, "locations")
        run_snapshot_landing(
            lake, stream_input(spark, folder, "weather_snapshots"), catalog_df
        )

    first_batch, second_batch, third_batch = split_into_batches(
        "aqi_events", "arrival_id"
    )
    snapshots = build_edge_case_tables()["weather_snapshots"]
    deliver(first_batch)
    ingest_snapshots(snapshots[::2])
    with stop_after_writing(feed_join.FEED_PAIRS):
        feed_join.run_feed_join(lake)
    deliver(second_batch + third_batch)
    feed_join.run_feed_join(lake)
    ingest_snapshots(snapshots[1::2])
    feed_join.run_feed_join(lake)
    assert_matches_sql(
        lake.table(feed_join.FEED_PAIRS).read(), feed_join_sql.FEED_PAIRS, folder
    )
