"""A small edge-case input dataset for tests. All rows, including the malformed JSON, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tests.builders import (
    air_now,
    at,
    wall_clock_time,
    make_document,
    make_event,
    make_fact,
    make_hourly_body,
    location,
    manifest,
    message,
    payload,
    make_response,
    site,
    make_snapshot,
    weather_now,
)

LARGE_ID = 2**40 + 7

# Daylight saving time starts on this date in the test session's time zone: clocks skip from 02:00 to 03:00.
DST_START_DATE = datetime(2026, 3, 8)


def _malformed_json_variants(text: str) -> list[str]:
    """Return strings that are not a single valid JSON object or array, though some have a valid prefix."""
    return [
        "",
        " ",
        "null",
        "5",
        "heartbeat",
        text[:-1],
        text[:40],
        text + " x",
        text + text,
        f"{text},{text}",
        text + "]",
        text.replace('"', "'"),
    ]


def _locations() -> list[dict]:
    return [
        location(1, city="  São  \tPaulo ", state="Vále", timezone="America/New_York"),
        location(2, city="ﬁord Łódź", state=" Vale", timezone="Asia/Kathmandu"),
        location(
            3,
            city="मुंबई",
            district='Old, "New" \\ Town',
            timezone="Nowhere/Land",
            batch_id=2,
        ),
        location(4, latitude=10.0, longitude=21.0, district="", batch_id=3),
        location(
            5, latitude=-0.0004, longitude=179.9, city="x" * 150 + " ", batch_id=3
        ),
        location(
            6, latitude=-0.5, longitude=-179.95, district="two\nlines", batch_id=3
        ),
        *(location(location_id, batch_id=4) for location_id in (7, 8, 9, 10, 11)),
        location(LARGE_ID, latitude=7.0, longitude=1e-7, batch_id=LARGE_ID),
    ]


def _location_edits() -> list[dict]:
    edits = [
        location(1, city="Sao Paulo", timezone="America/New_York"),
        location(2, latitude=11.0),
        location(3, city=None, longitude=math.nan),
        location(4),
        location(4),
        location(None),
        location(None, state=None),
        location(20, district="  ", state=""),
        location(21, city="y" * 150 + "   ", district='a "b", c\\'),
        location(22, country="z" * 101),
        location(23, city="ﬁ" * 76),
        location(LARGE_ID + 1, district="two\nlines"),
    ]
    return [{"line_id": 10 * i, **edit} for i, edit in enumerate(edits)]


def _archive() -> list[dict]:
    times = [
        2,
        0,
        1,
        1,
        None,
        "",
        "pending",
        "2026-02-30T00:00",
        "2026-09-01T24:00",
        "2026-09-01 05:00",
        3,
        30,
    ]
    rain = [None, "x", -1, 7, 0, 0, 0, 0, 0, 0, "1000", 1000.1]
    temperature = ["21.5", "NaN", True, 9, 0, 0, 0, 0, 0, 0, {"a": 1}, 1e-5]
    edge_case_body = make_hourly_body(
        times,
        rain=rain,
        precipitation=rain,
        temperature_2m=temperature,
        weather_code=[61.9] * 12,
    )
    full_year_times = [
        (datetime(2021, 1, 1) + timedelta(hours=hour)).isoformat(timespec="minutes")
        for hour in range(8760)
    ]
    invalid_bodies = [
        *_malformed_json_variants(make_hourly_body([0])),
        f"[{make_hourly_body([0])}]",
        '{"error": true}',
        '{"hourly": 5}',
        '{"hourly": {"time": "soon"}}',
        make_hourly_body([]),
        make_hourly_body([0, 1], rain=None),
        make_hourly_body([0, 1], rain={"a": [1, 2]}),
    ]
    return [
        make_document(1, edge_case_body),
        make_document(
            1, make_hourly_body([0, "2026-03-08T02:00"], temperature_2m=[-5, -6]), 2025
        ),
        make_document(2, make_hourly_body([0, 1, None, "", 14 * 24 + 5])),
        make_document(2, make_hourly_body(full_year_times), 2021),
        make_document(3, make_hourly_body([0, 1], snowfall=[0])),
        make_document(4, make_hourly_body([0, 1])),
        make_document(5, make_hourly_body(["junk", None])),
        make_document(7, make_hourly_body(["2025-12-30T04:00", "2025-12-30T05:00"])),
        make_document(8, make_hourly_body([0, 1])),
        make_document(99, make_hourly_body([0, 1])),
        make_document(LARGE_ID, make_hourly_body([5, 4], soil=[1])),
        *(make_document(100 + i, body) for i, body in enumerate(invalid_bodies)),
    ]


def _manifests() -> list[dict]:
    location_ids = [
        row["location_id"]
        for row in _archive()
        if row["data_year"] == 2026 and row["location_id"] != 4
    ]
    return [
        *(manifest(location_id, city=" Thāne  East") for location_id in location_ids),
        manifest(1, data_year=2025),
        manifest(2, 8760, 2021),
        manifest(6),
    ]


def _responses() -> list[dict]:
    def make_full_day_body(temperature: float) -> str:
        return make_hourly_body(list(range(24)), temperature_2m=[temperature] * 24)

    response_args = [
        (
            1,
            make_hourly_body(
                [1, 40, 40, "pending", "zzz"], temperature_2m=[99, "3.5", 4, 5, "n/a"]
            ),
            "incremental",
        ),
        (1, make_hourly_body([40, 41], temperature_2m=[98, None]), "incremental"),
        (2, make_hourly_body([50]), "incremental"),
        (2, make_full_day_body(1), "full"),
        (2, make_full_day_body(2), "full"),
        (2, make_hourly_body([0, 60]), "top-up"),
        (3, make_hourly_body([7]), "incremental"),
        (4, make_hourly_body([70]), "incremental"),
        (4, make_full_day_body(3), "full"),
        (4, make_hourly_body([1], rain=[]), "full"),
        (6, make_hourly_body([None, None]), "incremental"),
        (8, make_hourly_body(["junk"] * 24), "full"),
        (9, make_hourly_body([1], rain=[]), "incremental"),
        (9, '{"error": true}', "incremental"),
        (9, None, "incremental"),
        (99, None, "incremental"),
        *(
            (10, body, "incremental")
            for body in _malformed_json_variants(make_hourly_body([0]))
        ),
    ]
    return [make_response(LARGE_ID + i, *args) for i, args in enumerate(response_args)]


def _snapshots(make_reading, edge_case_values: dict) -> list[dict]:
    """Build edge-case snapshots for batch 1 (two locations) and batch 2 (one location)."""
    reading_pair = [make_reading(), make_reading()]
    bodies = [
        reading_pair,
        reading_pair,
        [make_reading(**edge_case_values), make_reading(time="2026-09-01T00:15")],
        [5, make_reading(time="2026-03-08T02:30")],
        [None, {"current": "soon"}],
        [make_reading(time=None), make_reading(time="pending")],
        [make_reading()],
        [make_reading()] * 3,
        [],
        {"error": True},
        None,
        *_malformed_json_variants(json.dumps(reading_pair)),
    ]
    single_location_bodies = [
        make_reading(),
        [make_reading()],
        {"error": True},
        *_malformed_json_variants(json.dumps(make_reading())),
    ]
    return [
        *(
            make_snapshot(i, body, 1, at(i // 2, microseconds=i // 4))
            for i, body in enumerate(bodies)
        ),
        *(
            make_snapshot(100 + i, body, 2, at(-1))
            for i, body in enumerate(single_location_bodies)
        ),
        make_snapshot(200, [], 77),
        make_snapshot(201, reading_pair, 77),
        make_snapshot(
            LARGE_ID,
            [make_reading(time="2026-09-01T01:00"), {}],
            1,
            DST_START_DATE.replace(hour=2, tzinfo=UTC),
        ),
    ]


def _facts() -> list[dict]:
    rng = random.Random(5)
    times_by_location = {
        1: [wall_clock_time(hour) for hour in range(14 * 24) if hour % 50 > hour // 50]
        + [DST_START_DATE + timedelta(hours=hour) for hour in (0, 1, 2, 4)],
        2: [wall_clock_time(quarter / 4) for quarter in range(200)]
        + [wall_clock_time(60, seconds=1), datetime(2021, 1, 3, 23, 45)],
        6: [
            datetime(1969, 12, 31, 22) + timedelta(hours=hour)
            for hour in (0, 1, 2, 9, 17)
        ],
        77: [wall_clock_time(0)],
    }
    rows = []
    for location_id, times in times_by_location.items():
        for time in times:
            measures = {
                "temperature_2m": rng.choice(
                    [None, 35.0, 60.0, *(round(rng.gauss(22, 3), 1) for _ in range(20))]
                ),
                "precipitation": rng.choice([None, -1.0, 0.0, 0.3, 2.0, 4.5]),
                "relative_humidity_2m": rng.randrange(30, 90),
                "wind_speed_10m": rng.choice([None, 3.0, 8.5, 12.0, 20.0]),
                "wind_direction_10m": rng.choice(
                    [None, -1.0, 0.0, 22.5, 200.0, 337.5, 360.0, 361.0]
                ),
                "wind_gusts_10m": rng.choice([None, 30.0, 55.0]),
            }
            label = "realtime" if location_id == 2 else "historical"
            rows.append(
                make_fact(LARGE_ID + len(rows), location_id, time, label, **measures)
            )
    null_measures = dict.fromkeys(("temperature_2m", "precipitation", "wind_gusts_10m"))
    return [
        *rows,
        make_fact(1, 3, wall_clock_time(0), wind_direction_10m=90.0, **null_measures),
        make_fact(2, 3, wall_clock_time(1), wind_direction_10m=270.0, **null_measures),
    ]


def _events() -> list[dict]:
    rng = random.Random(3)
    site_variants = [
        {"city": "Alder"},
        {"city": "Alder", "longitude": 22.0},
        {"city": "alder ", "longitude": 23.0},
        {"city": "", "source": ""},
    ]
    random_events = [
        make_event(
            1000 + i,
            at(minutes=5 * rng.randrange(1200)),
            us_aqi=rng.choice(
                [0.0, 50.0, 50.5, 100.0, 120.0, 150.0, 150.5, 200.0, 300.0, 301.0]
            ),
            pm2_5=rng.choice([900.0, *(round(rng.gauss(40, 5), 1) for _ in range(30))]),
            api_timestamp_utc=rng.choice([None, at(0), at(50)]),
            ingestion_timestamp=at(rng.randrange(200)),
            **rng.choice(site_variants),
        )
        for i in range(400)
    ]
    antimeridian_events = [
        make_event(
            2000 + step,
            city=f"Isle {step}",
            latitude=0.0,
            longitude=(359.0 + 0.44 * step) % 360 - 180,
            us_aqi=180.0,
        )
        for step in (0, 1, 2, 3, 4, 6)
    ]
    fields = (
        "event_id",
        "city",
        "latitude",
        "longitude",
        "source",
        "us_aqi",
        "pm2_5",
        "pm10",
        "ozone",
    )
    return [
        *random_events,
        *random_events[:20],
        *antimeridian_events,
        *(make_event(i, **{name: None}) for i, name in enumerate(fields)),
        *(
            make_event(20 + i, **{name: math.nan})
            for i, name in enumerate(("latitude", *fields[5:]))
        ),
        make_event(30, None, **dict.fromkeys(fields)),
        make_event(31, None),
        make_event(40, event_id="broken first", pm10=-0.1),
        make_event(41, at(1), event_id="broken first"),
        make_event(42, at(30), event_id="broken first", us_aqi=400.0),
        make_event(50, event_id="unplaced first", latitude=None, source="only here"),
        make_event(51, event_id="unplaced first"),
        make_event(60, event_id="same", ozone=math.nan),
        make_event(61, event_id="same", ozone=math.nan),
        make_event(62, event_id="null or nan", ozone=math.nan),
        make_event(63, event_id="null or nan", ozone=None),
        *(
            make_event(70 + step, at(2 * step, microseconds=step // 2), city="Gap")
            for step in range(3)
        ),
        *(
            make_event(
                80 + hour, DST_START_DATE.replace(hour=hour, minute=30, tzinfo=UTC)
            )
            for hour in (2, 6, 7, 11)
        ),
        make_event(LARGE_ID, at(99, minutes=55), event_id="\U0001f600"),
        make_event(LARGE_ID + 1, at(99, minutes=55), event_id="～"),
    ]


def _messages() -> list[dict]:
    times = [
        "2026-09-01T00:00:00Z",
        "2026-09-01T05:30:00.123+05:30",
        "2026-09-01T00:00:00",
        "2026-02-30T00:00:00Z",
        "2026-09-01T24:00:00Z",
        "2026-09-01",
        "now",
        "",
        None,
    ]
    bodies = [
        payload("m1", pm10=-1),
        payload("m1", us_aqi=77),
        payload("m1", us_aqi=88),
        payload("e1000", us_aqi=1),
        payload("m2", at(-24), city=" Łódź ", source=None),
        payload("m3", at(-24, microseconds=-1), extra={"us_aqi": 5}),
        *(
            payload(f"ozone {value}", ozone=value)
            for value in ("n/a", "NaN", "1.5", True, [1], {"a": 1})
        ),
        *(
            payload(f"t{i}", timestamp_utc=text, api_timestamp_utc=text)
            for i, text in enumerate(times)
        ),
        f" {payload('padded')}\n",
        f"[{payload('listed')}]",
        "{}",
        None,
        payload("bytes").encode().replace(b"Alder", b"Al\xffer"),
        *_malformed_json_variants(payload("broken")),
    ]
    alert_threshold_messages = [
        message(500 + i, payload(f"q{i}") if i else None, at(3)) for i in range(20)
    ]
    return [
        *(message(i, body) for i, body in enumerate(bodies)),
        *alert_threshold_messages,
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    weather_edge_cases = {
        "temperature_2m": "20",
        "rain": None,
        "weather_code": -3.9,
        "cloud_cover": 140,
        "snowfall": [1],
    }
    return {
        "locations": _locations(),
        "location_edits": _location_edits(),
        "weather_archive": _archive(),
        "weather_manifests": _manifests(),
        "weather_responses": _responses(),
        "weather_snapshots": _snapshots(weather_now, weather_edge_cases),
        "weather_facts": _facts(),
        "aqi_cities": [
            site(LARGE_ID, city='Old, "New"'),
            site(2, latitude=0.0, longitude=-179.99),
            site(3, latitude=-80.0, batch_id=2),
        ],
        "aqi_snapshots": _snapshots(air_now, {"pm10": -4, "ozone": "7"}),
        "aqi_messages": _messages(),
        "aqi_events": _events(),
    }
