"""Tests for air-quality job outputs and recovery after interruption."""

import json
import struct

import pytest
import xxhash

from skyledger.errors import DataQualityError
from skyledger.plans.air import star, tables
from skyledger.plans.air.collector import PublishSummary, publish_snapshots
from skyledger.plans.air.events import (
    load_readings,
    parse_messages,
    filter_fact_eligible,
    build_silver_events,
)
from skyledger.plans.air.layers import (
    aqi_bronze_preview,
    aqi_layer_setup,
    replay_into_silver,
    set_up_layers,
)
from skyledger.plans.air.reports import (
    aqi_kpis,
    category_distribution,
    city_summary,
    latest_readings,
    compute_recent_trend,
)
from skyledger.plans.air.validation import validate_layers
from skyledger.schemas import AIR_EVENT
from skyledger.sources.inputs import read_input, stream_input
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import event_store
from skyledger.streaming.air_layers import run_air_pipeline, run_gold, run_silver
from skyledger.streaming.event_feed import (
    EVENT_FEED,
    aqi_watermark_dedup_stream,
    run_event_feed,
)
from skyledger.streaming.event_feed_sql import VALID_EVENT_IDS
from skyledger.streaming.late_events import backfill_and_report
from skyledger.streaming.silver_log import SILVER_BATCHES
from tests.builders import (
    air_now,
    at,
    make_event,
    make_input_df,
    message,
    payload,
    site,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows


def make_silver_events(spark, *rows):
    return build_silver_events(make_input_df(spark, "aqi_events", rows))


def read_event_ids(lake, spec) -> str:
    return "".join(
        event_id
        for (event_id,) in collect_sorted_rows(lake.table(spec).read(), "event_id")
    )


def signed_hash(*parts: bytes) -> int:
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, seed=digest)
    return digest - 2**64 * (digest >= 2**63)


def test_dimension_keys_are_chained_xxh64_hashes(spark):
    events = make_silver_events(
        spark,
        make_event(1, city="Łódź", latitude=-0.0, source=""),
        make_event(2),
        make_event(3, source="other"),
    )
    for key, city, *coordinates in collect_sorted_rows(
        star.build_location_dimension(events)
    ):
        assert key == abs(
            signed_hash(
                city.encode(),
                *(struct.pack("<d", value + 0.0) for value in coordinates),
            )
        )
    expected = [
        (abs(signed_hash(source.encode())) % 2147483647, source)
        for source in ("", "net", "other")
    ]
    assert collect_sorted_rows(star.build_source_dimension(events)) == sorted(expected)


def test_star_schema_load_is_idempotent_with_null_keys(spark, lake):
    events = make_silver_events(
        spark,
        make_event(1),
        make_event(2, latitude=None),
        make_event(3, at(30), source=None),
    )
    for _ in range(2):
        star.load_star(lake, events)
    assert [lake.table(spec).read().count() for spec in tables.LAYERS[2:]] == [
        1,
        2,
        1,
        1,
    ]


def test_repeated_setup_preserves_rows_and_describes_six_tables(spark, data_dir):
    events = read_input(spark, data_dir, "aqi_events")
    schema_rows = collect_sorted_rows(aqi_layer_setup(spark, data_dir))
    gold_tables = (
        f"gold.{name}"
        for name in ("dim_location", "dim_date", "dim_source", "fact_air_quality")
    )
    expected_counts = {
        "bronze.aqi_events": events.count(),
        "silver.aqi_events": 0,
        **dict.fromkeys(gold_tables, 0),
    }
    assert {table: count for table, _, _, count in schema_rows} == expected_counts
    assert [row[1:3] for row in schema_rows if row[0] == "bronze.aqi_events"] == sorted(
        events.dtypes
    )


def test_setup_registers_catalog_tables_with_comment_and_exact_schema(spark, lake):
    set_up_layers(lake)
    lake.table(tables.BRONZE).append(
        make_input_df(spark, "aqi_events", [make_event(1)])
    )
    for spec in tables.LAYERS:
        table_name = f"{lake.name}_{spec.layer}.{spec.name}"
        assert (
            spark.catalog.getTable(table_name).description
            and dict(spark.table(table_name).dtypes) == spec.columns
        )
    assert spark.table(f"{lake.name}_air_bronze.aqi_events").count() == 1


def test_bronze_preview_returns_ten_unmodified_rows(spark, awkward_dir):
    preview_df = aqi_bronze_preview(spark, awkward_dir)
    source_df = read_input(spark, awkward_dir, "aqi_events")
    assert (
        preview_df.dtypes == source_df.dtypes
        and preview_df.count() == 10
        and preview_df.exceptAll(source_df).isEmpty()
    )


def test_source_key_collision_aborts_load_before_any_write(spark, lake):
    star.load_star(lake, make_silver_events(spark, make_event(1, source="src-281")))
    with pytest.raises(
        DataQualityError, match="src-128095.*src-281.*share the source_key"
    ):
        star.load_star(
            lake,
            make_silver_events(
                spark, make_event(2, at(30), city="Birch", source="src-128095")
            ),
        )
    assert [lake.table(spec).read().count() for spec in tables.LAYERS[2:]] == [
        1,
        1,
        1,
        1,
    ]


def test_parser_rejects_json_injection_into_envelope(spark):
    # The payloads are corrupted on purpose.
    templates = [
        '%s],"x":[1',
        '%s],"closed":true} junk',
        '%s,"x":null',
        '%s},"x":{"y":1',
        '1},"members":{"x":%s',
    ]
    templates += ["%s}}", "%s"]
    messages = make_input_df(
        spark,
        "aqi_messages",
        [message(i, template % payload("a")) for i, template in enumerate(templates)],
    )
    assert collect_sorted_rows(
        parse_messages(messages).dropna(subset="event_id"), "message_id"
    ) == [(len(templates) - 1,)]


def test_collector_publishes_only_complete_readings(spark, lake):
    topic = FolderTopic(lake, "events")
    sites = make_input_df(spark, "aqi_cities", [site(2), site(1, city="Birch")])

    def publish(*results):
        return publish_snapshots(
            make_input_df(spark, "aqi_snapshots", [make_snapshot(1, results)]),
            sites,
            topic,
            "roof",
        )

    assert publish(air_now()) == PublishSummary(events_sent=0, sites_skipped=2)
    assert topic.table.is_empty()
    assert publish(air_now(pm10=-1), air_now(ozone=None)) == PublishSummary(
        events_sent=1, sites_skipped=1
    )
    event = json.loads(topic.table.read().first().payload)
    assert list(event) == list(AIR_EVENT)
    assert (event["city"], event["source"], event["timestamp_ist"]) == (
        "Birch",
        "roof",
        "2026-09-01T05:30:00+05:30",
    )


def test_pipeline_recovers_from_interruption_after_each_write(
    spark, lake, tmp_path, stop_after_writing
):
    payloads = [
        payload("a", us_aqi=10),
        payload("a", us_aqi=90),
        payload("b", us_aqi=30),
        "{cut off",
    ]
    input_dir = write_tables(
        tmp_path / "in",
        aqi_messages=[
            message(*indexed_payload) for indexed_payload in enumerate(payloads)
        ],
    )
    messages = stream_input(spark, input_dir, "aqi_messages")
    for table in (
        tables.BRONZE,
        tables.SILVER,
        SILVER_BATCHES,
        tables.DIM_SOURCE,
        tables.FACT,
    ):
        with stop_after_writing(table):
            run_air_pipeline(lake, messages)
    assert collect_sorted_rows(
        run_air_pipeline(lake, messages), "city", "readings", "avg_aqi"
    ) == [("Alder", 2, 20)]
    bronze_df = (
        lake.table(tables.BRONZE).read().filter("ingestion_timestamp IS NOT NULL")
    )
    assert collect_sorted_rows(bronze_df, "arrival_id") == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT source FROM {lake.name}_air_gold.dim_source")
    ) == [("net",)]


def test_incremental_silver_runs_drop_duplicates_and_events_one_day_late(spark, lake):
    def ingest(*rows, **options):
        lake.table(tables.BRONZE).append(make_input_df(spark, "aqi_events", rows))
        run_silver(lake, **options)
        return read_event_ids(lake, tables.SILVER)

    assert (
        ingest(
            make_event(1, at(96, microseconds=900), event_id="b"),
            make_event(2, at(0), event_id="a"),
        )
        == "ab"
    )
    at_watermark = make_event(3, at(72), event_id="x")
    after_watermark = make_event(4, at(72, microseconds=1), event_id="c")
    assert (
        ingest(
            at_watermark,
            after_watermark,
            make_event(5, at(97), event_id="a"),
            make_event(6, at(500), pm10=-1.0),
        )
        == "abc"
    )
    assert (
        ingest(
            make_event(7, at(120), event_id="b"), make_event(8, at(120), event_id="d")
        )
        == "abcd"
    )
    assert ingest(make_event(9, at(1), event_id="e"), lateness=None) == "abcde"
    assert ingest() == "abcde"
    batches = lake.table(SILVER_BATCHES).read().dropna(subset="batch_id")
    batch_metrics = collect_sorted_rows(
        batches, "batch_id", "received", "valid", "late"
    )
    assert batch_metrics == [(0, 2, 2, 0), (1, 4, 3, 1), (2, 2, 2, 0), (3, 1, 1, 0)]


def test_duplicate_lookup_reads_only_silver_dates_with_matching_ids(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(event_store, "MAX_RECENT_FILES", 1)
    for days in (range(10), range(10, 20), range(20, 22)):
        lake.table(tables.SILVER).append(
            make_silver_events(spark, *(make_event(day, at(24 * day)) for day in days))
        )
        store = event_store.EventStore(lake, tables.SILVER)
    batch_df = make_silver_events(
        spark, *(make_event(i, at(24 * 30)) for i in (3, 21, 99))
    )
    for count in (3, event_store.MAX_PUSHDOWN_HASHES + 1):
        assert collect_sorted_rows(
            store.possible_copies(batch_df, count), "event_id"
        ) == [("e0003",), ("e0021",)]
    assert len(store.index_entries(batch_df, 3).inputFiles()) <= 4
    for _ in range(2):
        store.insert_new(batch_df, 3)
    assert lake.table(tables.SILVER).read().count() == 23


def test_backfill_loads_late_events_exactly_once_after_interruption(
    spark, lake, stop_after_writing
):
    for row in (make_event(1, at(96)), make_event(2, at(0), us_aqi=300.0)):
        lake.table(tables.BRONZE).append(make_input_df(spark, "aqi_events", [row]))
        run_silver(lake)
    run_gold(lake)
    with stop_after_writing(tables.SILVER):
        backfill_and_report(lake)
    assert collect_sorted_rows(backfill_and_report(lake)) == [
        ("Alder", 20260901, 0, 1, None, 300),
        ("Alder", 20260905, 1, 1, 10, 10),
    ]


def test_backlog_events_are_not_dropped_as_late_after_interruption(
    spark, lake, tmp_path, stop_after_writing
):
    for i, hours in enumerate((200, 100, 0)):
        input_dir = write_tables(
            tmp_path / "in", aqi_events=[make_event(i, at(hours), event_id=str(i))]
        )
    backlog = stream_input(spark, input_dir, "aqi_events", max_files=1)
    with stop_after_writing(SILVER_BATCHES):
        run_silver(lake, backlog)
    run_silver(lake, backlog)
    run_gold(lake, max_files=2)
    assert read_event_ids(lake, tables.FACT) == "012"


def test_message_replay_is_idempotent(spark, lake):
    lake.table(tables.SILVER).append(
        make_silver_events(spark, make_event(1, event_id="a", us_aqi=1.0))
    )
    backlog = make_input_df(
        spark,
        "aqi_messages",
        [message(1, payload("a")), message(2, payload("b", at(-900)))],
    )
    first_replay_time = replay_into_silver(lake, backlog)
    replay_into_silver(lake, backlog)
    stored_rows = collect_sorted_rows(
        lake.table(tables.SILVER).read(), "event_id", "us_aqi", "ingestion_timestamp"
    )
    assert stored_rows == [("a", 1, at(0)), ("b", 10, first_replay_time)]


def test_event_feed_persists_dedup_state_and_watermark_across_runs(
    spark, lake, tmp_path
):
    batches = [
        [("a", 0), ("a", 0)],
        [("a", 1), ("b", 96)],
        [("x", 24), ("c", 84), ("b", 96)],
    ]
    for batch in batches:
        messages = [
            message(0, payload(event_id, at(hours))) for event_id, hours in batch
        ]
        input_dir = write_tables(tmp_path / "in", aqi_messages=messages)
        run_event_feed(lake, stream_input(spark, input_dir, "aqi_messages"))
    assert read_event_ids(lake, EVENT_FEED) == "abc"


def test_event_feed_contains_one_unmodified_record_per_valid_event(spark, data_dir):
    feed_df = aqi_watermark_dedup_stream(spark, data_dir)
    source_df = parse_messages(read_input(spark, data_dir, "aqi_messages"))
    assert_matches_sql(feed_df.select("event_id"), VALID_EVENT_IDS, data_dir)
    assert (
        feed_df.drop("aqi_category").exceptAll(source_df.select(*AIR_EVENT)).isEmpty()
    )


def test_validation_counts_nulls_duplicates_and_orphans(spark, lake):
    star.load_star(lake, make_silver_events(spark, make_event(1), make_event(2)))
    fact_table = lake.table(tables.FACT)
    invalid_df = (
        fact_table.read()
        .filter("event_id = 'e0001'")
        .replace({20260901: 19990101})
        .replace({10.0: None})
    )
    fact_table.append(invalid_df)
    reports = validate_layers(lake)
    actual = {
        name: count
        for name, count in collect_sorted_rows(reports["checks"])
        if count and not name.startswith("dim_")
    }
    expected_violations = {
        "null_us_aqi": 1,
        "duplicate_events": 1,
        "orphan_date_records": 1,
    }
    assert actual == {"Gold Fact": 3, "total_records": 3, **expected_violations}
    assert collect_sorted_rows(reports["repeated_events"]) == [("e0001", 2)]
    assert collect_sorted_rows(reports["city_summary"], "city", "readings") == [
        ("Alder", 3)
    ]


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (city_summary, "avg_aqi"),
        (category_distribution, "record_count"),
        (latest_readings, "timestamp_utc"),
    ],
)
def test_reports_are_sorted_descending(spark, awkward_dir, report, column):
    values = [
        row[column] for row in report(load_readings(spark, awkward_dir)).collect()
    ]
    assert values == sorted(values, reverse=True)


def test_kpis_can_be_filtered_by_city(spark, awkward_dir):
    assert collect_sorted_rows(
        aqi_kpis(spark, awkward_dir, ["Gap", "Isle 0"]), "readings", "cities", "max_aqi"
    ) == [(4, 2, 180)]
    assert collect_sorted_rows(aqi_kpis(spark, awkward_dir, [])) == [
        (0, 0, None, None, None, None)
    ]


def test_trend_window_excludes_start_and_includes_end(spark):
    readings = filter_fact_eligible(
        make_silver_events(
            spark,
            *(make_event(minute, at(minutes=minute)) for minute in (0, 4, 60, 61)),
        )
    )
    assert collect_sorted_rows(
        compute_recent_trend(readings, until=at(1)), "bucket_start", "readings"
    ) == [(at(0), 1), (at(1), 1)]
