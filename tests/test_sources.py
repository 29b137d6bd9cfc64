"""Test lake tables, location catalog CSV files and message topics."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.errors import DataQualityError, MissingInputError
from skyledger.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake
from skyledger.sources.layout import TableSpec, partition_by_value
from skyledger.sources.topics import FolderTopic, from_kafka_records, to_kafka_records
from tests.builders import START, make_df, make_input_df, location
from tests.comparing import collect_sorted_rows

COUNTERS = TableSpec(
    "layer",
    "counters",
    "It's for tests",
    {"day": "int", "name": "string", "amount": "bigint"},
    key=("day", "name"),
    partitions=(partition_by_value("day"),),
)


def counters(spark, *rows):
    return make_df(spark, "day int, name string, amount bigint", list(rows))


def list_parquet_files(*path_parts: str) -> set[Path]:
    return set(Path(*path_parts).rglob("*.parquet"))


@pytest.fixture
def table(spark, lake):
    table = lake.table(COUNTERS)
    table.append(counters(spark, (1, "a", 1), (2, "a", 2), (2, "b", 3)))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    first_day_files = list_parquet_files(table.path, "day=1")
    table.upsert(counters(spark, (2, "a", None), (3, "c", 4)))
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 1),
        (2, "a", None),
        (2, "b", 3),
        (3, "c", 4),
    ]
    assert list_parquet_files(table.path, "day=1") == first_day_files


def test_replace_overwrites_entire_groups(spark, table):
    table.replace(counters(spark, (2, "z", 9)), ["day"])
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (2, "z", 9)]


@pytest.mark.parametrize(
    "spec", [COUNTERS, replace(COUNTERS, partitions=())], ids=["partitioned", "plain"]
)
def test_insert_new_skips_existing_keys_and_writes_no_files_on_replay(
    spark, lake, spec
):
    table = lake.table(spec)
    table.insert_new(counters(spark, (1, "a", 1)))
    table.insert_new(counters(spark, (1, "a", 99), (1, "b", 2)))
    files_before = list_parquet_files(table.path)
    table.insert_new(counters(spark, (1, "b", 2)))
    assert collect_sorted_rows(table.read()) == [(1, "a", 1), (1, "b", 2)]
    assert list_parquet_files(table.path) == files_before


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = (
        spark.range(1)
        .select(F.lit(2), F.lit("a"), F.raise_error("lost task"))
        .toDF(*COUNTERS.columns)
    )
    with pytest.raises(PySparkException, match="lost task"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_accumulate_is_idempotent_when_replaying_partially_written_batch(spark, lake):
    def sum_amounts(df):
        return df.groupBy("day", "name").agg(F.sum("amount").alias("amount"))

    table = lake.table(
        replace(COUNTERS, columns={**COUNTERS.columns, "batch_id": "bigint"})
    )
    table.accumulate(counters(spark, (1, "a", 1), (2, "a", 1)), 0, sum_amounts)
    batch_df = counters(spark, (1, "a", 10), (2, "a", 10))
    for attempt_df in (batch_df.filter("day = 1"), batch_df, batch_df):
        table.accumulate(attempt_df, 1, sum_amounts)
    assert collect_sorted_rows(table.read(), "day", "amount") == [(1, 11), (2, 11)]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.accumulate(batch_df, 0, sum_amounts)


def test_new_catalog_registers_existing_files(spark, lake, table):
    reopened_table = Lake(spark, lake.root, f"{lake.name}_again").table(COUNTERS)
    assert collect_sorted_rows(
        spark.table(reopened_table.name), *COUNTERS.columns
    ) == collect_sorted_rows(table.read())
    assert spark.catalog.getTable(reopened_table.name).description == "It's for tests"


def test_files_with_mismatched_partitioning_are_rejected(spark, lake, table):
    with pytest.raises(ValueError, match="not partitioned by amount"):
        Lake(spark, lake.root, f"{lake.name}_changed").table(
            replace(COUNTERS, partitions=(partition_by_value("amount"),))
        )


def test_upsert_preserves_partition_registered_only_in_another_catalog(
    spark, lake, table
):
    Lake(spark, lake.root, f"{lake.name}_elsewhere").table(COUNTERS).append(
        counters(spark, (3, "a", 4))
    )
    table.upsert(counters(spark, (3, "b", 5)))
    assert collect_sorted_rows(table.read(F.col("day") == 3)) == [
        (3, "a", 4),
        (3, "b", 5),
    ]


def test_two_lakes_cannot_share_a_name(spark, tmp_path):
    Lake(spark, tmp_path / "it's one", "shared_name").table(COUNTERS).append(
        counters(spark, (1, "a", 1))
    )
    assert list_parquet_files(tmp_path, "it's one")
    with pytest.raises(ValueError, match="another lake"):
        Lake(spark, tmp_path / "other", "shared_name").table(COUNTERS)


def test_orphaned_staging_files_are_not_committed_by_later_write(spark, table):
    shutil.copytree(
        Path(table.path, "day=1"),
        Path(table.path, "_temporary/0/task_1_0001_m_000000/day=1"),
    )
    table.append(counters(spark, (3, "c", 4)))
    assert table.read().count() == 4


def test_interrupted_partition_overwrite_is_recovered_exactly_once(spark, table):
    # Simulate a crash mid-overwrite: the partition is missing from the table and its replacement is still staged.
    staging_dir = Path(table.path, ".spark-staging-killed")
    counters(spark, (3, "a", 4), (3, "b", 5)).write.partitionBy("day").parquet(
        str(staging_dir)
    )
    table.upsert(counters(spark, (3, "b", 6)))
    table.upsert(counters(spark, (3, "c", 7)))
    assert collect_sorted_rows(table.read(F.col("day") == 3)) == [
        (3, "a", 4),
        (3, "b", 6),
        (3, "c", 7),
    ]


def test_added_column_returns_default_for_existing_rows(spark, lake, table):
    files_before = list_parquet_files(table.path)
    evolved_table = lake.table(
        replace(
            COUNTERS,
            columns={**COUNTERS.columns, "unit": "string"},
            defaults={"unit": "mm"},
        )
    )
    assert [evolved_table.add_column_if_absent("unit") for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_sorted_rows(evolved_table.read(), "unit") == [("mm",)] * 3
    assert list_parquet_files(table.path) == files_before


def test_catalog_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "places.csv"
    path.write_text(
        "timezone,longitude,latitude,note,country,state,district,city,location_id\n"
        'UTC,2.5,junk,x,Testland,"",,"Alder, ""Old""",7\n'
    )
    expected = (1, 7, 'Alder, "Old"', None, "", "Testland", None, 2.5, "UTC", 1)
    assert collect_sorted_rows(read_catalog_csv(spark, path)) == [expected]


def test_missing_catalog_file_or_column_raises(spark, tmp_path):
    path = tmp_path / "places.csv"
    with pytest.raises(MissingInputError):
        read_catalog_csv(spark, path)
    path.write_text("location_id,city,district,state,country,latitude,longitude\n")
    with pytest.raises(DataQualityError, match="missing column timezone"):
        read_catalog_csv(spark, path)


def test_catalog_csv_round_trip_preserves_rows(spark, tmp_path, data_dir):
    catalog_df = read_input(spark, data_dir, "locations")
    write_catalog_csv(catalog_df, tmp_path / "catalog")
    assert collect_sorted_rows(
        read_catalog_csv(spark, tmp_path / "catalog"), *catalog_df.columns
    ) == collect_sorted_rows(catalog_df)


def test_catalog_csv_preserves_null_like_strings(spark, tmp_path):
    city_names = [r"\N", "null", "", None]
    locations = [
        location(location_id, city=city) for location_id, city in enumerate(city_names)
    ]
    write_catalog_csv(make_input_df(spark, "locations", locations), tmp_path / "csv")
    assert collect_sorted_rows(
        read_catalog_csv(spark, tmp_path / "csv"), "location_id", "city"
    ) == list(enumerate(city_names))


def make_outgoing_messages(spark, *sequences):
    df = make_df(
        spark,
        "key string, payload binary, sequence bigint",
        [("k", b"%d" % n, n) for n in sequences],
    )
    return df.withColumn("headers", F.create_map(F.lit("origin"), F.lit("test")))


def test_folder_topic_assigns_message_ids_in_order_per_key(spark, lake):
    topic = FolderTopic(lake, "events")
    topic.publish(make_outgoing_messages(spark, 2, 1))
    topic.publish(make_outgoing_messages(spark, 0))
    assert [
        payload
        for _, payload in collect_sorted_rows(
            topic.table.read(), "message_id", "payload"
        )
    ] == [b"1", b"2", b"0"]


def test_kafka_conversion_preserves_order_and_assigns_unique_ids(spark):
    sent_df = to_kafka_records(make_outgoing_messages(spark, 2, 1))
    assert sent_df.dtypes[1:] == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    assert [record.value for record in sent_df.collect()] == [b"1", b"2"]

    records = [
        (partition, offset, START, b"") for partition in (0, 1) for offset in (5, 6)
    ]
    received_df = make_df(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        records,
    )
    ids = [row.message_id for row in from_kafka_records(received_df).collect()]
    assert len(set(ids)) == 4 and ids[0] < ids[1] and ids[2] < ids[3]
