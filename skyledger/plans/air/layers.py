"""Maintenance of the air-quality layers: table creation, inspection and message replay."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.reshape import unpivot_groups
from skyledger.plans.air.events import (
    build_bronze_rows,
    load_events,
    build_silver_events,
)
from skyledger.plans.air.tables import BRONZE, LAYERS, SILVER
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake, Table
from skyledger.sources.layout import TableSpec


def set_up_layers(lake: Lake) -> None:
    """Create any missing Bronze, Silver and Gold namespaces and tables, preserving existing data."""
    for spec in LAYERS:
        lake.table(spec).create()


def _describe(table: Table) -> DataFrame:
    table_name = f"{table.spec.layer.removeprefix('air_')}.{table.spec.name}"
    dtypes = table.spark.table(table.public_name).dtypes
    columns = unpivot_groups(
        "column_name",
        {name: {"data_type": F.lit(sql_type)} for name, sql_type in dtypes},
    )
    row_count_df = table.read().agg(F.count("*").alias("row_count"))
    return row_count_df.select(
        F.lit(table_name).alias("table_name"), columns, "row_count"
    )


def describe_layers(lake: Lake) -> DataFrame:
    """Return one row per table column, with its Spark catalog data type and the table's row count."""
    return reduce(DataFrame.union, (_describe(lake.table(spec)) for spec in LAYERS))


def preview_table(lake: Lake, spec: TableSpec = BRONZE, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary rows with the table's stored schema, for inspecting incoming data."""
    return lake.table(spec).read().limit(count)


def replay_into_silver(lake: Lake, messages: DataFrame) -> datetime:
    """Backfill missing Silver events from a message backlog, regardless of how late they arrived.

    Returns the ``ingestion_timestamp`` that identifies the inserted rows.
    """
    now = datetime.now(UTC)
    lake.table(SILVER).insert_new(
        build_silver_events(build_bronze_rows(messages, F.lit(now))), messages.count()
    )
    return now


# Query entry points that read from an input directory


def _create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    set_up_layers(lake)
    lake.table(BRONZE).append(read_input(spark, data_dir, "aqi_events"))
    return lake


def aqi_layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers, load Bronze, rerun the setup and describe the resulting tables."""
    lake = _create_lake_with_bronze(spark, data_dir)
    set_up_layers(lake)
    return describe_layers(lake)


def aqi_bronze_preview(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return up to ``count`` unvalidated rows from the Bronze table, with its stored schema."""
    return preview_table(_create_lake_with_bronze(spark, data_dir), BRONZE, count)


def aqi_silver_insert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pending messages into Silver and return its rows, flagging the newly inserted ones."""
    lake = Lake.scratch(spark)
    silver = lake.table(SILVER)
    silver.insert_new(load_events(spark, data_dir))
    replayed_at = replay_into_silver(lake, read_input(spark, data_dir, "aqi_messages"))
    inserted = (F.col("ingestion_timestamp") == replayed_at).alias("inserted")
    columns = (
        "event_id",
        "city",
        "timestamp_utc",
        "us_aqi",
        "aqi_category",
        "pm2_5",
        "pm10",
        "source",
    )
    return silver.read().select(*columns, inserted)
