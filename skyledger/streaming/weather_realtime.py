"""Realtime weather job that upserts landed snapshots into the fact table by location and time."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.weather.gold import (
    import_facts,
    load_fixed_dimensions,
    migrate_facts,
    upsert_facts,
)
from skyledger.plans.weather.landing import (
    Landing,
    land_snapshots,
    realtime_rows,
    store_snapshots,
)
from skyledger.plans.weather.tables import FACT, REALTIME, REALTIME_ROWS
from skyledger.session import cached, spread
from skyledger.sources.inputs import read_input, stream_input
from skyledger.sources.lake import Lake, Table
from skyledger.streaming.runner import run_foreach_batch

log = logging.getLogger(__name__)


def run_snapshot_landing(lake: Lake, snapshots: DataFrame, catalog: DataFrame) -> None:
    """Write a snapshot stream to the raw and flattened tables without updating the star schema."""

    def land_batch(batch_df: DataFrame, _: int) -> None:
        land_snapshots(lake, spread(batch_df), catalog)

    run_foreach_batch(snapshots, lake.checkpoint("weather_landing"), land_batch)


def _drop_superseded_rows(
    observations: DataFrame,
    landing: Landing,
    realtime_table: Table,
    history_start: datetime | None,
) -> DataFrame:
    """Drop rows superseded by a landed snapshot with a higher ID for the same location and time."""
    partitions = (
        f"{poll_partition}/local_date={day}"
        for poll_partition in realtime_table.top_folders()
        for day in landing.local_dates
    )
    candidates = realtime_table.read_partitions(partitions).filter(
        F.col("snapshot_id") > landing.first_snapshot_id
    )
    if history_start is not None:
        candidates = candidates.filter(F.col("polled_at") >= history_start)
    latest_ids = candidates.groupBy(*FACT.key).agg(
        F.max("snapshot_id").alias("newest_id")
    )
    is_latest = F.isnull("newest_id") | (F.col("snapshot_id") >= F.col("newest_id"))
    return observations.join(latest_ids, list(FACT.key), "left").filter(is_latest)


def run_realtime(
    lake: Lake,
    snapshots: DataFrame,
    catalog: DataFrame,
    every: str | None = None,
    history_start: datetime | None = None,
) -> None:
    """Land a stream of snapshots and upsert their rows into the fact table, labelled 'realtime'.

    Each batch writes only its own location and time keys, so corrections to other keys are preserved. Rows
    superseded by a snapshot with a higher ID are skipped, so replays and late-arriving files cannot overwrite a
    fact with stale data. Snapshots polled before ``history_start`` cannot supersede rows in this check.
    """
    migrate_facts(lake)
    load_fixed_dimensions(lake, catalog)
    realtime_table = lake.table(REALTIME_ROWS)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_history = not realtime_table.is_empty()
        with cached(spread(batch_df)) as new_snapshots, cached(
            realtime_rows(new_snapshots, catalog)
        ) as observations:
            landing = store_snapshots(lake, new_snapshots, observations, catalog)
            if not landing.rows:
                return
            if has_history:
                observations = _drop_superseded_rows(
                    observations, landing, realtime_table, history_start
                )
            result = upsert_facts(
                lake, observations, REALTIME, precedence="snapshot_id"
            )
        log.info(
            "Realtime batch %d: %d rows loaded, up to %s",
            batch_id,
            result.loaded,
            result.latest_time,
        )

    run_foreach_batch(
        snapshots, lake.checkpoint("weather_realtime"), load_batch, every=every
    )


def weather_realtime_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots in an input directory into its fact table and return the updated facts."""
    lake = Lake.scratch(spark)
    import_facts(lake, read_input(spark, data_dir, "weather_facts"))
    run_realtime(
        lake,
        stream_input(spark, data_dir, "weather_snapshots"),
        read_input(spark, data_dir, "locations"),
    )
    return lake.table(FACT).read()
