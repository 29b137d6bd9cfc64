"""Daily weather pipeline: process landed responses through Bronze, Silver and Gold into a validated star schema."""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.reshape import create_single_row_df
from skyledger.plans.weather.bronze import (
    Provider,
    import_archive,
    load_bronze,
    stored_archive,
)
from skyledger.plans.weather.catalog import export_catalog_csv, require_valid_catalog
from skyledger.plans.weather.coverage import (
    DEFAULT_RUN_DATE,
    Backfill,
    load_archive,
    plan_requests,
)
from skyledger.plans.weather.gold import import_facts, load_gold
from skyledger.plans.weather.silver import build_silver, refresh_silver
from skyledger.plans.weather.tables import (
    CLEANED_DOCUMENTS,
    DOCUMENT_KEY_COLUMNS,
    FACT,
    HANDLED_RESPONSES,
    HOURLY_ROWS,
    MANIFESTS,
    REALTIME,
    REJECTED_RESPONSES,
)
from skyledger.session import materialize, run_concurrently
from skyledger.sources.catalog_csv import read_catalog_csv
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Per-stage metrics for a run, plus the number of requests still needed to complete the archive."""

    run_date: date
    responses: int
    bronze_documents: int
    silver_documents: int
    silver_rows: int
    skipped_documents: int
    gold_rows: int
    rows_set_aside: int
    open_requests: int


def _apply_new_responses(
    lake: Lake, responses: DataFrame, catalog: DataFrame, provider: Provider
) -> None:
    """Load unprocessed responses into Bronze and record them in the response log. Older bodies are not read."""
    response_log = lake.table(HANDLED_RESPONSES)
    new_ids = materialize(
        responses.select("response_id").join(
            response_log.read(), "response_id", "left_anti"
        )
    )
    min_new_id = new_ids.agg(F.min("response_id")).first()[0]
    if min_new_id is None:
        return
    is_recent = F.col("response_id") >= min_new_id
    new_responses = lookup_join(
        responses.filter(is_recent), new_ids, ["response_id"], spread_by="location_id"
    )
    load_bronze(lake, new_responses, catalog, provider)
    rejected = (
        lake.table(REJECTED_RESPONSES).read(is_recent).select("response_id", "status")
    )
    flags = {
        "is_full": F.col("request_kind") == "full",
        "accepted": F.isnull("status"),
        "finished": F.lit(False),
    }
    response_log.append(
        new_responses.join(rejected, "response_id", "left").withColumns(flags)
    )


def _get_pending_responses(lake: Lake) -> DataFrame:
    """Return responses processed by Bronze but not yet by Gold, including those left by interrupted runs."""
    entries = lake.table(HANDLED_RESPONSES).read()
    return materialize(
        entries.filter(~F.col("finished")).join(
            entries.filter("finished"), "response_id", "left_anti"
        )
    )


def _read_document_rows(lake: Lake, documents: DataFrame) -> DataFrame:
    """Read the Silver rows of the given documents. Avoids shuffling rows unless the document set is very large."""
    candidates = lake.table(HOURLY_ROWS).read_partitions_of(documents)
    return lookup_join(
        candidates,
        documents.select(*DOCUMENT_KEY_COLUMNS),
        DOCUMENT_KEY_COLUMNS,
        spread_by="local_time",
    )


def _get_affected_rows(
    lake: Lake, cleaned: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Return the Silver rows needed to recompute the facts that the cleaned documents may have changed.

    This includes all rows that share a location and time with a cleaned document. A ``replaced`` document may also
    have lost hours that now come from another year's document, so all rows for its location are included. Only
    unchanged documents from later years are joined on time; all other rows are selected by document key.
    """
    first_years = cleaned.groupBy("location_id").agg(
        F.min("data_year").alias("first_year")
    )
    full_reload_locations = replaced.select(
        "location_id", F.lit(True).alias("whole")
    ).distinct()
    candidates = materialize(
        lake.table(MANIFESTS)
        .read()
        .join(first_years, "location_id")
        .join(full_reload_locations, "location_id", "left")
        .join(
            cleaned.select(*DOCUMENT_KEY_COLUMNS, F.lit(True).alias("cleaned")),
            DOCUMENT_KEY_COLUMNS,
            "left",
        )
        .filter(F.col("whole") | (F.col("data_year") >= F.col("first_year")))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            F.coalesce("whole", "cleaned", F.lit(False)).alias("whole"),
        )
    )
    rows = _read_document_rows(lake, candidates.filter("whole"))
    unchanged = candidates.filter(~F.col("whole"))
    if unchanged.isEmpty():
        return rows
    keys = _read_document_rows(
        lake, cleaned.join(unchanged, "location_id", "left_semi")
    ).select(*FACT.key)
    return rows.unionByName(
        materialize(
            _read_document_rows(lake, unchanged).join(keys, list(FACT.key), "left_semi")
        )
    )


def run_daily(
    lake: Lake,
    catalog_path: str,
    responses: DataFrame,
    run_date: date,
    incremental: bool | None = None,
    provider: Provider = Provider(),
    backfill: Backfill = Backfill(),
) -> DailyRun:
    """Process newly landed responses through all three layers and save the run metrics to ``daily_runs``.

    Each stage reads the previous stage's stored output, and a failure aborts the remaining stages. The response log
    tracks which responses have reached Bronze and Gold, so an interrupted run is safe to retry. The first run on a
    lake cleans and loads the full archive, while later runs process only changed documents. Set ``incremental`` to
    override this, e.g. to repair the layers. Finally, requests are saved for any archive gaps before ``run_date``.
    """
    catalog = read_catalog_csv(lake.spark, catalog_path)
    require_valid_catalog(catalog)
    _apply_new_responses(lake, responses, catalog, provider)

    pending = _get_pending_responses(lake)
    cleaned_table = lake.table(CLEANED_DOCUMENTS)
    changed = materialize(
        lake.table(MANIFESTS)
        .read()
        .join(pending.filter("accepted"), DOCUMENT_KEY_COLUMNS, "left_semi")
    )
    if incremental is None:
        incremental = not cleaned_table.is_empty()
    if incremental:
        silver = refresh_silver(lake, changed)
        gold = load_gold(
            lake,
            catalog,
            _get_affected_rows(
                lake, silver.written, pending.filter("accepted AND is_full")
            ),
        )
    else:
        silver = build_silver(lake, stored_archive(lake))
        gold = load_gold(lake, catalog)
    cleaned_table.insert_new(silver.written.withColumn("run_date", F.lit(run_date)))
    if response_count := pending.count():
        lake.table(HANDLED_RESPONSES).append(
            pending.withColumn("finished", F.lit(True))
        )

    document_count, row_count = silver.written.agg(F.count("*"), F.sum("rows")).first()
    run = DailyRun(
        run_date,
        responses=response_count,
        bronze_documents=changed.count(),
        silver_documents=document_count,
        silver_rows=row_count or 0,
        skipped_documents=silver.skipped.count(),
        gold_rows=gold.loaded,
        rows_set_aside=gold.set_aside,
        open_requests=plan_requests(
            lake, catalog, stored_archive(lake), run_date, backfill
        ).count(),
    )
    lake.save_report("daily_runs", create_single_row_df(lake.spark, **asdict(run)))
    log.info("Finished %s", run)
    return run


def get_rows_cleaned_on(lake: Lake, run_date: date) -> DataFrame:
    """Return the Silver rows of the documents cleaned on ``run_date``. Documents may overlap in time."""
    return _read_document_rows(
        lake, lake.table(CLEANED_DOCUMENTS).read_range(run_date, run_date)
    )


def get_times_cleaned_on(lake: Lake, run_date: date) -> DataFrame:
    """Return the distinct (location, time) keys in Silver for the documents cleaned on ``run_date``."""
    return get_rows_cleaned_on(lake, run_date).select(*FACT.key).distinct()


def summarize_daily_facts(facts: DataFrame, **count_conditions: Column) -> DataFrame:
    """Aggregate facts by location and date into row counts, a count per named condition and validation metrics."""
    return facts.groupBy("location_id", "date_key").agg(
        F.count("*").alias("fact_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.count_if(F.col("data_granularity") == REALTIME).alias("realtime_rows"),
        F.avg("temperature_2m").alias("avg_temperature"),
        F.max("precipitation").alias("max_precipitation"),
    )


def _is_newer_than(facts: DataFrame) -> Column:
    """Return a predicate matching rows inserted after ``facts``. Relies on monotonically increasing IDs."""
    return F.coalesce(
        F.col("weather_id") > facts.agg(F.max("weather_id")).first()[0], F.lit(True)
    )


def create_seeded_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake seeded with the archive and facts from an input directory."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: import_archive(lake, load_archive(spark, data_dir)),
        lambda: import_facts(lake, read_input(spark, data_dir, "weather_facts")),
    )
    return lake


# Queries over an input directory


def weather_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily pipeline on an input directory's archive and facts, and summarize the resulting facts."""
    lake = create_seeded_lake(spark, data_dir)
    responses = read_input(spark, data_dir, "weather_responses")
    is_new = _is_newer_than(lake.table(FACT).read())
    run_daily(
        lake, export_catalog_csv(spark, data_dir, "locations"), responses, run_date
    )
    return summarize_daily_facts(lake.table(FACT).read(), new_rows=is_new)


def weather_incremental_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the previous day on the responses fetched by then, run ``run_date``, and summarize the incremental changes."""
    lake = create_seeded_lake(spark, data_dir)
    responses = read_input(spark, data_dir, "weather_responses")
    catalog_path = export_catalog_csv(spark, data_dir, "locations")
    midnight = datetime.combine(run_date, time(), UTC)
    run_daily(
        lake,
        catalog_path,
        responses.filter(F.col("fetched_at") < midnight),
        run_date - timedelta(days=1),
    )
    is_new = _is_newer_than(lake.table(FACT).read())
    run_daily(lake, catalog_path, responses, run_date)
    cleaned_keys = get_times_cleaned_on(lake, run_date).withColumn(
        "cleaned", F.lit(True)
    )
    facts = lake.table(FACT).read().join(cleaned_keys, list(FACT.key), "left")
    return summarize_daily_facts(
        facts, inserted_rows=is_new, cleaned_rows=F.col("cleaned")
    )
