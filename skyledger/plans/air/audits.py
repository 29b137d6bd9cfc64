"""Data quality audits for air-quality Bronze: nulls, duplicates, orphans, rejects, ingestion lag and stale feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.air import event_validation_rules, is_valid_event
from skyledger.functions.columns import first_match, nan_to_null
from skyledger.functions.times import DAY, HOUR, MINUTE, seconds_between, utc_date
from skyledger.operators.checks import build_check_report, count_orphans, null_counts
from skyledger.operators.dedup import first_per_key
from skyledger.operators.ranks import nearest_rank, value_counts, values_at_ranks
from skyledger.operators.reshape import unpivot_groups
from skyledger.plans.air.events import load_readings, build_silver_events
from skyledger.plans.air.tables import QUARANTINE
from skyledger.schemas import AIR_EVENT, SITE
from skyledger.session import materialize
from skyledger.sources.inputs import read_input, read_inputs
from skyledger.sources.lake import Lake

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def audit_nulls(bronze: DataFrame) -> DataFrame:
    """Count nulls and NaNs per event field in a single pass. Both counts are null for an empty table."""
    agg_exprs = []
    for name, null_count in null_counts(AIR_EVENT).items():
        is_nan = F.isnan(name) if AIR_EVENT[name] == "double" else F.lit(False)
        agg_exprs += [
            null_count.alias(f"null_{name}"),
            F.sum(is_nan.cast("long")).alias(f"nan_{name}"),
        ]
    per_field = {
        name: {"null_count": F.col(f"null_{name}"), "nan_count": F.col(f"nan_{name}")}
        for name in AIR_EVENT
    }
    return (
        bronze.agg(F.count("*").alias("total_records"), *agg_exprs)
        .select("total_records", unpivot_groups("column_name", per_field))
        .select("column_name", "total_records", "null_count", "nan_count")
    )


def duplicate_events(bronze: DataFrame) -> DataFrame:
    """Return duplicated event ids, flagged as ``conflicting`` if the 64-bit hashes of their fields differ.

    Comparing hashes takes one hash aggregation of a few values per id and avoids sorting or shuffling full events.
    """
    fields = [name for name in AIR_EVENT if name != "event_id"]
    content_hash = F.xxhash64(*fields, *map(F.isnull, fields))
    return (
        bronze.filter(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("duplicate_count"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
            (F.min(content_hash) < F.max(content_hash)).alias("conflicting"),
        )
        .filter(F.col("duplicate_count") > 1)
    )


def orphan_counts(bronze: DataFrame, sites: DataFrame) -> DataFrame:
    """Count Bronze rows with no match in each lookup: Silver locations, dates and sources, and monitored sites."""
    lookup_cols = (*SITE, utc_date("timestamp_utc").alias("date"), "source")
    counts = materialize(bronze.groupBy(*lookup_cols).count())
    silver_keys = materialize(
        build_silver_events(bronze).select(*lookup_cols).distinct()
    )
    lookups = {
        "dim_location": (silver_keys, SITE),
        "dim_date": (silver_keys, ["date"]),
        "dim_source": (silver_keys, ["source"]),
        "aqi_cities": (sites, SITE),
    }
    report = build_check_report(
        {
            name: count_orphans(counts, *lookup, weight="count")
            for name, lookup in lookups.items()
        }
    )
    return report.select(
        F.col("check_name").alias("lookup_name"),
        counts.select(F.coalesce(F.sum("count"), F.lit(0)))
        .scalar()
        .alias("total_records"),
        F.col("observed").alias("orphan_records"),
    )


def rejected_events(bronze: DataFrame) -> DataFrame:
    """Return one row per arrival excluded from the fact table, with the first matching rejection ``reason``."""
    first_valid = first_per_key(
        bronze.filter(is_valid_event()), ["event_id"], "arrival_id"
    )
    rejection_rules = {
        **{reason: ~is_valid for reason, is_valid in event_validation_rules().items()},
        "duplicate": F.isnull("is_first"),
        "no_coordinates": nan_to_null("latitude").isNull()
        | nan_to_null("longitude").isNull(),
        "no_source": F.isnull("source"),
    }
    return (
        first_per_key(bronze, ["arrival_id"], "ingestion_timestamp")
        .join(
            first_valid.select("arrival_id", F.lit(True).alias("is_first")),
            "arrival_id",
            "left",
        )
        .select(*bronze.columns, first_match(rejection_rules).alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def quarantine_rejected(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Insert rejected rows into the quarantine table so that counts reconcile across layers, and return the table."""
    quarantine = lake.table(QUARANTINE)
    quarantine.insert_new(rejected_events(bronze))
    return quarantine.read()


def compute_ingestion_lag(readings: DataFrame) -> DataFrame:
    """Compute exact ingestion lag statistics, in seconds, per source and ingestion date."""
    keys = ["source", "ingestion_date"]
    dated_readings = readings.withColumn(
        "ingestion_date", utc_date("ingestion_timestamp")
    )
    lags = materialize(
        value_counts(
            dated_readings,
            keys,
            seconds_between("timestamp_utc", "ingestion_timestamp"),
        )
    )
    percentiles = values_at_ranks(
        lags, keys, {"median_lag": nearest_rank(50), "p99_lag": nearest_rank(99)}
    )

    def count_lags_over(seconds: int) -> Column:
        return F.sum(F.when(F.col("value") > seconds, F.col("copies")).otherwise(0))

    tail_stats = lags.groupBy(*keys).agg(
        F.max("value").alias("max_lag"),
        count_lags_over(HOUR).alias("over_hour"),
        count_lags_over(DAY).alias("over_day"),
    )
    return percentiles.withColumnRenamed("size", "readings").join(tail_stats, keys)


def find_stale_feeds(
    readings: DataFrame, max_age: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Find provider timestamps still returned for a site after ``max_age``. Each poll has a distinct event id."""
    age_seconds = seconds_between("api_timestamp_utc", "last_poll")
    return (
        readings.filter(F.isnotnull("api_timestamp_utc"))
        .groupBy(*SITE, "api_timestamp_utc")
        .agg(
            F.count("*").alias("polls"),
            F.min("timestamp_utc").alias("first_poll"),
            F.max("timestamp_utc").alias("last_poll"),
        )
        .filter(age_seconds > max_age.total_seconds())
        .withColumn("age_minutes", F.floor(age_seconds / MINUTE))
    )


def estimate_distinct_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct event and city counts per ingestion date and trailing 7-day window.

    Bronze is scanned once to build daily HyperLogLog sketches, which are merged for the 7-day estimates.
    """
    metric_cols = {"distinct_events": "event_id", "distinct_cities": "city"}
    # Hash the values first, because the sketch ignores empty strings.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in metric_cols.items()
    )
    daily = bronze.groupBy(utc_date("ingestion_timestamp").alias("date")).agg(
        F.count("*").alias("rows"), *sketches
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("date", "days_later").alias("ingestion_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("stored_rows"),
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(name)
                for name in metric_cols
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
                for name in metric_cols
            ),
        )
        .filter(F.isnotnull("stored_rows"))
    )


# Queries over an input directory


def aqi_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each Bronze event field."""
    return audit_nulls(read_input(spark, data_dir, "aqi_events"))


def aqi_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redelivered and conflicting events in Bronze."""
    return duplicate_events(read_input(spark, data_dir, "aqi_events"))


def aqi_orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows with no matching dimension row or site."""
    return orphan_counts(*read_inputs(spark, data_dir, "aqi_events", "aqi_cities"))


def aqi_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows excluded from the fact table and return them with their rejection reasons."""
    rejected = quarantine_rejected(
        Lake.scratch(spark), read_input(spark, data_dir, "aqi_events")
    )
    return rejected.select(
        "arrival_id", "event_id", "city", "ingestion_timestamp", "reason"
    )


def aqi_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and ingestion into Bronze."""
    return compute_ingestion_lag(load_readings(spark, data_dir))


def aqi_stale_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider readings that were still being served after three hours."""
    return find_stale_feeds(load_readings(spark, data_dir))


def aqi_distinct_events_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and city counts per day and trailing week."""
    return estimate_distinct_counts(read_input(spark, data_dir, "aqi_events"))
