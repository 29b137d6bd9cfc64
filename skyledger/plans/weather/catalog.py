"""Validate the location catalog, normalize it into a dimension table and build request batches from it."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.errors import DataQualityError
from skyledger.functions.columns import any_of, first_match, nan_to_null
from skyledger.functions.text import tidy_text
from skyledger.operators.checks import find_duplicate_keys, exceeds_max_length
from skyledger.operators.joins import salted_join
from skyledger.operators.reshape import unpivot_groups
from skyledger.plans.snapshots import request_batches
from skyledger.plans.weather.tables import DIM_LOCATION, MAX_TEXT_LENGTHS
from skyledger.schemas import COORDINATES, LOCATION, LOCATION_ATTRIBUTES
from skyledger.session import materialize, create_scratch_path
from skyledger.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from skyledger.sources.inputs import read_input
from skyledger.sources.lake import Lake

log = logging.getLogger(__name__)


def _is_missing(name: str) -> Column:
    return F.isnull(nan_to_null(name) if name in COORDINATES else name)


def _with_duplicate_flag(catalog: DataFrame) -> DataFrame:
    duplicates = find_duplicate_keys(catalog, ["location_id"]).select(
        "location_id", F.lit(True).alias("id_is_repeated")
    )
    return salted_join(
        catalog, duplicates, ["location_id"], spread_by="line_id", how="left"
    )


def find_catalog_violations(catalog: DataFrame) -> DataFrame:
    """Return one violation per row with a duplicate ID and one per missing value. Blank strings are not missing."""
    null_flags = unpivot_groups(
        "column_name", {name: {"missing": _is_missing(name)} for name in LOCATION}
    )
    missing = catalog.select("line_id", "location_id", null_flags).filter("missing")
    duplicates = (
        _with_duplicate_flag(catalog)
        .filter("id_is_repeated")
        .withColumn("column_name", F.lit("location_id"))
    )

    def to_violations(df: DataFrame, rule: str) -> DataFrame:
        return df.select(
            "line_id", F.lit(rule).alias("rule_name"), "column_name", "location_id"
        )

    return to_violations(duplicates, "duplicate_id").union(
        to_violations(missing, "null_value")
    )


def get_violated_rules(catalog: DataFrame) -> list[str]:
    """Return the violated rules, duplicate IDs before missing values, or an empty list if the catalog is valid."""
    flags_by_id = catalog.groupBy("location_id").agg(
        (F.count("location_id") > 1).alias("duplicate_id"),
        F.bool_or(any_of(map(_is_missing, LOCATION))).alias("null_value"),
    )
    rules = flags_by_id.columns[1:]
    return [
        rule
        for rule, is_violated in zip(
            rules, flags_by_id.agg(*map(F.bool_or, rules)).first()
        )
        if is_violated
    ]


def require_valid_catalog(catalog: DataFrame) -> None:
    """Raise ``DataQualityError`` if the catalog has duplicate IDs or missing values."""
    if violated_rules := get_violated_rules(catalog):
        raise DataQualityError("The location catalogue", violated_rules)


def normalize_locations(locations: DataFrame) -> DataFrame:
    """Strip accents and extra whitespace from the five text columns so that spellings are consistent."""
    return locations.withColumns({name: tidy_text(name) for name in MAX_TEXT_LENGTHS})


def validate_text_lengths(catalog: DataFrame, max_reported: int = 1_000) -> None:
    """Raise ``DataQualityError`` if a normalized string exceeds its warehouse length limit.

    The error lists up to ``max_reported`` location IDs.
    """
    invalid_ids = (
        normalize_locations(catalog)
        .filter(exceeds_max_length(MAX_TEXT_LENGTHS))
        .select("location_id")
    )
    if reported_rows := invalid_ids.orderBy("location_id").take(max_reported):
        errors = [
            f"text_too_long at location {location_id}"
            for (location_id,) in reported_rows
        ]
        remaining = (
            invalid_ids.count() - max_reported
            if len(reported_rows) == max_reported
            else 0
        )
        raise DataQualityError(
            "The location catalogue",
            [*errors, f"and {remaining} more"] if remaining else errors,
        )


def apply_location_edits(lake: Lake, edits: DataFrame) -> DataFrame:
    """Upsert the valid rows of an edited catalog into the location dimension. No rows are deleted.

    Invalid rows are written to the ``rejected_locations`` report. Returns the full dimension with each row's
    ``outcome``: 'inserted', 'updated' or 'unchanged'.
    """
    dimension = lake.table(DIM_LOCATION)
    reject_rules = {
        "duplicate_id": F.col("id_is_repeated"),
        "null_value": any_of(map(_is_missing, LOCATION)),
        "text_too_long": exceeds_max_length(MAX_TEXT_LENGTHS),
    }
    change_rules = {
        "inserted": F.isnull("stored"),
        "updated": F.col("stored") != F.struct(*LOCATION_ATTRIBUTES),
    }
    classified = materialize(
        normalize_locations(_with_duplicate_flag(edits))
        .join(
            dimension.read().select(
                "location_id", F.struct(*LOCATION_ATTRIBUTES).alias("stored")
            ),
            "location_id",
            "left",
        )
        .select(
            "line_id",
            *LOCATION,
            first_match(reject_rules).alias("reason"),
            first_match(change_rules).alias("outcome"),
        )
    )
    lake.save_report(
        "rejected_locations", classified.filter(F.isnotnull("reason")).drop("outcome")
    )
    accepted = classified.filter(F.isnull("reason"))
    dimension.upsert(accepted)
    outcomes = accepted.select("location_id", "outcome")
    return (
        dimension.read()
        .join(outcomes, "location_id", "left")
        .fillna({"outcome": "unchanged"})
    )


def export_catalog_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export an input catalog table, unchanged, to the CSV format the jobs expect and return the path."""
    path = create_scratch_path(spark, "catalog")
    write_catalog_csv(read_input(spark, data_dir, table), path)
    return path


# Queries over an input directory


def location_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations in the manually edited catalog and log the validation result."""
    edits = read_catalog_csv(
        spark, export_catalog_csv(spark, data_dir, "location_edits")
    )
    log.info("Catalogue verdict: %s", ", ".join(get_violated_rules(edits)) or "passed")
    return find_catalog_violations(edits)


def location_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after upserting the edited catalog into the current one."""
    lake = Lake.scratch(spark)
    lake.table(DIM_LOCATION).upsert(
        normalize_locations(read_input(spark, data_dir, "locations"))
    )
    return apply_location_edits(lake, read_input(spark, data_dir, "location_edits"))


def weather_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the multi-location request batches for current weather."""
    return request_batches(read_input(spark, data_dir, "locations"), "location")
