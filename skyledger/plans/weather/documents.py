"""Parse and merge hourly documents: JSON whose ``hourly`` object holds parallel ``time`` and measure arrays.

An *entry* is the set of values at one array index. Each document covers one location and year, so it holds only
several thousand entries regardless of archive size, and per-document operations need no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import any_of, evaluate_once
from skyledger.functions.payloads import (
    decimal_number,
    parse_json_struct,
    parse_json_strict,
)
from skyledger.operators.reshape import with_computed_once
from skyledger.schemas import WEATHER_MEASURES, to_struct_type, columns_of_type

_ARRAYS = ("time", *WEATHER_MEASURES)


def with_parsed_body(
    documents: DataFrame, measures: Sequence[str] = WEATHER_MEASURES
) -> DataFrame:
    """Add a ``parsed`` column, which is null unless ``body`` is a JSON object. Unlisted measures are not parsed.

    Values are parsed as strings because a single malformed value would null out an entire numeric array.
    """
    hourly_schema = to_struct_type(
        columns_of_type(("time", *measures), "array<string>")
    )
    return with_computed_once(
        documents,
        {
            "parsed": parse_json_strict(
                "body", to_struct_type({"hourly": hourly_schema})
            )
        },
    )


def entry_count() -> Column:
    """Return the length of a parsed document's time array, or null if the array is missing."""
    return F.array_size("parsed.hourly.time")


def document_error_conditions() -> dict[str, Column]:
    """Return a parsed document's validation error conditions by name, most basic first. Conditions are never null."""
    return {
        "unreadable": F.isnull("parsed"),
        "no_hours": F.coalesce(entry_count(), F.lit(0)) == 0,
        "ragged": any_of(
            ~F.array_size(f"parsed.hourly.{name}").eqNullSafe(entry_count())
            for name in WEATHER_MEASURES
        ),
    }


def hours_between(start_date: str, end_date: str) -> Column:
    """Return the number of hours in an inclusive date range."""
    return (F.datediff(end_date, start_date) + 1) * 24


def explode_document_entries(documents: DataFrame) -> DataFrame:
    """Explode each valid document's ``body`` into one row per entry: ``position``, ``time`` as a string, and measures.

    ``is_repeat`` flags entries whose time duplicates that of an earlier entry in the same document.
    """
    passthrough_columns = [name for name in documents.columns if name != "body"]
    time, *measures = (F.col(f"parsed.hourly.{name}") for name in _ARRAYS)
    sorted_entries = F.sort_array(
        F.arrays_zip(
            time, F.sequence(F.lit(0), entry_count() - 1).alias("position"), *measures
        )
    )
    previous_times = F.slice(
        F.array_prepend("entries.time", None), 1, F.array_size("entries")
    )
    return (
        with_parsed_body(documents)
        .filter(~any_of(document_error_conditions().values()))
        .select(*passthrough_columns, sorted_entries.alias("entries"))
        .select(
            *passthrough_columns,
            F.inline(F.arrays_zip("entries", previous_times)).alias(
                "entry", "time_before"
            ),
        )
        .select(
            *passthrough_columns,
            "entry.position",
            "entry.time",
            *(decimal_number(f"entry.{name}").alias(name) for name in WEATHER_MEASURES),
            F.col("entry.time").eqNullSafe(F.col("time_before")).alias("is_repeat"),
        )
    )


def usable_times() -> Column:
    """Return a parsed document's time array, or null if the document is invalid."""
    return F.when(
        ~any_of(document_error_conditions().values()), F.col("parsed.hourly.time")
    )


def deduplicate_entries(parts: Column) -> Column:
    """Sort and deduplicate the ``times`` strings of all parts, keeping the first ``part`` and ``position`` of each."""

    def build_entries(part: Column, part_index: Column) -> Column:
        def build_entry(time: Column, position: Column) -> Column:
            return F.struct(
                time.alias("time"), part_index.alias("part"), position.alias("position")
            )

        return F.transform(part["times"], build_entry)

    def keep_first_per_time(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["time"].eqNullSafe(F.get(entries, i - 1)["time"]),
        )

    return evaluate_once(
        F.sort_array(F.flatten(F.transform(parts, build_entries))), keep_first_per_time
    )


def _map_to_json(
    members: Column, serialize_value: Callable[[Column, Column], Column]
) -> Column:
    """Serialize a map as a JSON object, calling ``serialize_value(key, value)`` for each value."""

    def serialize_member(member: Column) -> Column:
        quoted_key = F.regexp_extract(
            F.to_json(F.array(member["key"])), r"(?s)\A\[(.*)\]\z", 1
        )
        return F.concat(
            quoted_key,
            F.lit(":"),
            F.coalesce(serialize_value(member["key"], member["value"]), F.lit("null")),
        )

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(F.map_entries(members), serialize_member), ","),
        F.lit("}"),
    )


def merge_bodies(parts: Column, entries: Column) -> Column:
    """Return the first part's ``body`` with hourly arrays merged from all parts using ``deduplicate_entries`` output.

    JSON values are copied as is, even if invalid as measures. The first part's header and all of its arrays are
    preserved. If another part lacks one of those arrays, its hours are filled with nulls in that array.
    """

    def as_array(value: Column) -> Column:
        return F.try_variant_get(value, "$", "array<variant>")

    def serialize_body(hourly_maps: Column) -> Column:
        def serialize_array(name: Column, value: Column) -> Column:
            def merge_arrays(arrays: Column) -> Column:
                values = F.transform(
                    entries,
                    lambda entry: F.get(arrays[entry["part"]], entry["position"]),
                )
                return F.when(arrays[0].isNotNull(), F.to_json(values)).otherwise(
                    F.to_json(value)
                )

            return evaluate_once(
                F.transform(hourly_maps, lambda hourly: as_array(hourly[name])),
                merge_arrays,
            )

        def serialize_value(name: Column, value: Column) -> Column:
            return F.when(
                name == "hourly", _map_to_json(hourly_maps[0], serialize_array)
            ).otherwise(F.to_json(value))

        return _map_to_json(
            parse_json_struct(parts[0]["body"], "map<string, variant>"), serialize_value
        )

    hourly_objects = F.transform(
        parts,
        lambda part: parse_json_struct(part["body"], "hourly map<string, variant>")[
            "hourly"
        ],
    )
    return evaluate_once(hourly_objects, serialize_body)
