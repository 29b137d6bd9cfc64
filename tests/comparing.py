"""Helpers for comparing Spark results with DuckDB results, other DataFrames and hand-written expected rows."""

import math
import re
import unicodedata
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# The reference SQL cannot reproduce ingestion timestamps, sequential ids or hash keys. Other tests cover them.
IGNORED_COLUMNS = {
    "ingested_at_utc",
    "ingestion_timestamp",
    "weather_id",
    "location_key",
    "source_key",
}


def tidy(text: str) -> str:
    return " ".join(
        "".join(
            c
            for c in unicodedata.normalize("NFKD", text)
            if unicodedata.combining(c) == 0
        ).split()
    )


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function("tidy", tidy)
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the row order."""
    exact_key = tuple(
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )
    return exact_key, tuple(
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        ),
        key=_sort_key,
    )


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect sorted tuples, with TIMESTAMP in UTC and TIMESTAMP_NTZ naive regardless of the system time zone."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerances: Sequence[float] = ()
) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        cells = zip(
            actual_row,
            expected_row,
            tolerances or [1e-9] * len(actual_row),
            strict=True,
        )
        assert actual_row == expected_row or all(
            _values_match(*cell) for cell in cells
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> dict[str, str]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_timestamp(dtype):
            return "instant" if dtype.tz else "wall clock"
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return {field.name: format_type(field.type) for field in table.schema}


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and values match DuckDB's. Columns rounded to 2 decimals allow 0.01 for rounding ties."""
    expected = run_duckdb_query(sql, data_dir)
    assert set(df.columns) - set(expected.column_names) <= IGNORED_COLUMNS
    actual = df.toArrow().select(expected.column_names)
    assert _column_types(actual) == _column_types(expected)
    rounded_columns = re.findall(r"round\(\S+, 2\) AS (\w+)", sql)
    tolerances = [
        1e-9 + 0.01 * (name in rounded_columns) for name in expected.column_names
    ]
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected), tolerances)
