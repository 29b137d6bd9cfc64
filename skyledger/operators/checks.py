"""Metrics for data quality checks. File-based tables do not enforce constraints, so jobs validate them.

A *metric* is a single-row DataFrame with one column, ``observed``. Metrics are evaluated lazily, and
``build_check_report`` unions any number of them into a single query plan.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.errors import DataQualityError
from skyledger.functions.columns import any_of


def _count_by_key(
    df: DataFrame, key_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("_rows")
    )


def _sum_counts(counts_df: DataFrame, count_col: str) -> DataFrame:
    return counts_df.agg(F.coalesce(F.sum(count_col), F.lit(0)).alias("observed"))


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("observed"))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``duplicate_count``."""
    return (
        _count_by_key(df, key_cols)
        .filter(F.col("_rows") > 1)
        .withColumnRenamed("_rows", "duplicate_count")
    )


def count_duplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count all rows with a duplicated key. As in SQL, null keys are not considered equal."""
    return _sum_counts(
        find_duplicate_keys(df.dropna(subset=list(key_cols)), key_cols),
        "duplicate_count",
    )


def count_orphans(
    df: DataFrame,
    parent_df: DataFrame,
    key_cols: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Count rows whose foreign key is null or missing from ``parent_df``, weighted by ``weight`` if given.

    Rows are aggregated before the join, so a hot key is looked up only once.
    """
    parent_keys = parent_df.select(*key_cols).distinct()
    return _sum_counts(
        _count_by_key(df, key_cols, weight).join(
            parent_keys, list(key_cols), "left_anti"
        ),
        "_rows",
    )


def null_counts(columns: Iterable[str]) -> dict[str, Column]:
    """Return a null-count aggregate per column. Empty input yields null, since nothing was measured."""
    return {name: F.sum(F.isnull(name).cast("long")) for name in columns}


def exceeds_max_length(limits: Mapping[str, int]) -> Column:
    """Return a non-null predicate that is true if any string column exceeds its character limit."""
    return F.coalesce(
        any_of(F.length(name) > limit for name, limit in limits.items()), F.lit(False)
    )


def build_check_report(metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the metrics into a report with one row per ``check_name``."""
    metric_dfs = (
        df.select(F.lit(name).alias("check_name"), "*") for name, df in metrics.items()
    )
    return reduce(DataFrame.union, metric_dfs)


def assert_checks_passed(
    report_df: DataFrame, subject: str, name_col: str = "check_name"
) -> None:
    """Raise ``DataQualityError`` unless every check has ``passed``. Expects one report row per check."""
    failed_checks = [row[name_col] for row in report_df.collect() if not row["passed"]]
    if failed_checks:
        raise DataQualityError(subject, failed_checks)
