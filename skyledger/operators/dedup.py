"""Deduplication and top-N selection by key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    key_cols: Iterable[str],
    n: int,
    rank_col: str,
    *order_by: ColumnOrName
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle: each input task emits at most
    ``n`` rows per key, so a key with millions of duplicates does not overload one task. Unlike ``min_by``
    over a struct, it also allows unused columns to be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key_cols: Iterable[str], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, key_cols, 1, "_position", *order_by).drop("_position")
