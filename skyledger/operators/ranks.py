"""Exact ranks and quantiles for groups of any size.

Spark's built-in ``percentile`` and ``rank`` process each group in a single task. This module first aggregates to
value counts and buckets them into narrow value ranges (bands). One window runs over each group's band totals and
another within each band, so a task only needs to handle one band's distinct values at a time.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, any_of, as_column

# Bands are log-scaled. At this resolution each one spans about 2% of its value.
_BANDS_PER_DOUBLING = 32

RankFn = Callable[[Column], Column]


def value_counts(
    df: DataFrame,
    key_cols: Sequence[str],
    value: ColumnOrName,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key and non-null ``value``, with its frequency in ``copies``."""
    value = as_column(value)
    frequency = F.count("*") if weight is None else F.sum(weight)
    return (
        df.filter(value.isNotNull())
        .groupBy(*key_cols, value.alias("value"))
        .agg(frequency.alias("copies"))
    )


def _with_band(counts_df: DataFrame) -> DataFrame:
    magnitude = F.rint(F.log2(1 + F.abs("value")) * _BANDS_PER_DOUBLING)
    return counts_df.withColumn("_band", F.signum("value") * magnitude)


def _band_offsets(banded_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each band's rank range ``(_offset, _end]`` and its group's ``size``."""
    window = Window.partitionBy(*key_cols)
    end_rank = F.sum("copies").over(window.orderBy("_band"))
    return (
        banded_df.groupBy(*key_cols, "_band")
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "_offset": end_rank - F.col("copies"),
                "_end": end_rank,
                "size": F.sum("copies").over(window),
            }
        )
        .drop("copies")
    )


def _with_last_rank(
    banded_df: DataFrame, offsets_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    band_window = Window.partitionBy(*key_cols, "_band").orderBy("value")
    last_rank = F.col("_offset") + F.sum("copies").over(band_window)
    return banded_df.join(offsets_df, [*key_cols, "_band"]).withColumn(
        "_last_rank", last_rank
    )


def count_greater_values(counts_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """For each row of ``value_counts`` output, count the strictly ``greater`` values in its group."""
    banded_df = _with_band(counts_df)
    ranked_df = _with_last_rank(banded_df, _band_offsets(banded_df, key_cols), key_cols)
    return ranked_df.select(
        *key_cols, "value", (F.col("size") - F.col("_last_rank")).alias("greater")
    )


def values_at_ranks(
    counts_df: DataFrame, key_cols: Sequence[str], rank_fns: Mapping[str, RankFn]
) -> DataFrame:
    """Return each group's ``size`` and its values at the named ranks, given ``value_counts`` output.

    Each rank function maps the group size to a 1-based rank in ascending order.
    """
    ranks = {name: rank_fn(F.col("size")) for name, rank_fn in rank_fns.items()}
    banded_df = _with_band(counts_df)
    contains_rank = any_of(
        rank.between(F.col("_offset") + 1, F.col("_end")) for rank in ranks.values()
    )
    ranked_df = _with_last_rank(
        banded_df, _band_offsets(banded_df, key_cols).filter(contains_rank), key_cols
    )
    return ranked_df.groupBy(*key_cols).agg(
        F.max("size").alias("size"),
        *(
            F.min(F.when(F.col("_last_rank") >= rank, F.col("value"))).alias(name)
            for name, rank in ranks.items()
        ),
    )


def nearest_rank(percent: int) -> RankFn:
    """Return the rank function for a percentile using the nearest-rank method."""
    return lambda size: F.ceil(size * percent / 100)


def medians(counts_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and ``median`` (mean of the middle values), given ``value_counts`` output."""
    df = values_at_ranks(
        counts_df,
        key_cols,
        {"lower": nearest_rank(50), "upper": lambda size: F.floor(size / 2) + 1},
    )
    return df.select(
        *key_cols, "size", (F.col("lower") / 2 + F.col("upper") / 2).alias("median")
    )


def approximate_percentiles(
    df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    size: str,
    accuracy: int = 1000,
) -> DataFrame:
    """Return each group's exact ``size`` and percentiles (e.g. ``p05``) within ``1 / accuracy`` relative rank error."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], accuracy
    )
    agg_df = df.groupBy(*key_cols).agg(
        F.count(value_col).alias(size), estimates.alias("_estimates")
    )
    return agg_df.select(
        *key_cols,
        size,
        *(F.col("_estimates")[i].alias(f"p{p:02d}") for i, p in enumerate(percents)),
    )
