"""Time series window operations that avoid processing an entire series in a single task.

A series is the set of rows for one key, indexed by an integer *step* such as an hour or day number. It is
partitioned into chunks of consecutive steps, and only data at chunk boundaries is processed across chunks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, finite

RUN_CHUNK_STEPS = 512

# Chunk size as a multiple of the lookback. One row in this many is replicated to the next chunk.
_LOOKBACKS_PER_CHUNK = 12


def with_lookback_columns(
    df: DataFrame,
    key_cols: Sequence[str],
    step: ColumnOrName,
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    order: Column | None = None,
) -> DataFrame:
    """Add window columns that look back up to ``reach`` steps within each series.

    ``columns`` receives the window spec, ordered by ``step`` or by a finer-grained ``order`` consistent with it.
    Each chunk overlaps the previous one by ``reach`` steps, so older rows may or may not be in the window.
    """
    step = as_column(step)
    chunk_steps = reach * _LOOKBACKS_PER_CHUNK
    primary_chunk = F.floor(step / chunk_steps)
    window = Window.partitionBy(*key_cols, "_chunk").orderBy(
        step if order is None else order
    )
    return (
        df.withColumn(
            "_chunk",
            F.explode(F.sequence(primary_chunk, F.floor((step + reach) / chunk_steps))),
        )
        .withColumns(columns(window))
        .filter(F.col("_chunk") == primary_chunk)
        .drop("_chunk")
    )


def lag_by_steps(value: ColumnOrName, steps: int, window: WindowSpec) -> Column:
    """Return the value exactly ``steps`` steps earlier, or null if missing. Use in ``with_lookback_columns``."""
    return F.max(value).over(window.rangeBetween(-steps, -steps))


def trailing_mean(
    value: ColumnOrName, steps: int, end_offset: int, window: WindowSpec
) -> Column:
    """Return the mean of finite values over ``steps`` steps, ending ``end_offset`` steps before the current row.

    Use in ``with_lookback_columns``. Spark recomputes a sliding frame for every row, so this subtracts two
    cumulative sums, whose cost does not depend on the frame length.
    """
    value = finite(value)
    upper = window.rangeBetween(Window.unboundedPreceding, -end_offset)
    lower = window.rangeBetween(Window.unboundedPreceding, -end_offset - steps)
    trailing_sum = F.sum(value).over(upper) - F.coalesce(
        F.sum(value).over(lower), F.lit(0)
    )
    return F.try_divide(
        trailing_sum, F.count(value).over(upper) - F.count(value).over(lower)
    )


def aggregate_consecutive_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    step: str,
    agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    chunk_steps: int = RUN_CHUNK_STEPS,
) -> DataFrame:
    """Aggregate each maximal run of consecutive steps into one row (gaps and islands).

    Returns the key columns, ``first_step``, ``last_step``, ``previous_step`` (the end of the previous run, null
    for the first run) and the columns in ``agg_funcs``. Aggregation has two stages, so the functions must be
    associative, like ``sum`` and ``max``.

    Runs are first detected within chunks. Only each chunk's first and last runs are then merged across chunks.
    """
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in (agg_funcs or {}).items()
    ]

    chunk_window = Window.partitionBy(*key_cols, "_chunk").orderBy(step)
    partial_runs = (
        df.withColumn("_chunk", F.floor(F.col(step) / chunk_steps))
        .withColumns(
            {
                "_piece": F.col(step) - F.dense_rank().over(chunk_window),
                "_before": F.lag(step).over(chunk_window),
                "_after": F.lead(step).over(chunk_window),
            }
        )
        .groupBy(*key_cols, "_chunk", "_piece")
        .agg(
            F.min(step).alias("first_step"),
            F.max(step).alias("last_step"),
            F.max(F.when(F.col(step) - F.col("_before") > 1, F.col("_before"))).alias(
                "previous_step"
            ),
            F.bool_or(F.isnull("_before") | F.isnull("_after")).alias("_at_edge"),
            *agg_exprs,
        )
    )

    merge_window = Window.partitionBy(*key_cols, "_lane").orderBy("first_step")
    return (
        partial_runs.withColumn("_lane", F.when(~F.col("_at_edge"), F.col("_chunk")))
        .withColumn(
            "previous_step",
            F.coalesce("previous_step", F.lag("last_step").over(merge_window)),
        )
        .withColumn(
            "_run",
            F.count_if(F.col("first_step") - F.col("previous_step") > 1).over(
                merge_window
            ),
        )
        .groupBy(*key_cols, "_lane", "_run")
        .agg(
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
            F.min_by("previous_step", "first_step").alias("previous_step"),
            *agg_exprs,
        )
        .drop("_lane", "_run")
    )


def run_length() -> Column:
    """Return the number of steps in a run produced by ``aggregate_consecutive_runs``."""
    return (F.col("last_step") - F.col("first_step") + 1).cast("int")
