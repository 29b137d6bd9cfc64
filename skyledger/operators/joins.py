"""Salted, lookup and as-of joins for cases where Spark lacks built-in support or skew handling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import total
from skyledger.functions.times import to_hour_index
from skyledger.operators.series import with_lookback_columns

SALT_BUCKETS = 8
MAX_BROADCAST_BYTES = 32 * 2**20


def salted_join(
    df: DataFrame,
    agg_df: DataFrame,
    key_cols: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to per-key aggregates, salting the join key to distribute it across tasks.

    Adaptive query execution (AQE) cannot split a hot key when the other side is aggregated on the same key.
    The salt, a hash of ``spread_by``, provides an initial split and forces a separate shuffle on both sides,
    which AQE can then split further or convert to a broadcast join.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    replicated_df = agg_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*key_cols, "_salt"], how).drop("_salt")


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of primitive columns: 8 bytes per field plus string data."""
    string_sizes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, sql_type in df.dtypes
        if sql_type == "string"
    )
    return (
        df.agg(F.sum(total([F.lit(8 + 8 * len(df.columns)), *string_sizes]))).first()[0]
        or 0
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a large DataFrame to a lookup table that is usually small but grows with the data.

    Eagerly computes the lookup's size, then uses a broadcast join if it fits and a salted join otherwise.
    """
    if _size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(key_cols), how)
    return salted_join(df, lookup_df, key_cols, spread_by, how)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_time: str,
    right_time: str,
    max_age_hours: int,
) -> DataFrame:
    """Left join each row to the latest right row for its key at or before its time, within ``max_age_hours``.

    The time columns must hold wall-clock times and have different names. Each right row is valid until it is
    superseded or expires, and is exploded into hourly buckets over that interval. This allows an equi-join on
    key and hour in which each left row has at most one match.
    """
    start_hour = to_hour_index(right_time)
    intervals = with_lookback_columns(
        right,
        key_cols,
        step=-start_hour,
        reach=max_age_hours,
        order=F.desc(right_time),
        columns=lambda desc_window: {
            "_replaced_at": F.lag(right_time).over(desc_window)
        },
    )
    end_hour = F.least(
        start_hour + max_age_hours,
        to_hour_index(F.col("_replaced_at") - timedelta(microseconds=1)),
    )
    key_aliases = {name: f"_right_{name}" for name in key_cols}
    hourly = intervals.withColumn(
        "_hour", F.explode(F.sequence(start_hour, end_hour))
    ).withColumnsRenamed(key_aliases)

    left_ts = F.col(left_time)
    # Null timestamps never match. Use a row hash as their hour bucket to avoid null-key skew.
    left_hour = F.coalesce(to_hour_index(left_ts), F.xxhash64(*left.columns))
    join_conditions = [
        *(F.col(name) == F.col(alias) for name, alias in key_aliases.items()),
        left_hour == F.col("_hour"),
        left_ts.between(
            F.col(right_time), F.col(right_time) + timedelta(hours=max_age_hours)
        ),
        F.isnull("_replaced_at") | (left_ts < F.col("_replaced_at")),
    ]
    return left.join(hourly, join_conditions, "left").drop(
        "_hour", "_replaced_at", *key_aliases.values()
    )
