"""DataFrame transformations for merges: upserts, change detection and surrogate key assignment."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of key hashes to broadcast. Each takes 8 bytes regardless of the key schema.
MAX_BROADCAST_KEYS = 1_000_000

_ID_BUCKETS = 65_536


def find_new_rows(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    source_count: int | None = None,
) -> DataFrame:
    """Return the source rows whose key does not exist in the target.

    If ``source_count`` is given and small enough, the source key hashes are broadcast to pre-filter the target,
    so a small batch never shuffles a large table. Otherwise both sides are shuffled.
    """
    target_keys = target.select(*key_cols)
    if source_count is not None and source_count <= MAX_BROADCAST_KEYS:
        source_hashes = source.select(F.xxhash64(*key_cols).alias("_hash"))
        target_keys = target_keys.join(
            F.broadcast(source_hashes),
            F.xxhash64(*key_cols) == F.col("_hash"),
            "left_semi",
        )
    return source.join(target_keys, list(key_cols), "left_anti")


def replace_groups(
    target: DataFrame, source: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace the target rows of each group present in the source, leaving other groups unchanged."""
    return target.join(
        source.select(*group_cols).distinct(), list(group_cols), "left_anti"
    ).unionByName(source)


def _join_old_and_new(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on the key, packing other columns into structs to distinguish missing from all-null rows."""
    row = F.struct(*(name for name in old.columns if name not in key_cols))
    return old.select(*key_cols, row.alias("_old")).join(
        new.select(*key_cols, row.alias("_new")), list(key_cols), "full"
    )


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    keep: Collection[str] = (),
) -> DataFrame:
    """Insert new keys and update existing ones, including with nulls. Both inputs must be unique by key.

    Columns in ``keep`` are set on insert and never updated.
    """
    prefer_old = F.coalesce("_old", "_new")
    prefer_new = F.coalesce("_new", "_old")
    merged_cols = (
        (prefer_old if c in keep else prefer_new)[c].alias(c)
        for c in target.columns
        if c not in key_cols
    )
    return _join_old_and_new(target, source, key_cols).select(*key_cols, *merged_cols)


def find_changed_rows(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], gone: str
) -> DataFrame:
    """Return inserted, updated and deleted rows, flagging deletes in the column named by ``gone``."""
    diff = _join_old_and_new(old, new, key_cols).filter(
        ~F.col("_old").eqNullSafe(F.col("_new"))
    )
    return diff.withColumn("_row", F.coalesce("_new", "_old")).select(
        *key_cols, "_row.*", F.isnull("_new").alias(gone)
    )


def with_surrogate_keys(
    df: DataFrame,
    id_col: str,
    key_cols: Sequence[str],
    after: int,
    then_by: Iterable[str] = (),
) -> DataFrame:
    """Add unique surrogate keys greater than ``after``. For equal ``key_cols``, IDs increase in ``then_by`` order.

    Rows are hashed into n buckets, each of which assigns every n-th ID. This avoids a global sort, is deterministic
    across task retries and, unlike 64-bit hashes, cannot collide over billions of rows. IDs are not contiguous.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_ID_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols, *then_by))
        .cast("long")
        - 1
    )
    return df.withColumn(id_col, row_index * _ID_BUCKETS + bucket + (after + 1))


def reserved_id_count(row_count: int) -> int:
    """Return the ID range size for ``merge_with_surrogate_keys``: twice the mean count per bucket, plus headroom."""
    return (2 * row_count // _ID_BUCKETS + 64) * _ID_BUCKETS


def merge_with_surrogate_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    precedence_col: str,
    keep: Collection[str],
    id_col: str,
    id_range: range,
) -> DataFrame:
    """Merge existing and incoming rows into one row per key in a single shuffle.

    Existing rows must have a null ``precedence_col``. Values come from the highest-precedence row, except that
    ``id_col`` and the ``keep`` columns are preserved from the existing row. Only new keys are assigned IDs from
    ``id_range``, using the same bucketing as ``with_surrogate_keys``.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_ID_BUCKETS))
    key_struct = F.struct(*key_cols)
    window = Window.partitionBy("_lane").orderBy(*key_cols, precedence_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_first, is_last = (
        ~key_struct.eqNullSafe(offset_fn(key_struct).over(window))
        for offset_fn in (F.lag, F.lead)
    )
    first_values = F.last(
        F.when(F.col("_opens"), F.struct(id_col, *keep)), ignorenulls=True
    ).over(running_window)
    new_key_index = (
        F.count_if(F.col("_opens") & F.isnotnull(precedence_col)).over(running_window)
        - 1
    )
    new_id = F.col("_turn") * _ID_BUCKETS + F.col("_lane") + id_range.start
    checked_id = F.when(new_id < id_range.stop, new_id).otherwise(
        F.raise_error("The reserved ids are used up.")
    )
    return (
        df.withColumn("_lane", bucket)
        .withColumns({"_opens": is_first, "_closes": is_last})
        .withColumns({"_oldest": first_values, "_turn": new_key_index})
        .filter("_closes")
        .withColumns({name: F.col(f"_oldest.{name}") for name in keep})
        .withColumn(id_col, F.coalesce(f"_oldest.{id_col}", checked_id))
        .select(*df.columns)
    )
