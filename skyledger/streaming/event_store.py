"""Idempotent event inserts whose cost scales with batch size rather than table size.

A redelivered event may have a different timestamp, so the stored row can be in any date partition. An index of ID
hashes identifies the candidate partitions. Most IDs are new, and without an index match no stored events are read.
Matches are verified against the actual IDs, so a hash collision causes extra reads but never drops an event.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_date
from skyledger.operators.merge import find_new_rows
from skyledger.session import cached
from skyledger.sources.lake import Lake
from skyledger.sources.layout import TableSpec, partition_by_value
from skyledger.streaming.runner import run_foreach_batch

NUM_BUCKETS = 64
MAX_RECENT_FILES = 64
MAX_PUSHDOWN_HASHES = 20_000

# New entries are staged here and moved to their hash buckets in bulk, so a run adds one file rather than one per bucket.
_RECENT_BUCKET = -1


def build_index_spec(events_spec: TableSpec) -> TableSpec:
    """Return the table spec for an event table's ID hash index."""
    return TableSpec(
        events_spec.layer,
        f"{events_spec.name}_index",
        "The hash of each stored event id, with the date on which the event lies",
        {"id_hash": "bigint", "event_date": "date", "bucket": "int"},
        partitions=(partition_by_value("bucket"),),
        sort_by=("id_hash",),
        row_group_mb=8,
        bloom_filter="id_hash",
    )


class EventStore:
    """Deduplicating writer for a date-partitioned event table, scoped to a single run.

    On initialization, the index is updated with files added by any writer. Date partitions written during the
    run are tracked and scanned in full.
    """

    def __init__(self, lake: Lake, spec: TableSpec):
        self._lake, self._table = lake, lake.table(spec)
        self._has_history = not self._table.is_empty()
        self._written_dates = set()
        if self._has_history:
            self._update_index()

    def _update_index(self) -> None:
        """Index newly added events. Duplicate entries from a replay are harmless."""
        index = self._lake.table(build_index_spec(self._table.spec))
        recent_partition = f"bucket={_RECENT_BUCKET}"
        index_columns = (
            F.xxhash64("event_id"),
            utc_date("timestamp_utc"),
            F.lit(_RECENT_BUCKET),
        )
        entries = self._table.stream().select(*index_columns).toDF(*index.spec.columns)
        run_foreach_batch(
            entries,
            self._lake.checkpoint(f"{index.spec.layer}_index"),
            lambda batch_df, _: index.append(batch_df),
        )
        if index.count_files(recent_partition) > MAX_RECENT_FILES:
            index.append(
                index.read_partitions([recent_partition]).withColumn(
                    "bucket", F.pmod("id_hash", F.lit(NUM_BUCKETS))
                )
            )
            index.clear_partition(_RECENT_BUCKET)

    def index_entries(self, events: DataFrame, max_event_count: int) -> DataFrame:
        """Return the index entries matching the ID hashes of ``events``.

        ``max_event_count`` is an upper bound on the input row count. For small inputs, the hashes are pushed down
        to the Bloom filters.
        """
        index = self._lake.table(build_index_spec(self._table.spec))
        hashes = events.select(F.xxhash64("event_id").alias("id_hash"))
        if max_event_count > MAX_PUSHDOWN_HASHES:
            return index.read().join(hashes, "id_hash", "left_semi")
        hash_values = [value for (value,) in hashes.collect()]
        buckets = {_RECENT_BUCKET, *(value % NUM_BUCKETS for value in hash_values)}
        entries = index.read_partitions(f"bucket={bucket}" for bucket in buckets)
        return entries.filter(
            f"id_hash IN ({', '.join(f'{value}L' for value in hash_values or [0])})"
        )

    def possible_copies(self, events: DataFrame, max_event_count: int) -> DataFrame:
        """Return stored events from the date partitions that may contain duplicates of ``events``."""
        if not self._has_history:
            return self._table.read()
        (dates,) = (
            self.index_entries(events, max_event_count)
            .agg(F.collect_set("event_date"))
            .first()
        )
        return self._table.read_partitions(
            f"event_date={day}" for day in self._written_dates.union(dates)
        )

    def insert_new(self, events: DataFrame, max_event_count: int) -> None:
        """Append events whose ID is not already stored.

        ``events`` must be deduplicated by ID and contain at most ``max_event_count`` rows.
        """
        if self._table.is_empty():
            self._table.append(events)
            return
        with cached(events):
            self._table.append(
                find_new_rows(
                    events,
                    self.possible_copies(events, max_event_count),
                    ["event_id"],
                    max_event_count,
                )
            )
            self._written_dates.update(
                *events.agg(F.collect_set(utc_date("timestamp_utc"))).first()
            )
