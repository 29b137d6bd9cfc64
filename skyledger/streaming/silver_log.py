"""Batch log for the air-quality Silver job, which also persists the job's event-time high-water mark.

Timestamps are held as epoch microseconds to avoid conversion through the local time zone.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.air import is_valid_event
from skyledger.functions.times import timestamp_literal
from skyledger.operators.reshape import create_single_row_df
from skyledger.schemas import columns_of_type
from skyledger.sources.lake import Lake
from skyledger.sources.layout import TableSpec, partition_by_utc_date

_COUNTS = ("batch_id", "received", "valid", "late")

SILVER_BATCHES = TableSpec(
    "air_silver",
    "batches",
    "Rows received per Silver batch, and a line without counts for each run that finished",
    {
        **columns_of_type(_COUNTS, "bigint"),
        **columns_of_type(("newest_time", "settled_time", "logged_at"), "timestamp"),
    },
    partitions=(partition_by_utc_date("logged_date", "logged_at"),),
    tiny=True,
)


@dataclass(frozen=True)
class BatchFigures:
    """Batch metrics: counts of received, valid and valid-but-late rows, plus the latest valid event time."""

    received: int
    valid: int
    late: int
    latest: int | None

    @classmethod
    def of(cls, bronze: DataFrame, is_late: Column) -> "BatchFigures":
        valid_event_time = F.when(is_valid_event(), F.unix_micros("timestamp_utc"))
        metrics = bronze.agg(
            F.count("*"),
            F.count(valid_event_time),
            F.count(F.when(is_late, valid_event_time)),
            F.max(valid_event_time),
        )
        return cls(*metrics.first())


class SilverBatchLog:
    """Tracks the maximum valid event time across all batches (``newest``) and across completed runs (``settled``)."""

    def __init__(self, lake: Lake):
        self._table = lake.table(SILVER_BATCHES)
        high_water_marks = (
            F.unix_micros(F.max(name)) for name in ("newest_time", "settled_time")
        )
        self._newest, self._settled = (
            self._table.read_last_partition().agg(*high_water_marks).first()
        )

    def is_late(self, lateness: timedelta | None) -> Column:
        """Return a predicate for rows at least ``lateness`` behind the high-water mark of completed runs.

        The high-water mark is truncated to milliseconds to match Spark's watermark precision.
        """
        if lateness is None or self._settled is None:
            return F.lit(False)
        return (
            F.col("timestamp_utc")
            <= timestamp_literal(self._settled // 1000 * 1000) - lateness
        )

    def record_batch(self, batch_id: int, metrics: BatchFigures) -> None:
        self._newest = max(
            (time for time in (self._newest, metrics.latest) if time is not None),
            default=None,
        )
        self._append(
            batch_id=batch_id,
            received=metrics.received,
            valid=metrics.valid,
            late=metrics.late,
        )

    def close_run(self) -> None:
        if self._settled != self._newest:
            self._settled = self._newest
            self._append(**dict.fromkeys(_COUNTS))

    def _append(self, **counts: int | None) -> None:
        timestamps = {
            "newest_time": timestamp_literal(self._newest),
            "settled_time": timestamp_literal(self._settled),
        }
        self._table.append(
            create_single_row_df(
                self._table.spark, **counts, **timestamps, logged_at=F.now()
            )
        )
