"""Helpers for running checkpointed streaming queries.

By default, a query processes the data available at startup and then stops, which suits scheduled jobs. With a
trigger interval such as ``every="10 seconds"``, it runs indefinitely.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.lake import Table

BatchHandler = Callable[[DataFrame, int], None]


def _writer(stream: DataFrame, checkpoint: str, every: str | None) -> DataStreamWriter:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Process each micro-batch with ``handler``.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID, so ``handler`` must
    be idempotent.
    """
    _await_termination(
        _writer(stream, checkpoint, every)
        .outputMode(output_mode)
        .foreachBatch(handler)
        .start()
    )


def append_stream_to_table(
    stream: DataFrame, checkpoint: str, table: Table, every: str | None = None
) -> None:
    """Append a stream using Spark's exactly-once file sink. This query must be the table's only writer."""
    writer = _writer(table.spec.with_partition_columns(stream), checkpoint, every)
    _await_termination(
        writer.format("parquet")
        .partitionBy(*table.spec.partition_names)
        .toTable(table.name)
    )
