"""Shuffle pairs of 64-bit integers in blocks, since one row per pair would cost several times the payload size.

Each task serializes the pairs destined for the same bucket into one binary block. A single repartition by
bucket then routes the blocks to their target partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.tasks import Batches
from skyledger.llm.words import mark_run_starts

SHUFFLE_BLOCK_SCHEMA = "bucket int, kind int, contents binary"

_MAX_TASKS = 200_000


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize records in byte-transposed order, so equal bytes are adjacent and compress well in the shuffle."""
    return np.ascontiguousarray(records).view(np.uint8).T.tobytes()


def _deserialize_records(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, np.uint8).reshape(16, -1).T.copy().view(np.int64)


def _build_shuffle_blocks(
    records: np.ndarray, buckets: np.ndarray, kind: int
) -> Batches:
    if len(records):
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
        yield pa.record_batch(
            {
                "bucket": buckets[order[bucket_starts]].astype(np.int32),
                "kind": np.full(len(bucket_starts), kind, np.int32),
                "contents": [
                    _serialize_records(block)
                    for block in np.split(records[order], bucket_starts[1:])
                ],
            }
        )


def decode_shuffle_blocks(blocks: pa.RecordBatch) -> np.ndarray:
    """Deserialize shuffle blocks into a single matrix with one row per pair."""
    return np.concatenate(
        [_deserialize_records(payload.as_py()) for payload in blocks["contents"]]
    )


def _iter_runs(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        boundaries = [
            *np.flatnonzero(
                mark_run_starts(batch["bucket"].to_numpy(), batch["kind"].to_numpy())
            ),
            len(batch),
        ]
        yield from (
            (batch["kind"][start].as_py(), batch[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        )


def iter_buckets(batches: Batches) -> Iterator[Iterator[tuple[int, pa.RecordBatch]]]:
    """Yield an iterator of ``(kind, batch)`` runs for each bucket in a partition of ``BucketRouter.gather`` output."""
    return (
        runs
        for _, runs in groupby(
            _iter_runs(batches), lambda run: run[1]["bucket"][0].as_py()
        )
    )


@dataclass(frozen=True)
class BucketRouter:
    """Routes pairs to a fixed number of ``buckets``. Tasks build blocks with ``send``, and ``gather`` shuffles them."""

    buckets: int

    def send(self, pairs: np.ndarray, buckets: np.ndarray, kind: int) -> Batches:
        """Serialize pairs into one shuffle block per destination bucket."""
        return _build_shuffle_blocks(pairs, buckets.astype(np.int64), kind)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by ``bucket`` and sort each partition by ``bucket`` and ``kind``."""
        return df.repartitionById(
            min(self.buckets, _MAX_TASKS), "bucket"
        ).sortWithinPartitions("bucket", "kind")
