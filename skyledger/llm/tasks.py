"""Helpers for running NumPy code in Spark tasks on text chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import add_package_to_worker_path

CHUNK_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, aliased as ``text``. Null is treated as empty."""
    return F.coalesce(text, F.lit("")).cast("binary").alias("text")


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers across tasks, and allocators retain their peak allocation. Without this, an idle worker
    would hold that executor memory through all later stages, even those that run no Python.
    """
    pa.default_memory_pool().release_unused()
    # The system pool trims the C heap, which is where NumPy allocates.
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition, then release unused memory."""

    def apply_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide ``texts`` into chunks of about ``chunk_bytes``. Individual texts are never split."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // chunk_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(rows, texts)`` for each chunk of rows with about ``chunk_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in chunk_ranges(batch["text"], chunk_bytes):
            yield batch[row_slice], batch["text"][row_slice].to_pylist()


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values
    )


def to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert fixed-width binary values to a byte matrix with one row per value."""
    fixed = values.cast(pa.binary(width))
    return np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    ).reshape(-1, width)
