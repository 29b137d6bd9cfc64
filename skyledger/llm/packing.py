"""Pack documents into training sequences using non-negative least squares.

Texts are tokenized once, split into segments and materialized. Only the histogram of segment sizes is collected to
the driver. The resulting plan assigns the n-th segment of each size to a sequence, so token ids are shuffled only
once, by sequence.

Some lengths cannot fill a window in any combination, for example many copies of a text slightly longer than half a
window. Only those segments are concatenated and split at window boundaries.
"""

from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import doc_id, join_narrow_table
from skyledger.llm.packing_plan import (
    PackingStrategy,
    split_plan_by_padding,
    plan_packing,
)
from skyledger.llm.tasks import Batches, map_batches, iter_text_chunks, to_utf8_bytes
from skyledger.llm.tokens import ENCODING_CHUNK_BYTES, ID_TYPE, Vocabulary, encoder_for
from skyledger.llm.words import concat_ranges
from skyledger.session import materialize_as_parquet

_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, size long, place long, ids binary"
_SLOT_SCHEMA = "size long, first_rank long, end_rank long, first_position long, per_stride long, stride long"


def _split_into_segments(
    batches: Batches, vocabulary: Vocabulary, window: int, sizes: int
) -> Batches:
    """Split each text into full windows and a remainder. ``place`` indexes the segments of each size within a task."""
    encoder = encoder_for(vocabulary)
    size_counts = np.zeros(sizes + 1, np.int64)
    for batch, texts in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
        encoded = [np.frombuffer(ids, ID_TYPE) for ids in encoder.encode(texts)]
        token_counts = np.array([len(ids) for ids in encoded])
        segment_counts = -(-token_counts // window)
        doc_indices, start = (
            np.repeat(np.arange(len(texts)), segment_counts),
            concat_ranges(segment_counts) * window,
        )
        length = np.minimum(token_counts[doc_indices] - start, window)
        size = -(-length * sizes // window)
        local_rank = (
            size_counts[size] + pd.Series(size).groupby(size).cumcount().to_numpy()
        )
        size_counts += np.bincount(size, minlength=len(size_counts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[doc_indices],
                "size": size,
                "place": local_rank,
                "ids": [
                    encoded[doc_index][offset : offset + window].tobytes()
                    for doc_index, offset in zip(doc_indices, start)
                ],
            }
        )


def _allocate_slots(
    plan: Counter[PackingStrategy],
    residual_histogram: Counter[int],
    window: int,
    sizes: int,
) -> list[tuple[int, ...]]:
    """Map the rank ranges of each segment size to token positions, measured from the start of the first sequence.

    All segments in a packing strategy get their sequence's start position. Residual segments are placed consecutively.
    """
    slots, next_rank, position = [], Counter(), 0

    def add_slot(size: int, per_stride: int, num_strides: int, stride: int) -> None:
        slots.append(
            (
                size,
                next_rank[size],
                next_rank[size] + per_stride * num_strides,
                position,
                per_stride,
                stride,
            )
        )
        next_rank[size] += per_stride * num_strides

    for strategy, num_windows in sorted(plan.items()):
        for size, per_window in Counter(strategy).items():
            add_slot(size, per_window, num_windows, window)
        position += num_windows * window
    for size, num_segments in sorted(residual_histogram.items(), reverse=True):
        max_length = size * window // sizes
        add_slot(size, 1, num_segments, max_length)
        position += num_segments * max_length
    return slots


def _split_at_window_boundaries(segments: DataFrame, window: int) -> DataFrame:
    """Assign each segment to a sequence by ``position``, moving any overflow to a new segment in the next sequence."""
    remaining_capacity = window - F.col("position") % window
    skipped = F.col("skipped")
    bytes_per_id = ID_TYPE.itemsize
    split_offsets = F.when(
        F.col("length") > remaining_capacity, F.array(F.lit(0), remaining_capacity)
    ).otherwise(F.array(F.lit(0)))
    length = F.when(skipped == 0, F.least("length", remaining_capacity)).otherwise(
        F.col("length") - skipped
    )
    return segments.withColumn("skipped", F.explode(split_offsets)).withColumns(
        {
            "sequence_id": F.expr(f"(position + skipped) div {window}"),
            "start": F.col("start") + skipped,
            "length": length,
            "ids": F.substring(
                "ids",
                (bytes_per_id * skipped + 1).cast("int"),
                (bytes_per_id * length).cast("int"),
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    max_depth: int = 3,
    sizes: int = 256,
    max_padding: float = 0.02,
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``window`` ids and return one row per segment.

    Each segment has ``doc_id``, its ``start`` and ``length`` within the document, ``doc_tokens``, ``sequence_id``,
    its ``offset`` within the sequence, ``ids`` (little-endian uint32) and their checksum ``ids_crc32``. Documents are
    split into full windows and a remainder. For planning, lengths are rounded up to one of ``sizes`` buckets, and
    least squares selects among combinations of at most ``max_depth`` of them. If a window's padding fraction would
    exceed ``max_padding``, its segments may be split once more; a value of 1 disables this. Which segments of a given
    size are packed together depends on the input partitioning.

    A null or empty text is encoded as just the end-of-text token. Every row is packed, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns no segments.
    """
    sizes = min(sizes, window)
    texts = docs.select(doc_id(), to_utf8_bytes(F.make_valid_utf8("text")))
    raw_segments = map_batches(
        texts,
        partial(
            _split_into_segments, vocabulary=vocabulary, window=window, sizes=sizes
        ),
        _SEGMENT_SCHEMA,
    )
    segments = materialize_as_parquet(
        raw_segments.withColumn("shard", F.spark_partition_id())
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("shard")
    ) - F.col("count")
    shard_counts = materialize_as_parquet(
        segments.groupBy("size", "shard").count().withColumn("earlier", rank_offset)
    )
    histogram = dict(shard_counts.groupBy("size").agg(F.sum("count")).collect())
    plan, residual_histogram = split_plan_by_padding(
        plan_packing(histogram, sizes, max_depth), sizes, max_padding
    )
    # Safe to broadcast: a plan has at most a few strategies per size, regardless of the number of segments.
    slots = F.broadcast(
        docs.sparkSession.createDataFrame(
            _allocate_slots(plan, residual_histogram, window, sizes), _SLOT_SCHEMA
        )
    )

    positioned_segments = (
        join_narrow_table(segments, shard_counts, ["size", "shard"])
        .withColumn("rank", F.col("earlier") + F.col("place"))
        .join(slots, "size")
        .where(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        )
        .withColumn(
            "position",
            F.expr("first_position + ((rank - first_rank) div per_stride) * stride"),
        )
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return (
        _split_at_window_boundaries(positioned_segments, window)
        .withColumn("ids_crc32", F.crc32("ids"))
        .withColumn("offset", F.sum("length").over(window_spec) - F.col("length"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence, without an additional shuffle.

    ``ids`` is padded to ``window`` ids, and ``n_tokens`` counts the non-padding ones. The arrays ``doc_ids``,
    ``starts`` and ``lengths`` describe the segments in order, as needed to build an attention mask.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.start").alias("starts"),
        F.col("parts.length").alias("lengths"),
        "n_tokens",
        F.rpad(
            ids, window * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
    )
