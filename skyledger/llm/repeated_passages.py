"""Remove passages that appear in an earlier document, using Rabin-Karp hashes of sliding word windows.

Windows are shuffled in packed blocks to hash buckets, at about nine bytes per window. Each text chunk emits a window
to its hash bucket only once, for its earliest document, so a passage shared by millions of documents causes no skew.
Duplicate windows are then shuffled the same way to document buckets, where they are joined with the document text.

A window is identified by a 64-bit hash within a bucket chosen by a second hash. Bucket size stays constant as the
corpus grows, and so does the false positive rate: about one in 10**13 windows.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import doc_id
from skyledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketRouter,
    iter_buckets,
    decode_shuffle_blocks,
)
from skyledger.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    iter_text_chunks,
    to_utf8_bytes,
)
from skyledger.llm.words import SECONDARY_HASH_BASE, WordIndex, mark_run_starts, mix64

_CHUNK_BYTES = 2 * 2**20
_CLAIMS_PER_MERGE = 2**21
_EMPTY_PAIRS = np.zeros((0, 2), np.int64)

# Row kinds in a bucket: window occurrences, duplicate windows and document text. Tasks receive them in this order.
_CLAIMS, _LOSSES, _TEXT = range(3)
_TRIMMED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"


def _mark_first_and_duplicates(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over (window, doc_id) rows: one row per window with its smallest id, and all with larger ids."""
    order = np.argsort(occurrences[:, 0])
    is_run_start = mark_run_starts(occurrences[order, 0])
    ids = occurrences[order, 1]
    group = np.cumsum(is_run_start, dtype=np.int32) - 1
    has_larger_id = ids > np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[group]
    is_first, is_duplicate = np.zeros((2, len(occurrences)), bool)
    is_first[order[~has_larger_id][mark_run_starts(group[~has_larger_id])]] = True
    is_duplicate[order[has_larger_id]] = True
    return is_first, is_duplicate


def _deduplicate_occurrences(occurrences: np.ndarray) -> np.ndarray:
    """Return the distinct (window, doc_id) rows, sorted by document."""
    ordered = occurrences[np.lexsort(occurrences.T)]
    return ordered[mark_run_starts(*ordered.T)]


def _document_bucket(ids: np.ndarray | Column, n_buckets: int) -> np.ndarray | Column:
    """Map ids to buckets, identically in NumPy and Spark. The prime avoids skew when ids share a common factor."""
    prime = 2**31 - 1
    return (ids % prime + prime) * 48_271 % prime % n_buckets


def _emit_duplicates(duplicates: np.ndarray, routes: BucketRouter) -> Batches:
    return routes.send(
        duplicates, _document_bucket(duplicates[:, 1], routes.buckets), _LOSSES
    )


def _emit_window_occurrences(
    batches: Batches, width: int, routes: BucketRouter
) -> Batches:
    """Route each window's first occurrence per chunk to its hash bucket. Emit those with larger ids as duplicates."""
    for rows, texts in iter_text_chunks(batches, _CHUNK_BYTES):
        words = WordIndex(texts)
        starts = words.window_starts(width)
        ids = rows["doc_id"].to_numpy()[words.owners[starts]]
        occurrences = np.column_stack(
            [words.rolling_hashes(starts, width).view(np.int64), ids]
        )
        is_first, is_duplicate = _mark_first_and_duplicates(occurrences)
        secondary_hashes = mix64(
            words.rolling_hashes(starts[is_first], width, SECONDARY_HASH_BASE)
        )
        yield from routes.send(
            occurrences[is_first], secondary_hashes % routes.buckets, _CLAIMS
        )
        yield from _emit_duplicates(
            _deduplicate_occurrences(occurrences[is_duplicate]), routes
        )


def _find_bucket_duplicates(batches: Batches, routes: BucketRouter) -> Batches:
    """Emit the duplicate windows in each bucket. Only the first occurrences stay in memory between merges."""
    for bucket in iter_buckets(batches):
        first_occurrences, pending = _EMPTY_PAIRS, []
        for kind, rows in bucket:
            if kind == _LOSSES:
                yield from _emit_duplicates(decode_shuffle_blocks(rows), routes)
                continue
            pending.append(decode_shuffle_blocks(rows))
            if sum(map(len, pending)) >= _CLAIMS_PER_MERGE:
                occurrences = np.concatenate([first_occurrences, *pending])
                is_first, is_duplicate = _mark_first_and_duplicates(occurrences)
                first_occurrences = occurrences[is_first]
                pending = []
                yield from _emit_duplicates(
                    _deduplicate_occurrences(occurrences[is_duplicate]), routes
                )
        occurrences = np.concatenate([first_occurrences, *pending])
        yield from _emit_duplicates(
            _deduplicate_occurrences(
                occurrences[_mark_first_and_duplicates(occurrences)[1]]
            ),
            routes,
        )


def _trim_text(
    text: bytes, duplicate_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, bytes]:
    """Return the maximal word intervals covered by duplicate windows, and the text with those intervals removed."""
    words = WordIndex([text])
    starts = words.window_starts(width)
    is_duplicate = np.isin(
        words.rolling_hashes(starts, width).view(np.int64), duplicate_hashes
    )
    intervals = np.flatnonzero(
        np.diff(words.covered(starts[is_duplicate], width), prepend=False, append=False)
    ).reshape(-1, 2)
    # Each interval is removed with its trailing whitespace. WordIndex pads the text with one leading space.
    boundaries = [
        0,
        *(np.append(words.starts - 1, len(text))[intervals.ravel()]),
        len(text),
    ]
    return intervals, b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )


def _trim_chunk(
    ids: pa.Array, texts: list[bytes], duplicates: np.ndarray, width: int
) -> pa.RecordBatch:
    starts, ends = (
        duplicates[:, 1].searchsorted(ids.fill_null(0).to_numpy(), side)
        for side in ("left", "right")
    )
    has_duplicates = ids.is_valid().to_numpy(zero_copy_only=False) & (starts < ends)
    intervals = [_EMPTY_PAIRS] * len(texts)
    trimmed_texts = list(texts)
    for row in np.flatnonzero(has_duplicates):
        intervals[row], trimmed_texts[row] = _trim_text(
            texts[row], duplicates[starts[row] : ends[row], 0], width
        )
    spans = pa.StructArray.from_arrays(
        list(np.concatenate(intervals).T), ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_words": WordIndex(texts).counts,
            "n_removed": [
                int(np.diff(doc_intervals).sum()) if len(doc_intervals) else 0
                for doc_intervals in intervals
            ],
            "removed": to_list_array(
                spans, [len(doc_intervals) for doc_intervals in intervals]
            ),
            "text": trimmed_texts,
        }
    )


def _trim_buckets(batches: Batches, width: int) -> Batches:
    for bucket in iter_buckets(batches):
        duplicates = _EMPTY_PAIRS
        for kind, rows in bucket:
            if kind == _LOSSES:
                duplicates = _deduplicate_occurrences(
                    np.concatenate([duplicates, decode_shuffle_blocks(rows)])
                )
            else:
                yield from (
                    _trim_chunk(chunk["doc_id"], texts, duplicates, width)
                    for chunk, texts in iter_text_chunks([rows])
                )


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, bucket_bytes: int = 6 * 2**20
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word indices, end exclusive)
    and the remaining ``text``. Windows are matched on the original input. One bucket is used per ``bucket_bytes`` of
    text. ``docs`` should be materialized: it is scanned three times, and a retried task must read its rows in the
    same order.

    Null text is treated as empty, texts shorter than one window are unchanged, and long texts are hashed without
    splitting. Every input row is returned. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select(doc_id(), to_utf8_bytes())
    n_buckets = max(
        math.ceil(
            (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / bucket_bytes
        ),
        1,
    )
    routes = BucketRouter(n_buckets)

    occurrences = map_batches(
        texts.dropna(),
        partial(_emit_window_occurrences, width=width, routes=routes),
        SHUFFLE_BLOCK_SCHEMA,
    )
    duplicates = map_batches(
        routes.gather(occurrences),
        partial(_find_bucket_duplicates, routes=routes),
        SHUFFLE_BLOCK_SCHEMA,
    )
    # Fall back to a hash of the text so that rows with null ids do not all land in one task.
    doc_bucket = _document_bucket(
        F.coalesce("doc_id", F.xxhash64("text")), n_buckets
    ).cast("int")
    combined = texts.withColumns(
        {"bucket": doc_bucket, "kind": F.lit(_TEXT)}
    ).unionByName(duplicates, allowMissingColumns=True)
    trimmed = map_batches(
        routes.gather(combined), partial(_trim_buckets, width=width), _TRIMMED_SCHEMA
    )
    return trimmed.withColumn("text", F.col("text").cast("string"))
