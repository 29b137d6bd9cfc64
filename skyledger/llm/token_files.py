"""Write a corpus as seekable token ID files and read documents back by full scan or by ID.

The output folder contains the token files under ``frames/`` and a Parquet ``manifest`` with one row per file. Each
task attempt writes uniquely named files and the manifest lists only those from committed attempts, so readers never
see orphaned output from lost executors or speculative tasks.
"""

import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import doc_id
from skyledger.llm.seekable import FrameReader, FrameWriter
from skyledger.llm.tasks import Batches, map_batches, iter_text_chunks, to_utf8_bytes
from skyledger.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    ID_TYPE,
    Encoder,
    Vocabulary,
    encoder_for,
)
from skyledger.llm.words import mark_run_starts
from skyledger.session import materialize_as_parquet
from skyledger.sources.folders import Folder, resolve_arrow_filesystem, literal_path

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 2**20


def _encoded(batches: Batches, encoder: Encoder) -> Iterator[tuple[int | None, bytes]]:
    for chunk, texts in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
        yield from zip(chunk["doc_id"].to_pylist(), encoder.encode(texts))


def _write(
    batches: Batches, location: str, vocabulary: Vocabulary, tokens_per_file: int
) -> Batches:
    fs, folder = resolve_arrow_filesystem(location)
    encoder = encoder_for(vocabulary)
    documents = _encoded(batches, encoder)
    for file_index, first_document in enumerate(documents):
        file_name = f"{TaskContext.get().partitionId():07d}-{file_index:04d}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=2**20
        ) as stream:
            writer = FrameWriter(
                stream, id_bytes=2 if encoder.largest_id < 2**16 else 4
            )
            for document_id, token_ids in chain([first_document], documents):
                writer.add(document_id, np.frombuffer(token_ids, ID_TYPE))
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.finish()
        non_null_ids = [
            document_id for document_id in writer.doc_ids if document_id is not None
        ]
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": pa.array([min(non_null_ids, default=None)], pa.int64()),
                "last_doc_id": pa.array([max(non_null_ids, default=None)], pa.int64()),
                "n_documents": [len(writer.doc_ids)],
                "n_tokens": [writer.n_tokens],
            }
        )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, tokens_per_file: int = 2**26
) -> None:
    """Tokenize each document and write the IDs in ascending ``doc_id`` order to a folder shared by all executors.

    Null or empty text is encoded as just the end-of-document token. Documents are never split or dropped: rows with
    the same ``doc_id`` are adjacent and ordered by text hash, and null IDs sort last. Other columns are ignored.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).holds("manifest"):
        raise FileExistsError(f"{folder} already holds token files.")
    frames_dir = Folder(spark, f"{folder}/frames")
    frames_dir.create()

    sort_cols = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = (
        docs.select(doc_id(), "text")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    write_fn = partial(
        _write,
        location=frames_dir.location,
        vocabulary=vocabulary,
        tokens_per_file=tokens_per_file,
    )
    entries = map_batches(
        texts.select("doc_id", to_utf8_bytes(F.make_valid_utf8("text"))),
        write_fn,
        _MANIFEST_SCHEMA,
    )
    manifest = materialize_as_parquet(
        entries.withColumn("position", F.monotonically_increasing_id())
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("position")) - F.col(
        "n_tokens"
    )
    manifest.withColumn("start", token_offset).drop("position").write.parquet(
        f"{folder}/manifest"
    )


def _read_documents(
    reader: FrameReader, base_offset: int, wanted: np.ndarray | None
) -> Batches:
    doc_ids = reader.directory["doc_id"]
    is_null = reader.directory["is_null"]
    token_counts = reader.n_tokens
    token_offsets = base_offset + np.cumsum(token_counts) - token_counts
    selected = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(doc_ids, wanted) & ~is_null)
    )
    batch_starts = np.flatnonzero(
        mark_run_starts(np.cumsum(token_counts[selected]) // _TOKENS_PER_BATCH)
    )
    for frames in np.split(selected, batch_starts)[1:]:
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[frames], mask=is_null[frames]),
                "start": token_offsets[frames],
                "n_tokens": token_counts[frames],
                "ids": [
                    reader.ids(frame).astype(ID_TYPE).tobytes() for frame in frames
                ],
            }
        )


def _may_contain_ids(entry: dict, wanted: np.ndarray) -> bool:
    min_id = entry["first_doc_id"]
    max_id = entry["last_doc_id"]
    return min_id is not None and wanted.searchsorted(min_id) < wanted.searchsorted(
        max_id, "right"
    )


def _read(batches: Batches, location: str, wanted: np.ndarray | None) -> Batches:
    fs, folder = resolve_arrow_filesystem(location)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is None or _may_contain_ids(entry, wanted):
            with fs.open_input_file(f"{folder}/{entry['file']}") as stream:
                yield from _read_documents(
                    FrameReader(stream, stream.size()), entry["start"], wanted
                )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    If ``doc_ids`` is given, files are pruned by ID range and only the matching frames are fetched and
    decompressed. Unknown IDs are ignored. A frame checksum mismatch fails the job.
    """
    manifest = spark.read.parquet(f"{literal_path(folder)}/manifest")
    requested_ids = None if doc_ids is None else np.sort(np.fromiter(doc_ids, np.int64))
    read_fn = partial(
        _read, location=Folder(spark, f"{folder}/frames").location, wanted=requested_ids
    )
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_fn, _DOCUMENT_SCHEMA
    )
