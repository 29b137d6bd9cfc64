"""Tests for token files: lossless round trips, selective reads and corruption handling."""

import io
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard

from skyledger.llm.queries import token_file_digests
from skyledger.llm.seekable import CorruptTokenFileError, FrameReader, FrameWriter
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokens import ID_TYPE
from tests.llm.corpora import make_edge_case_rows, generate_text, table, token_ids

DOCUMENTS = [np.arange(300), np.array([70_000, 1]), np.arange(5)]


def make_token_file_bytes() -> bytearray:
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=4)
    for doc_id, ids in enumerate(DOCUMENTS):
        writer.add(doc_id, ids)
    writer.finish()
    return bytearray(stream.getvalue())


def test_standard_zstd_decoder_returns_raw_token_ids():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_token_file_bytes(), read_across_frames=True)
        .read()
    )
    assert decompressed == np.concatenate(DOCUMENTS).astype(ID_TYPE).tobytes()


def test_detects_corruption_and_still_reads_intact_frames():
    # The file is corrupted on purpose.
    content = make_token_file_bytes()
    content[content.index(np.array([70_000, 1], ID_TYPE).tobytes())] ^= 1
    reader = FrameReader(io.BytesIO(content), len(content))
    assert reader.ids(0).tolist() == list(range(300)) and reader.ids(
        2
    ).tolist() == list(range(5))
    with pytest.raises(CorruptTokenFileError, match="checksum"):
        reader.ids(1)
    for size in (len(content) - 1, 4):
        with pytest.raises(CorruptTokenFileError):
            FrameReader(io.BytesIO(content[:size]), size)


def test_edge_case_rows_round_trip_in_order(spark, vocabulary, tmp_path):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(seed)) for seed in range(40)
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        table(spark, rows), str(output_dir), vocabulary, tokens_per_file=2_000
    )
    (output_dir / "frames" / "left-by-a-lost-executor.zst").write_bytes(b"cut off")
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, ID_TYPE))) for row in stored_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, tuple(token_ids(text, vocabulary))) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(len(ids) for _, ids in actual[:-1])]
    ).tolist()

    selected_rows = (
        read_token_files(spark, str(output_dir), doc_ids=[120, 10, 0, 55])
        .orderBy("start")
        .collect()
    )
    assert selected_rows == [row for row in stored_rows if row.doc_id in (10, 120)]
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), str(output_dir), vocabulary)


def test_sample_digests_match_tokenizer_output(
    spark, sample_dir, sample_rows, vocabulary
):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array(token_ids(text, vocabulary), ID_TYPE)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, token_file_digests(spark, sample_dir).collect())) == expected
    )


def test_empty_input_round_trips(spark, vocabulary, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
