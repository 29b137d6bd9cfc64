"""Read and write token ids in the Zstandard seekable format, with one independent frame per document.

    document frames | directory (skippable frame) | seek table (skippable frame)

The seek table stores the sizes and checksum of every preceding frame. The directory stores the token id width and the
``doc_id`` of each frame. Any zstd tool can decompress the file to the raw little-endian token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and layout defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

_DIRECTORY_HEADER = struct.Struct("<BI")
_DIRECTORY_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Appends documents to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        plain = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(plain), plain)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DIRECTORY_ENTRY
        ).tobytes()
        header = _DIRECTORY_HEADER.pack(self._id_bytes, _checksum(entries))
        self._write(
            _build_skippable_frame(_SKIPPABLE_MAGIC, header + entries), plain=b""
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )

    def _write(self, frame: bytes, plain: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(plain), _checksum(plain)))


class FrameReader:
    """Provides random access to a file's documents. ``directory`` and ``n_tokens`` list them all in file order."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(size - _FOOTER.size, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptTokenFileError("The file does not end with a seek table.")
        table_bytes = n_frames * _SEEK_ENTRY.itemsize
        self._table = np.frombuffer(
            self._read(size - _FOOTER.size - table_bytes, table_bytes), _SEEK_ENTRY
        )
        self._offsets = (
            np.cumsum(self._table["stored"], dtype=np.int64) - self._table["stored"]
        )

        directory = self._frame(n_frames - 1)[_FRAME_HEADER.size :]
        self._id_bytes, checksum = _DIRECTORY_HEADER.unpack_from(directory)
        if _checksum(directory[_DIRECTORY_HEADER.size :]) != checksum:
            raise CorruptTokenFileError("The directory does not match its checksum.")
        self.directory = np.frombuffer(
            directory, _DIRECTORY_ENTRY, offset=_DIRECTORY_HEADER.size
        )
        self.n_tokens = self._table["plain"][:-1].astype(np.int64) // self._id_bytes

    def ids(self, frame_index: int) -> np.ndarray:
        """Read, decompress and verify the token ids of one document."""
        try:
            plain = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if _checksum(plain) != self._table["checksum"][frame_index]:
            raise CorruptTokenFileError(
                f"Frame {frame_index} does not match its checksum."
            )
        return np.frombuffer(plain, f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._table["stored"][frame_index])
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFileError("The file is shorter than its seek table.")
        self._stream.seek(offset)
        return self._stream.read(length)
