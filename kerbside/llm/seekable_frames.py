"""Read and write token files in the Zstandard Seekable Format. All numbers are little-endian. A file contains:

1. One independent Zstandard frame per document, holding its token ids as 2- or 4-byte unsigned integers.
2. A skippable frame with the token id width (1 byte), then each document's has-id flag (1 byte) and id (8 bytes).
3. A skippable frame with the seek table: for each frame above, its compressed size, its decompressed size and the low
   32 bits of the XXH64 of its decompressed data (4 bytes each); then the frame count (4 bytes), a checksum flag and a
   magic number.

Any Zstandard tool can therefore decompress a file to a flat array of token ids, and the trailing seek table allows
random access to a single document.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from kerbside.session import register_module_by_value

register_module_by_value(__name__)

_DIRECTORY_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DIRECTORY_ENTRY_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8")])


class CorruptTokenFile(ValueError):
    """Raised when a file is truncated, is not a token file, or contains a frame that fails its checksum."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload


class FrameWriter:
    """Appends documents to a stream. The file is incomplete until :meth:`finish` is called."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document's token ids as a compressed frame."""
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document directory and the seek table."""
        directory = np.array(
            [(doc_id is not None, doc_id or 0) for doc_id in self.doc_ids],
            _DIRECTORY_ENTRY_DTYPE,
        )
        self._write_frame(
            _build_skippable_frame(
                _DIRECTORY_MAGIC, bytes([self._id_bytes]) + directory.tobytes()
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class FrameReader:
    """Reads the trailing metadata of a seekable stream eagerly, and document frames on demand.

    ``doc_ids`` lists the documents, and ``starts`` holds each document's token offset within the file.
    """

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self._stream = stream
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        header_size = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._bytes(size - footer_size, footer_size)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFile("The file does not end with a seek table.")
        table_start = size - footer_size - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._bytes(table_start, n_frames * _SEEK_ENTRY_DTYPE.itemsize),
            _SEEK_ENTRY_DTYPE,
        )
        self._ends = np.cumsum(self._entries["stored"], dtype=np.int64)
        if self._ends[-1] != table_start - header_size:
            raise CorruptTokenFile(
                "The seek table does not add up to the size of the file."
            )
        directory = self._stored(n_frames - 1)[header_size:]
        self._id_bytes = directory[0]
        directory_entries = np.frombuffer(
            directory[1:], _DIRECTORY_ENTRY_DTYPE
        ).tolist()
        self.doc_ids = [
            doc_id if has_id else None for has_id, doc_id in directory_entries
        ]
        uncompressed_sizes = self._entries["plain"][:-1].astype(np.int64)
        self.starts = (
            np.cumsum(uncompressed_sizes) - uncompressed_sizes
        ) // self._id_bytes
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at ``frame_index`` in ``doc_ids``, after verifying their checksum."""
        try:
            uncompressed = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} cannot be unpacked."
            ) from error
        if _checksum(uncompressed) != self._entries["checksum"][frame_index]:
            raise CorruptTokenFile(f"Frame {frame_index} fails its checksum.")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _stored(self, frame_index: int) -> bytes:
        size = int(self._entries["stored"][frame_index])
        return self._bytes(int(self._ends[frame_index]) - size, size)

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("The file is cut short.")
        if self._stream.tell() != offset:
            self._stream.seek(offset)
        return self._stream.read(size)
