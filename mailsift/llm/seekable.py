"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from mailsift.llm.arrays import lengths_to_bounds

# Magic numbers, flags and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class CorruptFileError(ValueError):
    """Raised when the seek table is missing or a frame fails decompression or its checksum."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class FrameWriter:
    """Appends frames to a stream, keeping only their 12-byte seek table entries in memory."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.n_frames = 0

    def add(self, data: bytes) -> None:
        self._put(self._compressor.compress(data), data)

    def finish(self, metadata: bytes) -> None:
        """Finalise the file by writing `metadata` in a skippable frame, then the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._put(_build_skippable_frame(_SKIPPABLE_MAGIC, compressed), b"")
        footer = struct.pack(
            _FOOTER_FORMAT, self.n_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _put(self, frame: bytes, data: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY_FORMAT, len(frame), len(data), _checksum(data)
        )
        self.n_frames += 1


class FrameReader:
    """Reads individual frames of a finalised file. `bounds` holds their decompressed offsets."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        entry_size = struct.calcsize(_ENTRY_FORMAT)
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, self._tail(footer_size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError(
                "The file does not end in a seek table with checksums."
            )
        table = self._tail(n_frames * entry_size + footer_size)[:-footer_size]
        compressed_sizes, raw_sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).T
        )
        self._offsets = lengths_to_bounds(compressed_sizes)
        self.bounds = lengths_to_bounds(raw_sizes)

    def frame(self, index: int) -> bytes:
        data = self._decompress(self._stored(index))
        if _checksum(data) != self._checksums[index]:
            raise CorruptFileError(f"Frame {index} does not match its checksum.")
        return data

    def note(self) -> bytes:
        frame = self._stored(len(self._checksums) - 1)
        return self._decompress(frame[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :])

    def _tail(self, n_bytes: int) -> bytes:
        if n_bytes > self._file.size():
            raise CorruptFileError("The file is too short for its seek table.")
        return self._file.read_at(n_bytes, self._file.size() - n_bytes)

    def _stored(self, index: int) -> bytes:
        start, end = self._offsets[index : index + 2].tolist()
        return self._file.read_at(end - start, start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"A frame cannot be decompressed: {error}"
            ) from error
