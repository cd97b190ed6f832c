"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mailsift.llm.arrays import mix64

_SPACE = ord(" ")
_LONG_SPAN_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    """Build a UTF-8 byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(_SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower else table


# Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
ALPHANUMERIC = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower=True
)
# Words are delimited by ASCII whitespace, with A-Z either lowercased or preserved.
WHITESPACE_UNCASED = _build_translation_table(string.whitespace, lower=True)
WHITESPACE_CASED = _build_translation_table(string.whitespace, lower=False)


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts.

    `data` holds the newline-terminated UTF-8 texts, which start at `text_offsets`. Each word is
    `data[start:end]`, and text `i` contains the words from `bounds[i]` to `bounds[i + 1]`.
    Words are compared by their 64-bit `hashes`.
    """

    data: bytes
    text_offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word in `positions`."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into words using one of this module's translation tables. Texts must be non-null."""
    data, offsets = join_lines(texts)
    normalized = data.translate(translation_table)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    start, end = edges.reshape(-1, 2).T.copy()
    bounds = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, bounds, hash_spans(normalized, start, end))


def join_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one buffer of newline-terminated UTF-8, along with their byte bounds."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    _, offsets, data = lines.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(lines) + 1).astype(np.int64)
    return data[: bounds[-1]].to_pybytes(), bounds


def hash_spans(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `data[start:end]`, vectorized across spans in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    length = end - start
    hashes = length.astype(np.uint64) * 0x9E3779B97F4A7C15
    hashes = mix64(
        hashes ^ (uint64_view[start] & _LOW_BYTE_MASKS.take(length, mode="clip"))
    )
    pending = np.flatnonzero(length > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        bytes_left = length[pending] - offset
        block = uint64_view[start[pending] + offset] & _LOW_BYTE_MASKS.take(
            bytes_left, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[bytes_left > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start[i] : end[i]]) for i in pending
    ]
    return hashes


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `size` words."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, size):
        combined *= 0xD1342543DE82EF95
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
