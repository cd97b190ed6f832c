"""Pack documents into fixed-length training sequences with sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Each partition is
packed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from mailsift.llm.batches import arrow_schema, map_batches, to_record_batch, iter_slices
from mailsift.llm.tokens import TextEncoder
from mailsift.runtime import share

_PIECES_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, ids binary"""
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at position `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


class SequencePacker:
    """Online bin packing of pieces into windows of `capacity` tokens.

    `counts[level]` is the number of open windows holding `level` tokens. Each piece is placed to
    minimise the sum of squares of these counts. This keeps a variety of gap sizes available, so
    later pieces often find an exact fit.
    """

    def __init__(self, capacity: int, max_padding: int, max_open: int) -> None:
        self.capacity = capacity
        self.max_padding = max_padding
        self.max_open = max_open
        self.counts = np.zeros(capacity, np.int32)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self._n_open = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield completed windows, first splitting full windows off any oversized document."""
        for piece in documents:
            while len(piece.ids) > self.capacity:
                head, piece = piece.cut(self.capacity)
                yield [head]
            # Copy the ids: a view held by an open window would keep its whole batch in memory.
            piece = piece._replace(ids=piece.ids.copy())
            yield from self._place(piece, self.best_level(len(piece.ids)))
            while self._n_open > self.max_open:
                yield from self._close_one()
        while self._n_open:
            yield from self._close_one()

    def best_level(self, size: int) -> int:
        """Return the fill level to add `size` tokens to (0: new window); ties go to the fullest."""
        max_level = self.capacity - size
        source_counts = self.counts[: max_level + 1]
        delta = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max // 2
        )
        delta[0] = 0
        delta[:max_level] += 2 * self.counts[size:] + 1
        return max_level - int(delta[::-1].argmin())

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self._n_open -= 1
        return self._windows[level].pop()

    def _place(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.counts[level] += 1
            self._n_open += 1

    def _close_one(self) -> Iterator[list[Piece]]:
        """Emit the fullest window if it is within `max_padding` of full or is the only one open.

        Otherwise, redistribute the emptiest window's pieces to the largest gaps to minimise splits.
        """
        levels = np.flatnonzero(self.counts)
        if self._n_open == 1 or self.capacity - levels[-1] <= self.max_padding:
            yield self._take(levels[-1])
            return
        for remainder in self._take(levels[0]):
            while len(remainder.ids):
                level = int((self.counts > 0).argmax())
                head, remainder = remainder.cut(self.capacity - level)
                yield from self._place(head, level)


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    max_padding: int = 16,
    max_open: int = 4096,
) -> DataFrame:
    """Pack documents (`doc_id`, `text`) and return one row per piece, with its sequence and offset.

    `ids` are unsigned 32-bit little-endian integers. Every token belongs to exactly one piece, and
    a sequence's pieces are contiguous from offset 0. Every sequence but the last of each task needs
    at most `max_padding` padding tokens. A document that fits in one sequence is split only to meet
    that limit, when the input ends or more than `max_open` windows are open.

    Null or empty text encodes to just the end token. All rows are packed, including duplicates and
    rows with a null `doc_id`. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1 or max_open < 1:
        raise ValueError("capacity and max_open must be positive.")
    schema = arrow_schema(_PIECES_SCHEMA)
    encoder_bc = share(documents.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = SequencePacker(capacity, max_padding, max_open).pack(
            _encode_documents(batches, encoder_bc.value)
        )
        sequences = enumerate(windows, start=TaskContext.get().partitionId() << 32)
        for chunk in batched(sequences, _SEQUENCES_PER_BATCH):
            rows = [
                row
                for seq_id, window in chunk
                for row in _window_to_rows(seq_id, window)
            ]
            yield to_record_batch(list(zip(*rows)), schema)

    # Sort within partitions so that a retried task produces the same sequences.
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _PIECES_SCHEMA
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[Piece]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            ids, bounds = encoder.encode(batch["text"][rows])
            for doc_id, tokens in zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, bounds[1:-1])
            ):
                yield Piece(doc_id, len(tokens), 0, tokens)


def _window_to_rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in window:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.astype(
            "<u4"
        ).tobytes()
        offset += len(ids)


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one training row per sequence, with ids padded to `capacity` and piece lengths."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.length").alias("piece_lengths"),
        )
    )
