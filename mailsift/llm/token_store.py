"""Compressed on-disk storage for token ids, with random access by document.

A store is a folder of seekable Zstandard files with one frame per document, sorted by `doc_id`
within and across files. Each file's metadata records its document ids and token dtype. The store
also has two Parquet tables: `index` maps each document to its file and frame, and `files`, which is
written last, holds each file's global token offset.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, floor, sort_array, xxhash64

from mailsift.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    run_bounds,
    run_starts,
)
from mailsift.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    map_batches,
    to_record_batch,
    iter_slices,
)
from mailsift.llm.seekable import FrameReader, FrameWriter
from mailsift.llm.shared_files import create_file, create_output_folder, open_file
from mailsift.llm.tokens import TextEncoder
from mailsift.operators.ordering import with_running_totals
from mailsift.runtime import share, get_parallelism
from mailsift.sources.files import SharedPath

_INDEX_SCHEMA = "doc_id bigint, file_no int, frame int, n_tokens bigint"
_FILES_SCHEMA = "file_no int, n_documents bigint, n_tokens bigint, start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_FILES_PER_BUCKET = 1024


def write_token_store(
    documents: DataFrame,
    encoder: TextEncoder,
    folder: str,
    n_files: int | None = None,
    level: int = 3,
) -> None:
    """Encode documents (`doc_id`, `text`) into a new store; other columns are ignored.

    Writes one file per shuffle partition unless `n_files` is given. Null or empty text encodes to
    just the end token. All rows are stored: null `doc_id`s sort first, and duplicate `doc_id`s are
    ordered by text hash. Empty input produces a store with no token files.
    """
    spark = documents.sparkSession
    uri = create_output_folder(spark, folder)
    schema = arrow_schema(_INDEX_SCHEMA)
    encoder_bc = share(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        )
        if (first := next(chunks, None)) is not None:
            file_no = TaskContext.get().partitionId()
            for entries in _write_file(
                chain([first], chunks), encoder_bc.value, uri, file_no, level
            ):
                yield to_record_batch(entries, schema)

    sort_keys = ["doc_id", xxhash64("text")]
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    partitioned = texts.repartitionByRange(*([n_files] if n_files else []), *sort_keys)
    map_batches(
        partitioned.sortWithinPartitions(*sort_keys), write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    file_stats = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("file_no")
        .agg(count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn("bucket", floor(col("file_no") / _FILES_PER_BUCKET))
    )
    offsets = with_running_totals(file_stats, [], ["file_no"], {"end": col("n_tokens")})
    start = (col("end") - col("n_tokens")).alias("start")
    offsets.select("file_no", "n_documents", "n_tokens", start).write.parquet(
        f"{folder}/files"
    )


def file_name(file_no: int) -> str:
    return f"tokens-{file_no:06d}.zst"


def _write_file(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    uri: str,
    file_no: int,
    level: int,
) -> Iterator[list]:
    doc_ids = []
    with create_file(f"{uri}/{file_name(file_no)}") as stream:
        writer = FrameWriter(stream, level)
        for batch in batches:
            ids, bounds = encoder.encode(batch["text"])
            frames = writer.n_frames + np.arange(len(batch))
            for start, end in pairwise(bounds.tolist()):
                writer.add(ids[start:end].tobytes())
            doc_ids += batch["doc_id"].to_pylist()
            yield [
                batch["doc_id"],
                np.full(len(batch), file_no),
                frames,
                np.diff(bounds),
            ]
        writer.finish(
            json.dumps({"id_type": encoder.id_type.str, "doc_ids": doc_ids}).encode()
        )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read documents from a store, optionally only those whose `doc_id` is in `doc_ids`.

    `ids` are unsigned 32-bit little-endian integers and `start` is the document's global token
    offset. Only the requested documents' frames are read, and a checksum mismatch fails the job.
    """
    uri = SharedPath(spark, str(folder)).uri()
    schema = arrow_schema(_DOCUMENTS_SCHEMA)
    files = (
        spark.read.schema(_FILES_SCHEMA)
        .parquet(f"{folder}/files")
        .select("file_no", "start")
    )
    if doc_ids is not None:
        matched = (
            spark.read.schema(_INDEX_SCHEMA)
            .parquet(f"{folder}/index")
            .join(doc_ids, "doc_id", "semi")
        )
        frames = matched.groupBy("file_no").agg(
            sort_array(collect_list("frame")).alias("frames")
        )
        files = files.join(frames, "file_no")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            for columns in _read_file(uri, **request):
                yield to_record_batch(columns, schema)

    return files.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _read_file(
    uri: str, file_no: int, start: int, frames: list[int] | None = None
) -> Iterator[list]:
    with open_file(f"{uri}/{file_name(file_no)}") as file:
        reader = FrameReader(file)
        metadata = json.loads(reader.note())
        id_type = np.dtype(metadata["id_type"])
        doc_ids = pa.array(metadata["doc_ids"], pa.int64())
        frame_idx = np.arange(len(doc_ids)) if frames is None else np.array(frames)
        sizes = np.diff(reader.bounds)[frame_idx]
        for first, last in pairwise(
            run_bounds(run_starts(np.cumsum(sizes) // SLICE_BYTES))
        ):
            batch_frames, n_tokens = (
                frame_idx[first:last],
                sizes[first:last] // id_type.itemsize,
            )
            ids = np.frombuffer(
                b"".join(map(reader.frame, batch_frames)), id_type
            ).astype("<u4")
            starts = start + reader.bounds[batch_frames] // id_type.itemsize
            yield [
                doc_ids.take(batch_frames),
                starts,
                n_tokens,
                to_binary_array(ids, lengths_to_bounds(n_tokens)),
            ]
