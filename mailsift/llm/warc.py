"""Read and write web archives (WARC) as a chunked record table.

Each row holds one chunk of a record's payload plus the record's header fields, keyed by `record_id`
and `chunk_no`. Payloads are hashed, compressed and decompressed one chunk at a time, so a record
can exceed task memory or Spark's row size limit.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    greatest,
    length,
    lit,
    lpad,
    make_valid_utf8,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from mailsift.functions.common import bind_once, null_to_empty
from mailsift.llm import warc_format
from mailsift.llm.batches import SLICE_BYTES, arrow_schema, map_batches, iter_slices
from mailsift.llm.shared_files import create_file, create_output_folder, open_file
from mailsift.operators.joins import lookup_join
from mailsift.runtime import materialize, get_parallelism
from mailsift.sources.files import SharedPath

CHUNK_BYTES = 1 << 20

_CHUNKS_SCHEMA = """record_id string, chunk_no int, is_last boolean, data binary, running_digest string,
    record_type string, url string, captured_at string, media_type string, payload_bytes bigint,
    payload_digest string, refers_to string, source_id bigint, refers_to_source_id bigint"""
_INDEX_SCHEMA = (
    "record_id string, url string, file string, offset bigint, length bigint"
)
_ROWS_PER_BATCH = 4096

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to a record table, ignoring other columns.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id becomes
    the response, and the rest become revisits with one empty chunk each. Null html becomes an empty
    payload, a null url becomes 'about:blank' and a null id sorts lowest. Rows that match on all
    three columns map to the same record.
    """
    payloads = pages.select(
        col("page_id").cast("bigint").alias("source_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    records = payloads.withColumns(
        {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": _sha1_base32("payload"),
        }
    ).withColumn("record_id", _record_id("source_id", "url", "payload_digest"))
    originals = (
        records.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(
            F.max(struct("source_id", "record_id")).alias("original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = col("original.record_id") != col("record_id")
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    typed_records = lookup_join(
        records, materialize(originals), ["payload_digest"], "left"
    ).withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "refers_to": when(is_revisit, col("original.record_id")),
            "refers_to_source_id": when(is_revisit, col("original.source_id")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            "captured_at": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
            "media_type": lit("text/html; charset=utf-8"),
        }
    )
    last_chunk_no = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0)).cast(
        "int"
    )
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, lit(chunk_bytes))
    return (
        typed_records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .withColumns({"is_last": col("chunk_no") == last_chunk_no, "data": data})
        .drop("payload", "original")
    )


def _sha1_base32(payload_col: str) -> Column:
    """Return a column's SHA-1 in base32, converting every ten hex digits to eight base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = [
            lpad(conv(hex_digest.substr(pos, 10), 16, 32), 8, "0")
            for pos in range(1, 41, 10)
        ]
        return translate(concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)

    return bind_once(sha1(payload_col), hex_to_base32)


def _record_id(*key_cols: str) -> Column:
    """Derive a deterministic UUID from the key columns, so task retries produce the same id."""
    hex_digest = sha2(to_json(struct(*key_cols)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def write_archives(chunks: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Write response and revisit records to a new folder, as one `.warc.gz` file per task.

    Chunks may be unordered or duplicated, but a missing chunk fails the job. Returns the index
    stored alongside the files, which locates each record's gzip member. Empty input produces an
    empty index and no archives.
    """
    spark = chunks.sparkSession
    uri = create_output_folder(spark, folder)
    schema = arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for b in batches
            for part in iter_slices(b["data"])
            for row in b[part].to_pylist()
        )
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        if (first_row := next(rows, None)) is None:
            return
        with create_file(f"{uri}/{file_name}") as stream:
            index_entries = _write_records(
                stream, file_name, chain([first_row], rows), level
            )
            for index_batch in batched(index_entries, _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(index_batch), schema)

    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    map_batches(sorted_chunks, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _write_records(
    stream: pa.NativeFile, file_name: str, rows: Iterable[dict], level: int
) -> Iterator[dict]:
    unique_rows = (
        next(group) for _, group in groupby(rows, itemgetter("record_id", "chunk_no"))
    )
    for record_id, chunks in groupby(unique_rows, itemgetter("record_id")):
        first_chunk, offset = next(chunks), stream.tell()
        data = map(itemgetter("data"), chain([first_chunk], chunks))
        warc_format.write_record(stream, first_chunk, data, level)
        location = {
            "file": file_name,
            "offset": offset,
            "length": stream.tell() - offset,
        }
        yield {"record_id": record_id, "url": first_chunk["url"], **location}


def read_archives(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files, from any WARC writer, into a record table.

    `running_digest` is the SHA-1 of the payload up to and including the current chunk. The job
    fails if the final digest differs from the header's `payload_digest` or a record is truncated.

    If `wanted` is given, only records whose `record_id` it contains are decompressed, once each.
    This requires the index that `write_archives` stores in the folder.
    """
    schema = arrow_schema(_CHUNKS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
        buffered_rows, buffered_bytes = [], 0
        for row in _read_byte_ranges(byte_ranges, chunk_bytes):
            buffered_rows.append(row)
            buffered_bytes += len(row["data"])
            if buffered_bytes >= SLICE_BYTES or len(buffered_rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)

    return _stretches(spark, str(folder), wanted).mapInArrow(
        read_partition, _CHUNKS_SCHEMA
    )


def _stretches(spark: SparkSession, folder: str, wanted: DataFrame | None) -> DataFrame:
    """Return one byte range (`path`, `offset`, `length`) per file, or per record in `wanted`."""
    if wanted is None:
        reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.{warc,warc.gz}"
        )
        return reader.load(folder).select("path", lit(0).alias("offset"), "length")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    path = concat_ws("/", lit(unquote(SharedPath(spark, folder).uri())), "file")
    return (
        index.join(wanted.select("record_id").distinct(), "record_id", "semi")
        .select(path.alias("path"), "offset", "length")
        .repartitionByRange(get_parallelism(spark), "path", "offset")
        .sortWithinPartitions("path", "offset")
    )


def _read_byte_ranges(byte_ranges: Iterable[dict], chunk_bytes: int) -> Iterator[dict]:
    for path, file_ranges in groupby(byte_ranges, itemgetter("path")):
        open_stream = gzip.open if path.endswith(".gz") else io.BufferedReader
        with open_file(quote(path, safe="/:@")) as file:
            for byte_range in file_ranges:
                stream = open_stream(
                    file.get_stream(byte_range["offset"], byte_range["length"])
                )
                yield from warc_format.read_chunks(stream, chunk_bytes)


def restore_pages(chunks: DataFrame) -> DataFrame:
    """Reassemble chunks into pages (`page_id`, `url`, `html`) for steps that need whole pages.

    A revisit resolves to the html of its response, or null if that response is missing. Invalid
    UTF-8 is replaced with U+FFFD. Chunks are deduplicated and other record types are dropped.
    """
    sorted_data = sort_array(collect_set(struct("chunk_no", "data")))["data"]
    html = make_valid_utf8(array_join(sorted_data.cast("array<string>"), ""))
    records = materialize(
        chunks.filter(col("record_type").isin("response", "revisit"))
        .groupBy("record_id", "record_type", "refers_to", "source_id", "url")
        .agg(html.alias("html"))
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("html")
    originals = responses.select(col("record_id").alias("refers_to"), "html").join(
        revisits.select("refers_to").distinct(), "refers_to", "semi"
    )
    resolved = lookup_join(revisits, materialize(originals), ["refers_to"], "left")
    return responses.unionByName(resolved).selectExpr(
        "source_id AS page_id", "url", "html"
    )
