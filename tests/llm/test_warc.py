"""Test that WARC archives round-trip exactly. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict

import pytest

from mailsift.llm.warc import (
    pages_to_chunks,
    read_archives,
    restore_pages,
    write_archives,
)
from mailsift.llm.warc_format import (
    CorruptRecordError,
    base32_digest,
    read_chunks,
    write_record,
)
from mailsift.runtime import create_local_df
from tests.llm.support import LONG_TEXT, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"


def compute_payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(size, digest):
    fields = {
        "record_type": "response",
        "payload_bytes": size,
        "payload_digest": digest,
    }
    return defaultdict(lambda: None, fields)


def test_pages_round_trip_with_one_response_per_distinct_payload(spark, tmp_path):
    rows = [
        (1, "http://a.example/é\r\nX: y", "twin é"),
        (7, "http://b.example", "twin é"),
        (7, "http://b.example", "twin é"),
        (None, "http://c.example", "twin é"),
        (2, None, None),
        (3, "http://d.example", ""),
        (4, "http://e.example", LONG_TEXT),
        (-5, "http://f.example", "\r\n\r\nWARC/1.1\r\n"),
    ]
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS record_id", "2 AS payload"
    )
    folder = tmp_path / "crawl 100%"
    index_df = write_archives(
        pages_to_chunks(pages_df, chunk_bytes=100_001).repartition(3), str(folder)
    )

    records = defaultdict(list)
    for row in read_archives(spark, str(folder), chunk_bytes=300_000).collect():
        records[row.source_id].append(row)
    revisit_targets = {
        page_id: chunks[0].refers_to_source_id for page_id, chunks in records.items()
    }
    assert revisit_targets == {1: 7, 7: None, None: 7, 2: 3, 3: None, 4: None, -5: None}
    for page_id, _, html in rows:
        chunks, payload, reassembled = records[page_id], (html or "").encode(), b""
        for chunk_no, chunk in enumerate(chunks):
            reassembled += chunk.data
            assert (chunk.chunk_no, chunk.running_digest) == (
                chunk_no,
                compute_payload_digest(reassembled),
            )
            assert (chunk.payload_bytes, chunk.payload_digest) == (
                len(payload),
                compute_payload_digest(payload),
            )
            assert chunk.is_last == (chunk is chunks[-1])
        expected = (
            ("revisit", b"") if revisit_targets[page_id] else ("response", payload)
        )
        assert (chunks[0].record_type, reassembled) == expected
    assert len(records[4]) == 5 and records[1][0].refers_to == records[7][0].record_id
    assert [records[n][0].url for n in (1, 2)] == [
        "http://a.example/é%0D%0AX: y",
        "about:blank",
    ]

    for entry in index_df.collect():
        member = (folder / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        warc_header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        assert (
            warc_header.startswith(b"WARC/1.1\r\n")
            and entry.record_id.encode() in warc_header
        )
        assert warc_header.endswith(b"Content-Length: %d" % (len(body) - 4))


def test_reads_only_requested_records(spark, tmp_path):
    pages_df = create_local_df(
        spark, [(n, f"u{n}", f"page {n}") for n in range(9)], PAGES_SCHEMA
    )
    folder = tmp_path / "crawl 100%"
    index_df = write_archives(pages_to_chunks(pages_df), str(folder))
    requested_df = index_df.filter("url IN ('u2', 'u7')")
    for entry in index_df.subtract(requested_df).collect():
        with open(folder / entry.file, "r+b") as file:
            file.seek(entry.offset)
            file.write(b"?" * entry.length)
    rows = read_archives(
        spark, str(folder), wanted=requested_df.union(requested_df)
    ).collect()
    assert sorted(row.data for row in rows) == [b"page 2", b"page 7"]


def test_restores_pages_from_chunks_that_split_multibyte_characters(spark):
    htmls = ["é😀" * 9, "é😀" * 9, "", None, "lost", "lost"]
    pages_df = create_local_df(
        spark, [(n, "u", html) for n, html in enumerate(htmls)], PAGES_SCHEMA
    )
    chunks_df = pages_to_chunks(pages_df, chunk_bytes=5).filter("source_id != 5")
    restored = collect_sorted(restore_pages(chunks_df.union(chunks_df)), "page_id")
    assert [row.html for row in restored] == [htmls[0], htmls[0], "", "", None]


def test_small_payloads_can_be_exempt_from_revisits(spark):
    pages_df = create_local_df(
        spark, [(n, "u", html) for n, html in enumerate(["a", "abc"] * 2)], PAGES_SCHEMA
    )
    revisits_df = pages_to_chunks(pages_df, min_revisit_bytes=2).filter(
        "record_type = 'revisit'"
    )
    assert [row.source_id for row in revisits_df.collect()] == [1]


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    chunks_df = pages_to_chunks(create_local_df(spark, [], PAGES_SCHEMA))
    folder = str(tmp_path / "none")
    assert (
        write_archives(chunks_df, folder).isEmpty()
        and read_archives(spark, folder).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, folder)


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Type: a/b;\r\n c\r\nContent-Length: 2\r\n"
    (tmp_path / "old.warc").write_bytes(record + b"\r\nhi\r\n\r\n")
    [row] = read_archives(spark, str(tmp_path)).collect()
    assert (row.record_type, row.media_type, row.data) == ("warcinfo", "a/b; c", b"hi")


def test_large_record_is_streamed_with_bounded_memory():
    chunk = bytes(1 << 18)
    sha1 = hashlib.sha1()
    stream = io.BytesIO()
    for _ in range(256):
        sha1.update(chunk)
    tracemalloc.start()
    write_record(stream, header(256 << 18, base32_digest(sha1)), [chunk] * 256, level=1)
    archive = gzip.GzipFile(fileobj=io.BytesIO(stream.getvalue()))
    size = sum(len(row["data"]) for row in read_chunks(archive, 1 << 18))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 64 << 20 and peak < 8 << 20


def test_detects_missing_chunks_and_corrupt_records():
    with pytest.raises(CorruptRecordError):
        write_record(
            io.BytesIO(), header(6, compute_payload_digest(b"onetwo")), [b"one"], 1
        )
    stream = io.BytesIO()
    write_record(
        stream, header(6, compute_payload_digest(b"onetwo")), [b"one", b"two"], 1
    )
    valid_record = gzip.decompress(stream.getvalue())
    for corrupt_record in (
        valid_record.replace(b"onetwo", b"onetoo"),
        valid_record[:-6],
        valid_record + b"junk",
    ):
        with pytest.raises(CorruptRecordError):
            list(read_chunks(io.BytesIO(corrupt_record), 4))
