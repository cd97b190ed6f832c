"""Test the built-in queries on the sample tables against SQL, plain Python or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailsift.llm import queries, queries_sql
from mailsift.llm.benchmark_index import LeakThresholds
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    reference_token_ids,
    plain_words,
)
from tests.llm.test_decontamination import reference_leaks
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_warc import compute_payload_digest
from tests.support import assert_same_rows, run_sql, read_table_rows


def column(folder, table, name):
    rows = sorted(
        read_table_rows(folder, table), key=lambda row: next(iter(row.values()))
    )
    return [row[name] for row in rows]


@pytest.mark.parametrize(
    "name", ["archive_pages", "benchmark_leaks", "near_duplicates"]
)
def test_query_matches_sql_with_edge_case_texts(spark, small_dir, tmp_path, name):
    for table, text_col in {
        "documents": "text",
        "pages": "html",
        "benchmark": "text",
    }.items():
        arrow_table = pq.read_table(f"{small_dir}/{table}.parquet")
        edge_cases = [
            {arrow_table.column_names[0]: -n, text_col: text}
            for n, text in enumerate(EDGE_CASE_TEXTS[:-1], 1)
        ]
        arrow_table = pa.concat_tables(
            [arrow_table, pa.Table.from_pylist(edge_cases, arrow_table.schema)]
        )
        pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
    expected = run_sql(tmp_path, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, str(tmp_path)), expected)


def test_archive_pages(spark, small_dir):
    rows = collect_sorted(queries.archive_pages(spark, small_dir), "page_id")
    payloads = [page.encode() for page in column(small_dir, "pages", "html")]
    assert [row[1:] for row in rows] == [
        (len(p), compute_payload_digest(p), "response", None) for p in payloads
    ]


def test_document_languages(spark, small_dir):
    rows = collect_sorted(queries.document_languages(spark, small_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    true_langs = column(small_dir, "documents", "lang")
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, true_langs)
                if row.held_out
            ]
        )
        > 0.95
    )


def test_page_texts(spark, data_dir):
    rows = collect_sorted(queries.page_texts(spark, data_dir), "page_id")
    for row, page in zip(rows, column(data_dir, "pages", "html"), strict=True):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        assert (row.text, row.n_chars) == (text, len(text))


def test_benchmark_leaks(spark, small_dir):
    items = [tuple(row.values()) for row in read_table_rows(small_dir, "benchmark")]
    rows = collect_sorted(queries.benchmark_leaks(spark, small_dir))
    for row, text in zip(rows, column(small_dir, "documents", "text"), strict=True):
        matched, leaked = reference_leaks(text, items, LeakThresholds())
        digest = hashlib.sha256(",".join(leaked).encode()).hexdigest()
        assert row[1:] == (
            len(plain_words(text)),
            len(matched),
            len(leaked),
            digest,
            bool(matched),
        )


def test_document_licences(spark, data_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = collect_sorted(queries.document_licences(spark, data_dir))
    for row, words in zip(
        rows, map(plain_words, column(data_dir, "documents", "text"))
    ):
        ngrams = {
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words))
        }
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        offset_range = (min(matches, default=None), max(matches, default=None))
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_range,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))


def test_document_quality(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    rows = queries.document_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.9


def test_packed_documents_and_stored_tokens(spark, small_dir):
    expected_tokens = reference_token_ids(column(small_dir, "documents", "text"), 2)
    stored = collect_sorted(queries.stored_tokens(spark, small_dir))
    assert [row.ids_crc32 for row in stored] == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected_tokens
    ]
    sequence_lengths = Counter()
    for piece in queries.packed_documents(spark, small_dir).collect():
        token_ids = np.array([*expected_tokens[piece.doc_id][:-1], 1], "<u4")
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sequence_lengths.total()
        == sum(map(len, expected_tokens))
        > 0.98 * 2048 * len(sequence_lengths)
    )


def test_near_duplicates(spark, small_dir):
    rows = collect_sorted(queries.near_duplicates(spark, small_dir))
    assert list(map(tuple, rows)) == reference_groups(
        column(small_dir, "documents", "text"), 85
    )
