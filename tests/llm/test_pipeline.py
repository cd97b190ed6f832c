"""Test that each pipeline stage affects only its target cases, injected into the sample documents."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mailsift.llm.tables import DOCUMENTS
from mailsift.runtime import create_local_df, materialize
from tests.llm.support import reference_token_ids
from tests.support import read_table_rows

EXTRA_COLUMNS = [
    "'mine' AS score",
    "'mine' AS document",
    "'mine' AS kept",
    "'mine' AS `spans.all`",
]


def test_each_stage_produces_expected_output(spark, small_dir):
    sample_docs = read_table_rows(small_dir, "documents")
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(small_dir, "labels")
    }
    high_quality_docs = [
        row
        for row in sample_docs
        if quality.get(row["doc_id"]) == 1 and row["lang"] == "en"
    ]
    words = " ".join(row["text"] for row in high_quality_docs).split()[::-1]
    passages = [" ".join(words[start : start + 400]) for start in range(0, 1600, 400)]
    benchmark_text = read_table_rows(small_dir, "benchmark")[2]["text"]
    # Synthetic cases: spam, null text, duplicates, benchmark contamination and a very long text.
    injected_texts = {
        -1: "BUY!! NOW!! " * 100,
        -2: None,
        -3: f"{passages[0]} end",
        -4: passages[0],
        -5: f"{passages[1]} {benchmark_text} {passages[2]}",
        -6: passages[3],
        -7: " ".join(words),
    }
    rows = [
        (n, text, None, None, text and len(text)) for n, text in injected_texts.items()
    ]
    rows += [rows[5], *(tuple(row.values()) for row in sample_docs)]
    docs_df = (
        create_local_df(spark, rows, DOCUMENTS.ddl)
        .coalesce(2)
        .selectExpr("*", *EXTRA_COLUMNS)
    )

    columns, rows_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, small_dir))
        assert docs_df.columns == columns
        rows_by_stage[name] = sorted(docs_df.collect(), key=lambda row: row.doc_id)
    ids = {name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()}
    assert all(
        (doc_id in ids["quality"]) == label
        for doc_id, label in (quality | {-1: 0}).items()
    )
    assert ids["language"] == [doc_id for doc_id in ids["quality"] if doc_id != -2]
    assert [doc_id for doc_id in ids["near_duplicates"] if doc_id < 0] == [
        -7,
        -6,
        -5,
        -4,
    ]
    _, clean, decontaminated, *_ = rows_by_stage["decontamination"]
    assert tuple(clean) == (*rows[5], *["mine"] * 4)
    assert (decontaminated.text, decontaminated.n_chars) == (
        f"{passages[1]} . {passages[2]}",
        len(decontaminated.text),
    )

    pieces = corpus_pipeline.pack_sequences(spark, docs_df, small_dir).collect()
    expected_tokens = reference_token_ids(
        [row.text for row in rows_by_stage["decontamination"]], 1
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, expected_tokens))
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.start)):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == expected_tokens


def test_rerun_resumes_from_failed_stage_or_first_stage_with_changed_input(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    def write_input_table(table, n_rows):
        arrow_table = pa.Table.from_pylist(read_table_rows(small_dir, table)[:n_rows])
        pq.write_table(arrow_table, tmp_path / f"{table}.parquet")

    def run_pipeline(failing_stage=None):
        executed_stages = []

        def make_stub_stage(name):
            def stage(spark, docs_df, data_dir):
                executed_stages.append(name)
                return (
                    docs_df.filter("assert_true(doc_id < 0) IS NULL")
                    if name == failing_stage
                    else docs_df
                )

            return stage

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_stub_stage(name)) for name in stage_names],
        )
        corpus_pipeline.main(
            ["--data-dir", str(tmp_path), "--work-dir", str(tmp_path / "work")]
        )
        return executed_stages

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    for table in ("documents", "labels", "benchmark"):
        write_input_table(table, 3)
    with pytest.raises(Exception, match="is not true"):
        run_pipeline(failing_stage="near_duplicates")
    assert run_pipeline() == stage_names[2:]
    write_input_table("benchmark", 4)
    assert run_pipeline() == ["decontamination", "packing"]
    write_input_table("documents", 4)
    assert run_pipeline() == stage_names
    assert "packing: 4 rows" in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["no rows", "all null"])
def test_every_stage_handles_empty_or_all_null_input(spark, small_dir, rows):
    docs_df = create_local_df(spark, rows, DOCUMENTS.ddl)
    for _, stage in corpus_pipeline.STAGES:
        assert len(stage(spark, docs_df, small_dir).collect()) == len(rows)
