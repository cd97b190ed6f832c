"""Tests that streaming output matches batch output across file arrivals, failures and restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mailsift.plans import streams, streams_sql
from mailsift.sources import versions
from mailsift.sources.versions import StoredTable
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_clean_messages": ["analyst_feed"],
    "stream_merge_dedup": ["mail_feed", "analyst_feed"],
    "stream_score_messages": ["analyst_feed"],
    "stream_daily_profile": ["analyst_feed"],
    "stream_run_metrics": ["model_outputs"],
    "stream_leaderboard_upsert": ["leaderboard_log"],
}


@pytest.mark.parametrize("stored_before_stop", [False, True])
@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, workspace, awkward_dir, tmp_path, monkeypatch, name, stored_before_stop
):
    model_tables = {
        table: read_table_rows(awkward_dir, table)
        for table in ("saved_models", "saved_terms")
    }
    input_dir = write_tables(tmp_path / "inbox", **model_tables)

    def write_input_files(*file_indices):
        for table in STREAMED_TABLES[name]:
            rows = read_table_rows(awkward_dir, table)
            random.Random(0).shuffle(rows)
            table_dir = Path(input_dir, f"{table}.parquet")
            table_dir.mkdir(exist_ok=True)
            for i in file_indices:
                pq.write_table(
                    to_arrow_table(table, rows[i::3]), table_dir / f"{i}.parquet"
                )

    def run_stream():
        return getattr(streams, name)(spark, input_dir, workspace.root)

    original_commit = StoredTable.commit

    def failing_commit(*args):
        if stored_before_stop:
            original_commit(*args)
        raise InterruptedError

    write_input_files(0)
    run_stream()
    write_input_files(1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "commit", failing_commit)
        run_stream()
    assert_same_rows(
        run_stream(), run_sql(awkward_dir, getattr(streams_sql, name.upper()))
    )


def test_single_file_is_replayed_exactly_once_in_micro_batches(
    spark, workspace, small_dir
):
    first_run_df = streams.stream_clean_messages(spark, small_dir, workspace.root)
    assert_same_rows(
        streams.stream_clean_messages(spark, small_dir, workspace.root), first_run_df
    )
    commits_dir = Path(workspace.path("streams", "analyst_clean_live", "commits"))
    assert len(list(commits_dir.glob("[0-9]"))) == 3


def test_late_arriving_file_with_old_mtime_is_processed(spark, workspace, tmp_path):
    table_dir = tmp_path / "inbox" / "leaderboard_log.parquet"
    table_dir.mkdir(parents=True)
    for entry_no, age_in_days in enumerate((0, 100)):
        entry = {"entry_no": entry_no, "model": "lr", "run_id": f"run {entry_no}"}
        file_path = table_dir / f"{entry_no}.parquet"
        pq.write_table(to_arrow_table("leaderboard_log", [entry]), file_path)
        mtime = time.time() - age_in_days * 86_400
        os.utime(file_path, (mtime, mtime))
        leaderboard_df = streams.stream_leaderboard_upsert(
            spark, str(table_dir.parent), workspace.root
        )
        assert leaderboard_df.count() == entry_no + 1


def test_append_compacts_parts_by_tier(spark, workspace, monkeypatch):
    monkeypatch.setattr(versions, "_PARTS_PER_TIER", 3)
    table, part_counts = workspace.table("log"), []
    for i in range(10):
        table.append(spark.range(i, i + 1, numPartitions=1))
        part_counts.append(len(table.current().manifest["parts"]))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(row.id for row in table.read().collect()) == list(range(10))
