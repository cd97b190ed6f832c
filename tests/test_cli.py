"""Tests for the CLI commands, from feed ingestion to the leaderboard."""

import re
from pathlib import Path

import pytest

from mailsift.cli import main
from mailsift.jobs.leaderboard import Leaderboard
from mailsift.plans.catalog import QUERIES


def test_run_all_accepts_models_seed_and_keep_html_options(workspace, small_dir):
    path_args = ["--work-dir", workspace.root, "--data-dir", small_dir]
    main(["run-all", *path_args, "--models", "nb", "--seed", "3", "--keep-html"])
    assert [row.model for row in Leaderboard(workspace).read().collect()] == ["nb"]
    assert workspace.dataset.read().filter("body_clean LIKE '%</%'").count() > 0


def test_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    output_path = f"{tmp_path}/out.csv"
    main(
        [
            "query",
            "dataset_statistics",
            "--data-dir",
            small_dir,
            "--output",
            output_path,
        ]
    )
    assert spark.read.csv(output_path, header=True).count() == 4


def test_train_exits_on_unknown_model(tmp_path):
    with pytest.raises(SystemExit):
        main(["train", "--work-dir", str(tmp_path), "--model", "knn"])


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
