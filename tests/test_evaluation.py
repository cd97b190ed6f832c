"""Tests for metrics against hand-computed values, evaluation reports and the leaderboard."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, raise_error

from mailsift.functions.scores import score_bucket
from mailsift.jobs.evaluate import evaluate, evaluate_exported, evaluate_predictions
from mailsift.jobs.leaderboard import Leaderboard
from mailsift.jobs.reports import ModelReports
from mailsift.operators.metrics import binary_metrics
from mailsift.plans import evaluation, leaderboards
from mailsift.plans.leaderboards_sql import LEADERBOARD_UPSERT
from mailsift.sources.schemas import CORPUS, LEADERBOARD_LOG, METRICS
from mailsift.sources.tables import load
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([1, 0, 0, 1], [0.7, 0.3, 0.05, 0.95], [1, 1, 1, 1, 1, 1]),
        ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], [3 / 4, 1, 1 / 2, 2 / 3, 3 / 4, 5 / 6]),
        (
            [0, 1, 1, 0, 1, 0],
            [0.5, 0.5, 0.5, 0.2, 0.9, 0.9],
            [2 / 3, 0.6, 1, 0.75, 11 / 18, 17 / 30],
        ),
        ([0, 0], [0.2, 0.9], [1 / 2, 0, 0, 0, 0, 0]),
        ([1, 1], [0.2, 0.9], [1 / 2, 1, 1 / 2, 2 / 3, 0, 1]),
        ([], [], [0, 0, 0, 0, 0, 0]),
    ],
    ids=["separable", "untied", "tied", "no positives", "no negatives", "no rows"],
)
def test_binary_metrics_match_hand_computed_values(spark, labels, scores, expected):
    rows = list(zip(labels, scores, strict=True))
    scored_df = spark.createDataFrame(rows, "label int, score double")
    assert list(binary_metrics(scored_df).first()) == pytest.approx(
        [len(labels), *expected]
    )


def test_score_bucket_is_exact_at_and_just_below_boundaries(spark):
    boundary = col("id") / 100
    df = spark.range(1, 101).select(
        "id", score_bucket(boundary, 100), score_bucket(boundary - 2e-16, 100)
    )
    assert all(
        (bucket_at, bucket_below) == (k, k - 1)
        for k, bucket_at, bucket_below in df.collect()
    )


def test_evaluation_publishes_reports_and_one_leaderboard_row_per_model(
    spark, workspace, data_dir
):
    evaluation.evaluate_saved_models(spark, data_dir, workspace.root)
    results = evaluation.evaluate_saved_models(spark, data_dir, workspace.root)
    assert_same_rows(
        Leaderboard(workspace).read().drop("entry_no", "extras"), results.drop("n")
    )
    reports = ModelReports(workspace)
    for result in collect_rows(results):
        metrics_dir = Path(
            workspace.report("models").current().path,
            "metrics",
            f"of={result['model']}",
        )
        assert (
            json.loads("".join(file.read_text() for file in metrics_dir.glob("part-*")))
            == result
        )
        cells = reports.read(result["model"], "confusion_matrix").collect()
        n_correct = sum(cell.n for cell in cells if cell.label == cell.pred)
        assert len(cells) == 4 and n_correct / result["n"] == result["accuracy"]
        curve = reports.read(result["model"], "pr_curve").orderBy("point_no").collect()
        area = sum(
            (b.recall - a.recall) * b.precision for a, b in zip(curve, curve[1:])
        )
        assert area == pytest.approx(result["pr_auc"])


def test_evaluation_fails_fast_on_unknown_model_or_split(spark, workspace, small_dir):
    corpus = load(spark, small_dir, CORPUS)
    with pytest.raises(ValueError, match="Unknown model"):
        evaluate(workspace, corpus, "knn")
    with pytest.raises(ValueError, match="Unknown model"):
        evaluate_exported(workspace, corpus, small_dir, ["lr", "knn"])
    with pytest.raises(ValueError, match="Unknown split"):
        evaluate_exported(workspace, corpus, small_dir, split="dev")
    assert not Path(workspace.root).exists()


def test_every_output_is_evaluated_or_quarantined(spark, workspace, awkward_dir):
    evaluated_df = evaluation.evaluate_runs(spark, awkward_dir, workspace.root)
    unusable_df = workspace.report("unusable_outputs", kind="json").read()
    n_evaluated, n_unusable = (
        sum(row.n for row in df.collect()) for df in (evaluated_df, unusable_df)
    )
    assert n_unusable == workspace.quarantine("model_outputs").read().count()
    assert n_evaluated + n_unusable == len(
        read_table_rows(awkward_dir, "model_outputs")
    )


def test_leaderboard_upsert_handles_unordered_and_overlapping_batches(
    spark, workspace, awkward_dir
):
    log_df = load(spark, awkward_dir, LEADERBOARD_LOG)
    leaderboard = Leaderboard(workspace)
    for batch_filter in (
        "entry_no >= 120",
        "entry_no < 60",
        "entry_no BETWEEN 40 AND 140",
    ):
        leaderboard.submit(log_df.filter(batch_filter))
    assert_same_rows(leaderboard.read(), run_sql(awkward_dir, LEADERBOARD_UPSERT))


def test_failed_update_preserves_previous_leaderboard(spark, workspace, small_dir):
    log_df = load(spark, small_dir, LEADERBOARD_LOG)
    leaderboard = Leaderboard(workspace)
    before = collect_rows(leaderboard.submit(log_df))
    with pytest.raises(PySparkException):
        leaderboard.submit(
            log_df.withColumn("run_id", raise_error("stop").cast("string"))
        )
    assert_same_rows(leaderboard.read(), before)


def test_replayed_submissions_do_not_overwrite_refreshed_rows(
    spark, workspace, awkward_dir
):
    refreshed = leaderboards.leaderboard_refresh(
        spark, awkward_dir, workspace.root
    ).drop("outcome")
    replayed = leaderboards.leaderboard_upsert(spark, awkward_dir, workspace.root)
    assert_same_rows(replayed.select(*refreshed.columns), refreshed)


def test_csv_export_has_one_column_per_extra_metric(spark, workspace):
    names = ["epochs", "F1", "epochs"]
    extras = [{"metric": name, "amount": 1.0 + n} for n, name in enumerate(names)]
    entry = {
        "entry_no": 1,
        "model": "lr",
        "run_id": "a",
        "metrics": {"f1": 0.5},
        "extras": extras,
    }
    leaderboard = Leaderboard(workspace)
    leaderboard.submit(
        spark.createDataFrame(to_arrow_table("leaderboard_log", [entry]))
    )
    leaderboard.export_csv()
    [file] = Path(workspace.report("leaderboard_csv").current().path).glob("*.csv")
    [row] = csv.DictReader(file.read_text().splitlines())
    assert list(row) == ["model", "run_id", *METRICS, "extra_F1", "epochs"]
    assert (row["f1"], row["recall"], row["extra_F1"], row["epochs"]) == (
        "0.5",
        "",
        "2.0",
        "3.0",
    )


def test_csv_export_handles_many_extra_metrics(spark, workspace):
    extras = [{"metric": f"x{n:05d}", "amount": float(n)} for n in range(10_001)]
    entry = {"entry_no": 1, "model": "lr", "run_id": "a", "extras": extras}
    leaderboard = Leaderboard(workspace)
    leaderboard.submit(
        spark.createDataFrame(to_arrow_table("leaderboard_log", [entry]))
    )
    leaderboard.export_csv()
    [file] = Path(workspace.report("leaderboard_csv").current().path).glob("*.csv")
    [row] = csv.DictReader(file.read_text().splitlines())
    assert all(float(row[extra["metric"]]) == extra["amount"] for extra in extras)


def test_evaluate_predictions_updates_leaderboard_when_export_fails(
    spark, workspace, monkeypatch
):
    def fail_export(leaderboard):
        raise OSError

    monkeypatch.setattr(Leaderboard, "export_csv", fail_export)
    dataset = spark.range(4).selectExpr("id", "int(id % 2) AS label", "'test' AS split")
    scores = [(0, 0.6), (1, 0.9), (2, None), (9, 0.1)]
    predictions_df = spark.createDataFrame(scores, "id long, score double")
    extras = {"cost": 2, "n_scored": count("score")}
    evaluate_predictions(
        workspace, dataset, ["id"], predictions_df, "Own/Model", extras=extras
    )
    evaluate_predictions(workspace, dataset, ["id"], predictions_df.limit(0), "silent")
    scored_entry, empty_entry = Leaderboard(workspace).read().orderBy("model").collect()
    assert (
        scored_entry[2:8] == pytest.approx((1 / 2, 1 / 2, 1, 2 / 3, 1, 1))
        and empty_entry[2:8] == (0,) * 6
    )
    assert list(map(tuple, scored_entry.extras)) == [("cost", 2), ("n_scored", 2)]
    assert ModelReports(workspace).read("Own/Model", "metrics").first().n == 2
