"""Maintain and rank the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from mailsift.jobs.evaluate import evaluate_predictions, refresh_leaderboard
from mailsift.jobs.leaderboard import Leaderboard
from mailsift.operators.leaderboard import (
    get_latest_entries,
    rank_by_f1,
    parse_submissions,
)
from mailsift.plans import scoring
from mailsift.sources.schemas import CORPUS, CORPUS_KEY, LEADERBOARD_LOG, MODEL_OUTPUTS
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace


def leaderboard_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest submission per run into the stored leaderboard and export it as CSV."""
    leaderboard = Leaderboard(Workspace(spark, work_dir))
    entries = leaderboard.submit(load(spark, data_dir, LEADERBOARD_LOG))
    leaderboard.export_csv()
    return entries


def leaderboard_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace submitted metrics with test metrics recomputed from each run's outputs."""
    workspace = Workspace(spark, work_dir)
    Leaderboard(workspace).submit(load(spark, data_dir, LEADERBOARD_LOG))
    refreshed = refresh_leaderboard(workspace, load(spark, data_dir, MODEL_OUTPUTS))
    return refreshed.drop("entry_no", "extras")


def publish_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate plugin and chat model predictions and publish both results to the leaderboard."""
    workspace = Workspace(spark, work_dir)
    corpus = load(spark, data_dir, CORPUS)
    Leaderboard(workspace).submit(load(spark, data_dir, LEADERBOARD_LOG))
    predictions = {
        "plugin": scoring.score_with_plugin_model(spark, data_dir, workspace.root),
        "chat": scoring.parse_replies(spark, data_dir).withColumnRenamed(
            "pred", "score"
        ),
    }
    coverage = {"n_scored": count("score"), "n_unscored": count_if(isnull("score"))}
    for model, scores in predictions.items():
        evaluate_predictions(
            workspace, corpus, CORPUS_KEY, scores, model, extras=coverage
        )
    return Leaderboard(workspace).read().drop("entry_no")


def leaderboard_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs by F1, overall and within each model."""
    latest_entries = get_latest_entries(
        parse_submissions(load(spark, data_dir, LEADERBOARD_LOG))
    )
    return rank_by_f1(latest_entries.drop("entry_no", "extras"))
