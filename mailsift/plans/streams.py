"""Run the streaming jobs over all available input. Reuse the same `work_dir` to resume a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.models.saved import SavedModels
from mailsift.sources.feeds import ANALYST, FEEDS, MESSAGE_KEY
from mailsift.sources.schemas import LEADERBOARD_LOG, MODEL_OUTPUTS
from mailsift.sources.workspace import Workspace
from mailsift.streaming import jobs
from mailsift.streaming.arrivals import replay_as_stream


def stream_clean_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean analyst feed messages as they arrive and append them to an interim table."""
    workspace = Workspace(spark, work_dir)
    job = jobs.cleaning_job(
        workspace, ANALYST, replay_as_stream(workspace, data_dir, ANALYST.spec)
    )
    return job.catch_up().select("row_no", "id", "body_is_html", "body_clean", "label")


def stream_merge_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert messages into the deduplicated table, keeping the highest-priority duplicate."""
    workspace = Workspace(spark, work_dir)
    streams = {
        feed.name: replay_as_stream(workspace, data_dir, feed.spec) for feed in FEEDS
    }
    merged_df = jobs.dedup_job(workspace, streams).catch_up()
    return merged_df.select(*MESSAGE_KEY, "id", "subject", "body_clean", "label")


def stream_score_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score analyst feed messages with the saved 'lr' model as they arrive."""
    workspace = Workspace(spark, work_dir)
    models = SavedModels.load(spark, data_dir).each_of(["lr"])
    job = jobs.scoring_job(
        workspace, ANALYST, replay_as_stream(workspace, data_dir, ANALYST.spec), models
    )
    return job.catch_up().drop("model")


def stream_daily_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate daily message, class and HTML counts for the analyst feed, including late data."""
    workspace = Workspace(spark, work_dir)
    return jobs.daily_profile_job(
        workspace, replay_as_stream(workspace, data_dir, ANALYST.spec)
    ).catch_up()


def stream_run_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each run's confusion counts and threshold metrics as its model outputs arrive."""
    workspace = Workspace(spark, work_dir)
    return jobs.run_metrics_job(
        workspace, replay_as_stream(workspace, data_dir, MODEL_OUTPUTS)
    ).catch_up()


def stream_leaderboard_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert submissions into the leaderboard, handling late and duplicate entries."""
    workspace = Workspace(spark, work_dir)
    job = jobs.leaderboard_job(
        workspace, replay_as_stream(workspace, data_dir, LEADERBOARD_LOG)
    )
    return job.catch_up().drop("extras")
