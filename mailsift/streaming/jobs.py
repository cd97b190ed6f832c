"""Streaming jobs built on the batch operators, so both modes produce the same rows.

No job uses a watermark: late rows are always processed and duplicates are always ignored.
Previously seen row numbers are looked up in the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, to_date

from mailsift.functions.labels import class_counts
from mailsift.jobs.leaderboard import Leaderboard
from mailsift.models.linear import LinearModel, score_linear_models
from mailsift.operators.cleaning import (
    DEFAULT_CLEANING,
    CleaningConfig,
    clean_bodies,
    clean_messages,
)
from mailsift.operators.dedup import deduplicate
from mailsift.operators.metrics import RUN_KEY, threshold_metrics, get_valid_outputs
from mailsift.operators.profiles import markup_signs
from mailsift.sources.feeds import ANALYST, Feed, resolve_feeds, union_by_name
from mailsift.sources.workspace import Workspace
from mailsift.streaming.sinks import (
    StreamJob,
    UpsertTable,
    make_dedup_append_sink,
    make_dedup_count_sink,
    make_overwrite_sink,
)


def cleaning_job(
    workspace: Workspace,
    feed: Feed,
    stream_df: DataFrame,
    config: CleaningConfig = DEFAULT_CLEANING,
) -> StreamJob:
    """Build a job that appends a feed's cleaned messages and raw bodies to an interim table."""
    name = f"{feed.name}_clean_live"
    table = workspace.interim(name)
    cleaned_df = clean_messages(feed.unify(stream_df), config)
    return StreamJob(
        workspace, name, cleaned_df, make_dedup_append_sink(table), _make_reader(table)
    )


def dedup_job(
    workspace: Workspace,
    streams: Mapping[str, DataFrame],
    config: CleaningConfig = DEFAULT_CLEANING,
) -> StreamJob:
    """Build a job that deduplicates messages across `streams`, which is keyed by source name."""
    name = "combined_live"
    messages_df = union_by_name(
        feed.unify(streams[feed.name]) for feed in resolve_feeds(streams)
    )
    sink = UpsertTable(
        workspace.interim(name), lambda df: deduplicate(df).drop("n_copies")
    )
    return StreamJob(
        workspace, name, clean_messages(messages_df, config), sink, sink.read
    )


def scoring_job(
    workspace: Workspace,
    feed: Feed,
    stream_df: DataFrame,
    models: Mapping[str, LinearModel],
) -> StreamJob:
    """Build a job that appends each model's score for every feed message, regardless of length."""
    name = f"{feed.name}_scores_live"
    table = workspace.table("predictions", name)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return score_linear_models(batch_df, models).select(
            "model", "row_no", "score", "pred"
        )

    texts_df = clean_bodies(stream_df.select("row_no", "body")).drop("body")
    return StreamJob(
        workspace,
        name,
        texts_df,
        make_dedup_append_sink(table, score_batch),
        _make_reader(table),
    )


def daily_profile_job(workspace: Workspace, captures_df: DataFrame) -> StreamJob:
    """Build a job that maintains total, class and HTML counts of analyst captures by capture date."""
    dated_df = ANALYST.unify(
        captures_df.filter(col("captured_at").isNotNull()), "captured_at"
    )
    markup_df = markup_signs(dated_df, "captured_at").withColumn(
        "capture_day", to_date("captured_at")
    )
    n_html = count_if(col("flagged") | col("detected")).alias("n_html")
    name = "daily_profile_live"
    state_table = workspace.interim(f"{name}_captures")
    report = workspace.report(name)
    sink = make_dedup_count_sink(
        state_table,
        report,
        "capture_day",
        count("*").alias("n"),
        *class_counts(),
        n_html,
    )
    return StreamJob(workspace, name, markup_df, sink, report.read)


def run_metrics_job(workspace: Workspace, outputs_df: DataFrame) -> StreamJob:
    """Build a job that maintains per-run confusion counts, accuracy, precision, recall and F1."""
    metrics_df = threshold_metrics(get_valid_outputs(outputs_df), RUN_KEY)
    name = "run_metrics_live"
    table = workspace.report(name)
    return StreamJob(
        workspace, name, metrics_df, make_overwrite_sink(table), table.read, "complete"
    )


def leaderboard_job(workspace: Workspace, submissions_df: DataFrame) -> StreamJob:
    """Build a job that idempotently merges submissions into the leaderboard."""
    leaderboard = Leaderboard(workspace)

    def submit_batch(batch_df: DataFrame, batch_id: int) -> None:
        leaderboard.submit(batch_df)

    return StreamJob(
        workspace, "leaderboard", submissions_df, submit_batch, leaderboard.read
    )


def _make_reader(table: StoredTable) -> Callable[[], DataFrame]:
    return lambda: table.read().drop("batch_id")
