"""Evaluate saved models, supplied predictions or raw outputs of past runs, and publish reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from mailsift.jobs.leaderboard import Leaderboard
from mailsift.jobs.reports import ModelReports
from mailsift.models.registry import check_model_names, load_model
from mailsift.models.saved import SavedModels
from mailsift.operators import metrics
from mailsift.operators.splits import get_labelled_split
from mailsift.runtime import create_local_df, materialize, run_concurrently
from mailsift.sources.schemas import CORPUS_KEY, LEADERBOARD_LOG, METRICS, SPLITS
from mailsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)

MANUAL_RUN = "manual"


def evaluate(
    workspace: Workspace,
    dataset: DataFrame,
    model: str = "lr",
    split: str = "test",
    checkpoint_dir: str | None = None,
    run_id: str = MANUAL_RUN,
) -> DataFrame:
    """Score a split with a model saved by `train`, then call `publish_scores`."""
    check_model_names([model])
    eval_df = _get_evaluation_split(dataset, split).select("label", "body_clean")
    scored = load_model(workspace.checkpoint(model, checkpoint_dir)).score(eval_df)
    run = create_local_df(
        workspace.spark, [(model, run_id)], "model string, run_id string"
    )
    return publish_scores(workspace, run, scored.withColumn("model", lit(model)))


def evaluate_exported(
    workspace: Workspace,
    dataset: DataFrame,
    checkpoint_dir: str,
    models: Sequence[str] | None = None,
    split: str = "test",
    run_id: str = MANUAL_RUN,
    key: Sequence[str] = CORPUS_KEY,
) -> DataFrame:
    """Score a split with linear `models` from saved_models (default: all) and publish results."""
    eval_df = _get_evaluation_split(dataset, split)
    exported = SavedModels.load(workspace.spark, checkpoint_dir)
    exported = exported if models is None else exported.only(models)
    runs = exported.intercepts.select("model", lit(run_id).alias("run_id"))
    return publish_scores(workspace, runs, exported.score(eval_df, [*key, "label"]))


def evaluate_predictions(
    workspace: Workspace,
    dataset: DataFrame,
    key: Sequence[str],
    predictions: DataFrame,
    model: str,
    run_id: str = MANUAL_RUN,
    split: str = "test",
    extras: Mapping[str, Column | float] | None = None,
) -> DataFrame:
    """Evaluate any model's `predictions` (one `score` per `key`) with `publish_scores`.

    Messages without a score are excluded from the metrics. `extras` are additional leaderboard
    metrics: constants, or aggregates over the split's `label` and `score`.
    """
    labels = _get_evaluation_split(dataset, split).select(*key, "label")
    scores = predictions.select(*key, col("score").cast("double"))
    scored = materialize(
        labels.join(scores, list(key), "left").select("label", "score")
    )
    extra_cols = [
        lit(value).cast("double").alias(name) for name, value in (extras or {}).items()
    ]
    extra_metrics = (
        list(scored.agg(*extra_cols).first().asDict().items()) if extra_cols else None
    )
    schema = f"model string, run_id string, extras {LEADERBOARD_LOG.columns['extras']}"
    run = create_local_df(workspace.spark, [(model, run_id, extra_metrics)], schema)
    return publish_scores(
        workspace, run, scored.dropna().withColumn("model", lit(model))
    )


def publish_scores(
    workspace: Workspace, runs: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return `runs` (one per `model`) with `n` and six metrics, all 0 for a model with no scores.

    Also writes their `ModelReports`. The leaderboard is updated last, so a row there guarantees
    that the model's reports are complete.
    """
    scores = materialize(scored.select("model", "label", "score"))
    points = materialize(metrics.compute_operating_points(scores, ["model"]))
    run_metrics = runs.join(
        metrics.metrics_from_points(points, ["model"]), "model", "left"
    )
    results = ModelReports(workspace).publish(
        run_metrics.fillna(0, ["n", *METRICS]),
        confusion_matrix=metrics.confusion_matrix(scores, ["model"]),
        pr_curve=metrics.pr_curve(points, ["model"]),
    )
    leaderboard = Leaderboard(workspace)
    leaderboard.record(results)
    try:
        leaderboard.export_csv()
    except Exception:
        logger.exception(
            "The results are on the leaderboard, but its CSV copy is out of date"
        )
    return results


def _get_evaluation_split(dataset: DataFrame, split: str) -> DataFrame:
    if split not in SPLITS:
        raise ValueError(f"Unknown split {split!r}; choose from {', '.join(SPLITS)}.")
    return get_labelled_split(dataset, split)


def evaluate_runs(workspace: Workspace, outputs: DataFrame) -> DataFrame:
    """Write the six metrics of every scoring run as JSON; quarantine and count invalid outputs."""

    def quarantine_invalid_outputs() -> None:
        invalid = workspace.quarantine("model_outputs").publish(
            metrics.unusable_outputs(outputs)
        )
        counts = invalid.groupBy(*metrics.RUN_KEY, "reason").agg(count("*").alias("n"))
        workspace.report("unusable_outputs", kind="json").publish(counts)

    def publish_metrics() -> DataFrame:
        run_metrics = metrics.binary_metrics(
            metrics.get_valid_outputs(outputs), metrics.RUN_KEY
        )
        return workspace.report("run_metrics", kind="json").publish(run_metrics)

    run_metrics, _ = run_concurrently(
        workspace.spark, publish_metrics, quarantine_invalid_outputs
    )
    return run_metrics


def refresh_leaderboard(
    workspace: Workspace, outputs: DataFrame, split: str = "test"
) -> DataFrame:
    """Upsert each run's metrics into the leaderboard and return all rows with their `outcome`."""
    scored = metrics.get_valid_outputs(outputs.filter(col("split") == split))
    return Leaderboard(workspace).record(
        metrics.binary_metrics(scored, ["model", "run_id"])
    )
