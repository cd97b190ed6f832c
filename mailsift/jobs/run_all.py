"""Run the end-to-end pipeline, from raw feeds to the leaderboard."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mailsift.jobs.evaluate import MANUAL_RUN, evaluate
from mailsift.jobs.leaderboard import Leaderboard
from mailsift.jobs.preprocess import preprocess
from mailsift.jobs.train import train_on
from mailsift.models.registry import CLASSICAL_MODELS, check_model_names
from mailsift.models.training_set import TrainingSet
from mailsift.operators.cleaning import CleaningConfig
from mailsift.operators.splits import DEFAULT_SEED, SplitConfig, get_labelled_split
from mailsift.operators.vocabulary import DEFAULT_FEATURES, FeatureConfig
from mailsift.runtime import map_concurrently
from mailsift.sources.feeds import MESSAGE_KEY
from mailsift.sources.schemas import METRICS
from mailsift.sources.versions import VersionedFolder
from mailsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def run_all(
    workspace: Workspace,
    data_dir: str,
    models: Sequence[str] = CLASSICAL_MODELS,
    seed: int = DEFAULT_SEED,
    strip_html: bool = True,
    features: FeatureConfig = DEFAULT_FEATURES,
    options: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Preprocess, then train, save, reload and test each model; return their leaderboard rows.

    `options` maps model names to learner options. The models share one vocabulary and one
    feature table, and are trained concurrently. A restart reuses models already trained on
    this dataset, and evaluates only those without a completed evaluation.
    """
    options = {model: dict((options or {}).get(model, {})) for model in models}
    check_model_names(models)
    dataset = preprocess(
        workspace,
        data_dir,
        CleaningConfig(strip_html=strip_html),
        SplitConfig(seed=seed),
    )
    train_df = get_labelled_split(dataset, "train")
    val_df = get_labelled_split(dataset, "val")
    training_set = TrainingSet(train_df, MESSAGE_KEY, features, shared=len(options) > 1)
    lineage = {
        "dataset": workspace.dataset.current().path,
        "seed": seed,
        **asdict(features),
    }
    leaderboard_lock = threading.Lock()

    def train_and_evaluate(model: str) -> None:
        recipe = {**lineage, "options": options[model]}
        progress = VersionedFolder(workspace.spark, workspace.path("progress", model))
        if not _is_trained(workspace, model, recipe):
            train_on(
                workspace,
                training_set,
                val_df,
                model,
                None,
                seed,
                options[model],
                recipe,
            )
        checkpoint_path = workspace.checkpoint(model).current().path
        if progress.is_made_from(checkpoint_path):
            logger.info("Keeping the results of %s", model)
            return
        with leaderboard_lock:
            evaluate(workspace, dataset, model)
        progress.commit(progress.begin(), {"recipe": checkpoint_path})

    trainable_models = list(options) if training_set.has_both_classes else []
    map_concurrently(workspace.spark, train_and_evaluate, trainable_models)
    sizes = {
        "n_train": training_set.size,
        "n_test": get_labelled_split(dataset, "test").count(),
    }
    leaderboard_df = Leaderboard(workspace).read()
    results_df = leaderboard_df.filter(
        col("model").isin(trainable_models) & (col("run_id") == MANUAL_RUN)
    )
    size_cols = [lit(n).cast("long").alias(name) for name, n in sizes.items()]
    return results_df.select("model", "run_id", *size_cols, *METRICS)


def _is_trained(workspace: Workspace, model: str, recipe: Any) -> bool:
    checkpoint = workspace.checkpoint(model).latest()
    if checkpoint is None or not checkpoint.made_from(recipe):
        return False
    return workspace.run_record(checkpoint.manifest["run_id"]).exists()
