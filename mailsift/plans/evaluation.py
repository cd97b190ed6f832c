"""Metrics, curves, thresholds and error analysis for saved models and past scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsift.jobs import evaluate
from mailsift.models import explanations
from mailsift.models.saved import SavedModels
from mailsift.operators import errors, metrics, replies, thresholds
from mailsift.operators.binned_areas import approximate_auc
from mailsift.operators.leaderboard import BOARD_KEY
from mailsift.operators.metrics import RUN_KEY
from mailsift.operators.splits import get_labelled_split
from mailsift.sources.schemas import CHAT_CALLS, CORPUS, CORPUS_KEY, MODEL_OUTPUTS
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved model; publish metrics, confusion matrix, curve and leaderboard entry."""
    corpus = load(spark, data_dir, CORPUS, spread=True)
    return evaluate.evaluate_exported(
        Workspace(spark, work_dir), corpus, checkpoint_dir=data_dir
    )


def evaluate_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute accuracy, precision, recall, F1, ROC-AUC and PR-AUC for each scoring run."""
    return evaluate.evaluate_runs(
        Workspace(spark, work_dir), load(spark, data_dir, MODEL_OUTPUTS)
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC and PR-AUC to within 0.01, without sorting its scores."""
    return approximate_auc(_load_scored_outputs(spark, data_dir), RUN_KEY)


def chat_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the chat model's logged replies per split and count unanswered messages."""
    predictions = replies.get_first_replies(load(spark, data_dir, CHAT_CALLS))
    return replies.prediction_metrics(load(spark, data_dir, CORPUS), predictions)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return metrics.confusion_matrix(_load_scored_outputs(spark, data_dir), RUN_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and weighted-average precision, recall and F1 for each run."""
    return metrics.classification_report(_load_scored_outputs(spark, data_dir), RUN_KEY)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each run."""
    return metrics.pr_curve(
        metrics.compute_operating_points(
            _load_scored_outputs(spark, data_dir), RUN_KEY
        ),
        RUN_KEY,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each run."""
    return metrics.roc_curve(
        metrics.compute_operating_points(
            _load_scored_outputs(spark, data_dir), RUN_KEY
        ),
        RUN_KEY,
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with the observed phishing rate in ten bins per run."""
    return thresholds.calibration_bins(_load_scored_outputs(spark, data_dir), RUN_KEY)


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and the expected and maximum calibration error for each run."""
    return thresholds.calibration_summary(
        _load_scored_outputs(spark, data_dir), RUN_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and metrics at thresholds 0 to 1 in steps of 0.01."""
    return thresholds.threshold_sweep(_load_scored_outputs(spark, data_dir), RUN_KEY)


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each run's threshold on the validation split and report the resulting test metrics."""
    return thresholds.tune_threshold(_load_scored_outputs(spark, data_dir), BOARD_KEY)


def alarm_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's threshold and recall at false positive rate limits of 0.1%, 1% and 5%."""
    return thresholds.alarm_budget_thresholds(
        _load_scored_outputs(spark, data_dir), RUN_KEY
    )


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 most confident test errors per run and error type, with the message text."""
    corpus = load(spark, data_dir, CORPUS)
    return errors.find_confident_errors(
        _load_test_outputs(spark, data_dir), corpus, BOARD_KEY
    )


def misleading_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 25 terms that contribute most to test errors, per saved model and error type."""
    test_df = get_labelled_split(load(spark, data_dir, CORPUS, spread=True), "test")
    return explanations.misleading_terms(
        test_df, CORPUS_KEY, SavedModels.load(spark, data_dir)
    )


def hard_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that most runs misclassify, as candidates for relabelling."""
    return errors.find_hard_messages(
        _load_scored_outputs(spark, data_dir), load(spark, data_dir, CORPUS)
    )


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each run's test metrics down by source and by HTML or plain text."""
    corpus = load(spark, data_dir, CORPUS)
    return errors.metrics_by_slice(
        _load_test_outputs(spark, data_dir), corpus, BOARD_KEY
    )


def _load_scored_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_valid_outputs(load(spark, data_dir, MODEL_OUTPUTS))


def _load_test_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_scored_outputs(spark, data_dir).filter(col("split") == "test")
