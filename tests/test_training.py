"""Tests for training jobs: fitting, holdout quality, checkpoints, run records and restarts."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from mailsift.jobs import run_all as run_all_job
from mailsift.jobs.run_all import run_all
from mailsift.models.saved import _stable_sum
from mailsift.operators.tfidf import Vectorizer
from mailsift.plans.features import tfidf_transform
from mailsift.plans.features_sql import TFIDF_TRANSFORM
from mailsift.runtime import create_local_df
from mailsift.sources.schemas import METRICS
from mailsift.sources.tables import load
from tests.support import run_sql, read_table_rows

SMALL_MODEL_PARAMS = {
    "rf": {"n_trees": 5, "max_depth": 3},
    "xgb": {"n_trees": 4, "max_depth": 2},
    "bilstm": {"epochs": 1, "embedding_size": 8, "hidden_size": 4},
}


class DenseReferenceSolver:
    """Reference Newton solver for the linear models, using dense TF-IDF features from SQL."""

    def __init__(self, data_dir):
        corpus = read_table_rows(data_dir, "corpus")
        tfidf_rows = run_sql(data_dir, TFIDF_TRANSFORM)
        self.rows = {message["msg_no"]: i for i, message in enumerate(corpus)}
        self.term_ids = {row["term"]: row["term_id"] for row in tfidf_rows}
        self.features = np.zeros((len(corpus), len(self.term_ids)))
        for row in tfidf_rows:
            self.features[self.rows[row["msg_no"]], row["term_id"]] = row["tfidf"]
        train_mask = [m["split"] == "train" and m["label"] in (0, 1) for m in corpus]
        labels = np.array([message["label"] for message in corpus])[train_mask].astype(
            int
        )
        self.x = self.features[train_mask]
        self.signs = 2.0 * labels - 1
        self.row_weights = len(labels) / (2 * np.bincount(labels)[labels])

    def log_objective(self, weights, intercept):
        margins = self.signs * (self.x @ weights + intercept)
        return weights @ weights / 2 + self.row_weights @ np.logaddexp(0, -margins)

    def solve(self, model):
        """Return the optimal weights and intercept.

        The weights are a linear combination of the training rows, so this solves for one
        coefficient per row.
        """
        gram, n = self.x @ self.x.T, len(self.x)
        design = np.column_stack([gram, np.ones(n)])
        coefs = np.zeros(n + 1)
        for _ in range(30):
            margins = self.signs * (design @ coefs)
            error_prob = 1 / (1 + np.exp(margins))
            loss_grad = (
                -error_prob if model == "lr" else -2 * np.maximum(1 - margins, 0)
            )
            loss_hess = (
                error_prob * (1 - error_prob) if model == "lr" else 2.0 * (margins < 1)
            )
            row_residuals = coefs[:n] + self.row_weights * self.signs * loss_grad
            residuals = np.append(row_residuals, coefs[:n].sum())
            jacobian = (
                np.eye(n, n + 1) + (self.row_weights * loss_hess)[:, None] * design
            )
            coefs -= np.linalg.solve(
                np.vstack([jacobian, np.append(np.ones(n), 0)]), residuals
            )
        return self.x.T @ coefs[:n], coefs[n]


def test_stable_sum_is_order_independent(spark):
    rng = np.random.default_rng(3)
    amounts = rng.normal(size=1000) * 10.0 ** rng.integers(-3, 7, 1000)
    rows = [
        (trial, amount) for trial in range(20) for amount in rng.permutation(amounts)
    ]
    by_permutation = create_local_df(spark, rows, "order int, amount double").groupBy(
        "order"
    )
    [total] = {
        row[1] for row in by_permutation.agg(_stable_sum(col("amount"))).collect()
    }
    assert total == pytest.approx(math.fsum(amounts), rel=1e-15)


def test_restart_trains_only_remaining_models(workspace, small_dir, monkeypatch):
    original_train_on = run_all_job.train_on

    def fail_on_svm(workspace, training, validation, model, *args):
        if model == "svm":
            raise InterruptedError
        return original_train_on(workspace, training, validation, model, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(run_all_job, "train_on", fail_on_svm)
        run_all(workspace, small_dir, ["nb", "svm"])
    completed_outputs = [workspace.checkpoint("nb"), workspace.dataset]
    paths_before_restart = [output.current().path for output in completed_outputs]

    rows = run_all(workspace, small_dir, ["nb", "svm"]).collect()
    assert sorted(row.model for row in rows) == ["nb", "svm"]
    assert [
        output.current().path for output in completed_outputs
    ] == paths_before_restart
    assert len(list(workspace.report("models").finished())) == 2


def test_run_all_vectorizes_once_for_multiple_models(workspace, small_dir, monkeypatch):
    original_transform = Vectorizer.transform
    transform_calls = []

    def spy_transform(vectorizer, messages_df):
        transform_calls.append(messages_df)
        return original_transform(vectorizer, messages_df)

    monkeypatch.setattr(Vectorizer, "transform", spy_transform)
    assert run_all(workspace, small_dir, ["nb", "lr"]).count() == 2
    assert len(transform_calls) == 1
