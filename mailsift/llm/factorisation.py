"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mailsift.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    reduce_lists,
)


class SparseRows(NamedTuple):
    """A CSR matrix: row `i` is the slice `bounds[i]:bounds[i + 1]` of `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], lengths)
        features = self.features[entries].astype(np.intp)
        values = self.values[entries].astype(float)
        return SparseRows(features, values, lengths_to_bounds(lengths))


@dataclass
class FactorisationMachine:
    """A linear model plus pairwise interactions, weighted by dot products of `factors` columns."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.margins(rows)[0])

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds per row, and the sum of factor times value per factor and row.

        The pairwise products add up to (square of the sum - sum of the squares) / 2, so the cost
        is linear in the number of features in a row.
        """
        margins = self.bias + reduce_lists(
            self.weights[rows.features] * rows.values, rows.bounds
        )
        factor_sums = np.empty((len(self.factors), len(margins)))
        for i, factor in enumerate(self.factors):
            terms = factor[rows.features] * rows.values
            factor_sums[i] = reduce_lists(terms, rows.bounds)
            margins += (factor_sums[i] ** 2 - reduce_lists(terms**2, rows.bounds)) / 2
        return margins, factor_sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean logistic loss.

        Returns the bias gradient, the features present in `rows`, and a matrix with one column
        per such feature, holding its weight gradient followed by its factor gradients.
        """
        margins, factor_sums = self.margins(rows)
        errors = (_sigmoid(margins) - labels) / len(labels)
        row_idx = parent_indices(rows.bounds)
        active_features, col_idx = np.unique(rows.features, return_inverse=True)
        weight_grads = errors[row_idx] * rows.values
        gradients = [np.bincount(col_idx, weight_grads)]
        for factor, factor_sum in zip(self.factors, factor_sums):
            other_terms = factor_sum[row_idx] - factor[rows.features] * rows.values
            gradients.append(np.bincount(col_idx, weight_grads * other_terms))
        return float(errors.sum()), active_features, np.array(gradients)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for mini-batch AdaGrad, with weight decay on the features present in each batch."""

    rank: int = 8
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.15
    decay: float = 1e-5
    seed: int = 42

    def fit(
        self, rows: SparseRows, labels: np.ndarray, n_features: int
    ) -> FactorisationMachine:
        """Train a model. Unseen features have no effect; with no rows, it always predicts 0.5."""
        rng = np.random.default_rng(self.seed)
        parameters = np.zeros((1 + self.rank, n_features))
        seen_features = np.flatnonzero(np.bincount(rows.features))
        parameters[1:, seen_features] = rng.normal(
            0, 0.01, (self.rank, len(seen_features))
        )
        model = FactorisationMachine(0.0, parameters[0], parameters[1:])
        squared_grad_sums = np.full_like(parameters, 1e-4)
        for _ in range(self.steps if len(labels) else 0):
            batch = rng.choice(
                len(labels), min(self.batch_size, len(labels)), replace=False
            )
            bias_grad, active_idx, gradients = model.gradients(
                rows.take(batch), labels[batch]
            )
            for values, sum_sq, gradient in zip(
                parameters, squared_grad_sums, gradients
            ):
                gradient += self.decay * values[active_idx]
                sum_sq[active_idx] += gradient**2
                values[active_idx] -= (
                    self.learning_rate * gradient / np.sqrt(sum_sq[active_idx])
                )
            model.bias -= self.learning_rate * bias_grad
        return model


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
