"""Registry of named models and their checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import fields
from typing import Any
from mailsift.models.linear import LinearModel
from mailsift.models.training_set import TrainingSet
from mailsift.sources.versions import Version, VersionedFolder

# Each learner takes the training set, a seed and learner-specific options.
LEARNERS: dict[str,] = {}

CLASSICAL_MODELS = ("lr", "svm", "nb", "rf", "xgb")
MODEL_NAMES = tuple(LEARNERS)


def check_model_names(
    names: Iterable[str], valid_names: Iterable[str] = MODEL_NAMES
) -> None:
    """Fail fast with `ValueError` on unknown model names, before a job spends hours on valid ones."""
    if unknown := set(names).difference(valid_names):
        raise ValueError(
            f"Unknown model {sorted(unknown)}; choose from {', '.join(valid_names)}."
        )
