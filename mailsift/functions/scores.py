"""Convert raw model outputs to phishing scores, predictions and classification metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, exp, floor, get, size, when

from mailsift.functions.common import safe_divide

DEFAULT_THRESHOLD = 0.5


def sigmoid(margin: Column) -> Column:
    """Convert a margin to a score. Extreme and infinite margins saturate at 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def softmax_score(logits: Column) -> Column:
    """Return the probability of class 1, or null unless there are exactly two logits."""
    return when(size(logits) == 2, sigmoid(get(logits, 1) - get(logits, 0)))


def score_from_output(probability: Column, margin: Column, logits: Column) -> Column:
    """Compute the score from the first non-null output; return null if it is outside [0, 1]."""
    score = coalesce(probability, sigmoid(margin), softmax_score(logits))
    return when(score.between(0.0, 1.0), score)


def predict(score: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 at or above the threshold, 0 below it and null for a null score."""
    return (score >= threshold).cast("int")


def error_kind(label: Column) -> Column:
    """Return the error type of a misclassified message, given its true label."""
    return when(label == 1, "false_negative").otherwise("false_positive")


def score_bucket(score: Column, steps: int) -> Column:
    """Return the largest k for which the score is at least k / `steps`.

    Flooring the product would misplace boundary scores: as a float, 0.29 * 100 is just below 29.
    """
    nearest = floor(score * steps + 0.5)
    return (nearest - (score < nearest / float(steps)).cast("int")).cast("int")


def confusion_counts() -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregates over the `label` and `score` columns."""
    predicted_positive = col("score") >= DEFAULT_THRESHOLD
    actual_positive = col("label") == 1
    return [
        count_if(predicted_positive & actual_positive).alias("tp"),
        count_if(predicted_positive & ~actual_positive).alias("fp"),
        count_if(~predicted_positive & actual_positive).alias("fn"),
        count_if(~predicted_positive & ~actual_positive).alias("tn"),
    ]


def metrics_from_counts(*names: str) -> list[Column]:
    """Compute the named metrics (accuracy, precision, recall, f1) from `tp`, `fp`, `fn`, `tn`."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    fractions = {
        "accuracy": (tp + tn, tp + fp + fn + tn),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return [safe_divide(*fractions[name]).alias(name) for name in names]
