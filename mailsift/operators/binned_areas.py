"""Histogram-based ROC-AUC and average precision for very large runs, with bounded error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, log, when

from mailsift.functions.common import safe_divide
from mailsift.operators.joins import lookup_join
from mailsift.operators.metrics import binary_metrics, class_sizes, auc_aggregates
from mailsift.runtime import materialize

# Equal-width log-odds bins keep resolution near 0 and 1. Doubles span under 800 log-odds units.
_BINS_PER_LOG_ODDS = 256


def approximate_auc(
    scored: DataFrame, group_cols: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Return `n`, `roc_auc` and `pr_auc` per run, with both AUCs accurate to within `tolerance`.

    Scores in the same bin are treated as ties. The histogram also bounds the resulting error,
    and the rare runs whose bound exceeds `tolerance` fall back to exact computation.
    """
    bins = scored.groupBy(*group_cols, _log_odds_bin(col("score")).alias("bin")).agg(
        *class_sizes(), (F.min("score") < F.max("score")).alias("blurred")
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("bin"))
    points = bins.withColumns(
        {"tp": F.sum("positives").over(window), "fp": F.sum("negatives").over(window)}
    )
    estimates = materialize(
        points.groupBy(*group_cols).agg(
            F.sum(col("positives") + col("negatives")).alias("n"),
            *auc_aggregates(),
            (_max_auc_error() < tolerance).alias("close"),
        )
    )
    within_tolerance = estimates.filter("close").drop("close")
    fallback_runs = estimates.filter(~col("close")).select(*group_cols)
    if fallback_runs.isEmpty():
        return within_tolerance
    exact = binary_metrics(
        lookup_join(scored, fallback_runs, group_cols, "semi"), group_cols
    )
    return within_tolerance.unionByName(exact.select(*within_tolerance.columns))


def _log_odds_bin(score: Column) -> Column:
    """Map a score monotonically to a log-odds bin; exactly 0 and 1 get the outermost bins."""
    boundary = when(score == 0, -1000.0).when(score == 1, 1000.0)
    return floor(boundary.otherwise(log(score / (1 - score))) * _BINS_PER_LOG_ODDS)


def _max_auc_error() -> Column:
    """Return an aggregate bounding the error of either AUC for any score order within bins."""
    positives, negatives, tp, fp = map(col, ("positives", "negatives", "tp", "fp"))
    ambiguous_positives = when(col("blurred"), positives.cast("double"))
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    roc_error = safe_divide(F.sum(ambiguous_positives * negatives / 2), n_pairs)

    precision = tp / (tp + fp)
    max_precision = safe_divide(tp, tp + fp - negatives)
    min_precision = (tp - positives + 1) / (tp - positives + 1 + fp)
    precision_error = greatest(max_precision - precision, precision - min_precision)
    pr_error = safe_divide(
        F.sum(ambiguous_positives * precision_error), F.sum(positives)
    )
    return greatest(roc_error, pr_error)
