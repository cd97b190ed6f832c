"""Exact binary classification metrics for any number of runs at once.

Metric functions take scored rows, with a `label` of 0 or 1 and a `score` in [0, 1], and the
grouping columns that identify a run. Functions that rank scores first scan the input to estimate
the score distribution, so materialize scores that are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from mailsift.functions.common import safe_divide, total
from mailsift.functions.labels import LEGITIMATE, PHISHING, is_binary_label
from mailsift.functions.scores import (
    DEFAULT_THRESHOLD,
    confusion_counts,
    metrics_from_counts,
    score_from_output,
    predict,
)
from mailsift.operators.ordering import with_descending_totals, estimate_quantile_edges
from mailsift.sources.schemas import METRICS

RUN_KEY = ("model", "run_id", "split")


def score_outputs(outputs: DataFrame) -> DataFrame:
    """Add `score` and `pred` to raw outputs, whether probabilities, margins or logits."""
    score = score_from_output(col("probability"), col("margin"), col("logits"))
    # The generator blocks predicate pushdown, so filters do not recompute the score.
    scored = outputs.select("*", explode(array(score)).alias("score"))
    return scored.withColumn("pred", predict(col("score")))


def get_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Score raw outputs and keep those with a binary label and a non-null score."""
    return score_outputs(outputs.filter(is_binary_label())).filter(
        col("score").isNotNull()
    )


def unusable_outputs(outputs: DataFrame) -> DataFrame:
    """Return raw outputs that lack a binary label or a score, with the rejection `reason`."""
    no_label = ~is_binary_label().eqNullSafe(True)
    reason = when(no_label, "no_label").when(col("score").isNull(), "no_score")
    flagged = score_outputs(outputs).select(*outputs.columns, reason.alias("reason"))
    return flagged.filter(col("reason").isNotNull())


def class_sizes() -> list[Column]:
    """Return aggregates that count the `positives` and `negatives` in scored rows."""
    return [
        F.sum("label").alias("positives"),
        F.sum(1 - col("label")).alias("negatives"),
    ]


def compute_operating_points(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one operating point per run and distinct score, using the score as the threshold.

    `positives` and `negatives` count rows at that score, `tp` and `fp` rows at or above it.
    `tp_total` and `fp_total` are the class sizes. `point_no` starts at 1 for the highest score.
    """
    counts = scored.groupBy(*group_cols, "score").agg(*class_sizes())
    measures = {"tp": col("positives"), "fp": col("negatives"), "point_no": lit(1)}
    return with_descending_totals(
        counts, group_cols, "score", measures, estimate_quantile_edges(scored, "score")
    )


def auc_aggregates() -> list[Column]:
    """Return `roc_auc` and `pr_auc` aggregates over operating points; each is 0 if undefined.

    Tied pairs count as 0.5 in ROC-AUC. PR-AUC is average precision, without interpolation.
    """
    positives, negatives, tp, fp = map(col, ("positives", "negatives", "tp", "fp"))
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    aucs = {
        "roc_auc": safe_divide(F.sum(negatives * (tp - positives / 2)), n_pairs),
        "pr_auc": safe_divide(F.sum(positives * (tp / (tp + fp))), F.sum(positives)),
    }
    return [least(auc, lit(1.0)).alias(name) for name, auc in aucs.items()]


def metrics_from_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `binary_metrics` from precomputed operating points, so callers can reuse them."""
    predicted_positive = col("score") >= DEFAULT_THRESHOLD
    count_exprs = {
        "tp": when(predicted_positive, col("positives")),
        "fp": when(predicted_positive, col("negatives")),
        "fn": when(~predicted_positive, col("positives")),
        "tn": when(~predicted_positive, col("negatives")),
        "n": col("positives") + col("negatives"),
    }
    counts = [total(expr).alias(name) for name, expr in count_exprs.items()]
    runs = points.groupBy(*group_cols).agg(*counts, *auc_aggregates())
    return runs.select(
        *group_cols, "n", *metrics_from_counts(*METRICS[:4]), "roc_auc", "pr_auc"
    )


def binary_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, accuracy, precision, recall, F1 (threshold 0.5), ROC-AUC and PR-AUC per run."""
    return metrics_from_points(compute_operating_points(scored, group_cols), group_cols)


def pr_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the precision-recall curve, adding point 0 at precision 1 and recall 0."""
    precision = col("tp") / (col("tp") + col("fp"))
    return _build_curve(
        points,
        group_cols,
        precision=(1.0, precision),
        recall=(0.0, safe_divide("tp", "tp_total")),
    )


def roc_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return false and true positive rates per operating point, adding point 0 at the origin."""
    fpr = safe_divide("fp", "fp_total")
    tpr = safe_divide("tp", "tp_total")
    return _build_curve(points, group_cols, fpr=(0.0, fpr), tpr=(0.0, tpr))


def _build_curve(
    points: DataFrame, group_cols: Sequence[str], **axes: tuple[float, Column]
) -> DataFrame:
    """Build a curve, generating point 0 from point 1. Each axis is (initial value, expression)."""
    first_point = when(col("point_no") == 1, 0).otherwise(col("point_no"))
    numbered = points.withColumn("point_no", explode(sequence(first_point, "point_no")))
    has_threshold = col("point_no") > 0
    return numbered.select(
        *group_cols,
        "point_no",
        when(has_threshold, col("score")).alias("threshold"),
        *[
            when(has_threshold, expr).otherwise(start).alias(name)
            for name, (start, expr) in axes.items()
        ],
    )


def threshold_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and derived metrics per run at threshold 0.5. Supports streaming."""
    counts = scored.groupBy(*group_cols).agg(*confusion_counts())
    return counts.select("*", *metrics_from_counts(*METRICS[:4]))


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return four rows per run, one for each (`label`, `pred`) pair, including zero counts."""
    layout = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    cells = [
        struct(lit(label).alias("label"), lit(pred).alias("pred"), col(cell).alias("n"))
        for cell, (label, pred) in layout.items()
    ]
    counts = scored.groupBy(*group_cols).agg(*confusion_counts())
    return counts.select(*group_cols, inline(array(*cells)))


def classification_report(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus support-weighted averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision": safe_divide(true_pos, true_pos + false_pos),
            "recall": safe_divide(true_pos, true_pos + false_neg),
            "f1": safe_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    def build_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [expr.alias(metric) for metric, expr in metrics.items()]
        return struct(
            lit(name).alias("class_name"), *metric_cols, support.alias("support")
        )

    legitimate = compute_metrics(tn, fn, fp)
    phishing = compute_metrics(tp, fp, fn)
    n_legitimate = tn + fp
    n_phishing = tp + fn
    n = tp + fp + fn + tn
    weighted = {
        metric: safe_divide(
            legitimate[metric] * n_legitimate + phishing[metric] * n_phishing, n
        )
        for metric in phishing
    }
    rows = array(
        build_row(LEGITIMATE, legitimate, n_legitimate),
        build_row(PHISHING, phishing, n_phishing),
        build_row("weighted", weighted, n),
    )
    return (
        scored.groupBy(*group_cols)
        .agg(*confusion_counts())
        .select(*group_cols, inline(rows))
    )
