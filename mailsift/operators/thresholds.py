"""Calibration metrics and decision threshold selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from mailsift.functions.common import safe_divide
from mailsift.functions.scores import (
    DEFAULT_THRESHOLD,
    metrics_from_counts,
    score_bucket,
)
from mailsift.operators.metrics import class_sizes, compute_operating_points

ALARM_BUDGETS = (1, 10, 50)

_PERCENT = 100


def calibration_bins(
    scored: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed phishing rate for each non-empty score bin."""
    return scored.groupBy(*group_cols, _score_bin(n_bins)).agg(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg("label").alias("phishing_rate"),
    )


def calibration_summary(
    scored: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the Brier score and the expected and maximum calibration error per run.

    `brier` is the mean squared error of the scores. A bin's gap is the absolute difference between
    its mean score and its phishing rate; `mean_gap` weights the bins by row count.
    """
    error = col("score") - col("label")
    bins = scored.groupBy(*group_cols, _score_bin(n_bins)).agg(
        count("*").alias("size"),
        F.sum(error * error).alias("squares"),
        F.abs(avg(error)).alias("gap"),
    )
    n = F.sum("size")
    return bins.groupBy(*group_cols).agg(
        n.alias("n"),
        (F.sum("squares") / n).alias("brier"),
        (F.sum(col("gap") * col("size")) / n).alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )


def _score_bin(n_bins: int) -> Column:
    return least(score_bucket(col("score"), n_bins), lit(n_bins - 1)).alias("bin")


def threshold_sweep(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per run at thresholds from 0% to 100%.

    Each row is counted once, in the bucket of the highest threshold it meets, so the window
    functions process at most 101 rows per run.
    """
    buckets = scored.groupBy(
        *group_cols, score_bucket(col("score"), _PERCENT).alias("step")
    )
    run_window = Window.partitionBy(*group_cols)
    step_window = run_window.orderBy("step")
    # Each bucket also covers the empty buckets above it; the first covers those below it too.
    span_start = when(row_number().over(step_window) == 1, 0).otherwise(col("step"))
    span_end = lead("step", default=_PERCENT + 1).over(step_window) - 1
    class_cols = ("positives", "negatives")
    spans = buckets.agg(*class_sizes()).select(
        "*",
        sequence(span_start, span_end).alias("span"),
        *[F.sum(name).over(step_window).alias(f"{name}_so_far") for name in class_cols],
        *[F.sum(name).over(run_window).alias(f"all_{name}") for name in class_cols],
    )
    meets_threshold = (col("step") >= col("threshold_pct")).cast("int")
    fn, tn = (
        col(f"{name}_so_far") - meets_threshold * col(name) for name in class_cols
    )
    counts = spans.withColumn("threshold_pct", explode("span")).select(
        *group_cols,
        "threshold_pct",
        (col("all_positives") - fn).alias("tp"),
        (col("all_negatives") - tn).alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )
    return counts.select("*", *metrics_from_counts("precision", "recall", "f1"))


def tune_threshold(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the threshold with the best F1 on 'val' per run and report its metrics on 'test'.

    Ties go to the highest threshold. Runs missing either split are excluded.
    """
    sweep = threshold_sweep(
        scored.filter(col("split").isin("val", "test")), [*group_cols, "split"]
    )
    is_val = col("split") == "val"
    is_test = col("split") == "test"
    threshold = col("threshold_pct")
    tp = col("tp")
    # With billions of rows, distinct F1 values can round to the same double, so use 25 decimals.
    exact_f1 = try_divide(
        (2 * tp).cast("decimal(13,0)"),
        (2 * tp + col("fp") + col("fn")).cast("decimal(24,0)"),
    )
    ranking_key = when(is_val, struct(nullif(exact_f1, lit(0)).alias("f1"), threshold))
    best_threshold = F.max(ranking_key).over(Window.partitionBy(*group_cols))[
        "threshold_pct"
    ]

    def get_metric(name: str, condition: Column) -> Column:
        return F.max(when(condition, col(name)))

    is_best = threshold == col("chosen")
    is_default = threshold == round(DEFAULT_THRESHOLD * _PERCENT)
    tuned = (
        sweep.withColumn("chosen", best_threshold)
        .groupBy(*group_cols)
        .agg(
            F.max("chosen").alias("threshold_pct"),
            get_metric("f1", is_val & is_best).alias("val_f1"),
            get_metric("precision", is_test & is_best).alias("test_precision"),
            get_metric("recall", is_test & is_best).alias("test_recall"),
            get_metric("f1", is_test & is_best).alias("test_f1"),
            get_metric("f1", is_test & is_default).alias("default_test_f1"),
        )
    )
    return tuned.filter(col("test_f1").isNotNull())


def alarm_budget_thresholds(
    scored: DataFrame, group_cols: Sequence[str], budgets: Sequence[int] = ALARM_BUDGETS
) -> DataFrame:
    """Find the highest threshold that maximizes recall within each budget, per run.

    A budget is the number of false positives allowed per 1,000 legitimate messages. If no true
    positive is possible within it, the threshold is null and the metrics are 0.
    """
    operating_point = struct("tp", col("score").alias("threshold"), "fp")

    def select_best_point(budget: int) -> Column:
        is_within_budget = 1000 * col("fp") <= budget * col("fp_total")
        best_point = F.max(when(is_within_budget & (col("tp") > 0), operating_point))
        return struct(lit(budget).alias("alarms_per_1000"), best_point.alias("best"))

    runs = compute_operating_points(scored, group_cols).groupBy(
        *group_cols, "tp_total", "fp_total"
    )
    best_points = runs.agg(array(*map(select_best_point, budgets)).alias("choices"))
    return best_points.select("*", inline("choices")).select(
        *group_cols,
        "alarms_per_1000",
        "best.threshold",
        safe_divide("best.tp", "tp_total").alias("recall"),
        safe_divide("best.fp", "fp_total").alias("fpr"),
    )
