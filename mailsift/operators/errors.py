"""Error analysis: high-confidence errors and frequently misclassified messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
)

from mailsift.functions.scores import error_kind
from mailsift.operators.joins import lookup_join
from mailsift.operators.metrics import binary_metrics
from mailsift.runtime import materialize


def find_confident_errors(
    outputs: DataFrame, messages: DataFrame, group_cols: Sequence[str], top_k: int = 50
) -> DataFrame:
    """Return each run's `top_k` false positives and `top_k` false negatives by confidence.

    Results include the message text. Spark applies the limit within each task before the shuffle,
    and a semi join restricts `messages` to the selected errors before their text is joined.
    """
    is_positive = col("label") == 1
    errors = outputs.filter(col("pred") != col("label")).withColumns(
        {
            "error_kind": error_kind(col("label")),
            "doubt": when(is_positive, col("score")).otherwise(-col("score")),
        }
    )
    window = Window.partitionBy(*group_cols, "error_kind").orderBy("doubt", "output_no")
    ranked = errors.select(
        *group_cols,
        "error_kind",
        row_number().over(window).alias("place"),
        "msg_no",
        "score",
    )
    top_errors = materialize(ranked.filter(col("place") <= top_k))
    texts = messages.select("msg_no", "subject", "body_clean")
    matched = lookup_join(texts, top_errors.select("msg_no"), ["msg_no"], "semi")
    return top_errors.join(matched, "msg_no", "left").select(
        *top_errors.columns, "subject", "body_clean"
    )


def find_hard_messages(outputs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages misclassified by over half of their outputs, as relabelling candidates."""
    is_error = col("pred") != col("label")
    error_stats = outputs.groupBy("msg_no").agg(
        count("*").alias("n_outputs"),
        count_if(is_error).alias("n_wrong"),
        count_distinct(when(is_error, col("model")))
        .cast("int")
        .alias("n_models_wrong"),
        avg("score").alias("mean_score"),
    )
    hard_messages = error_stats.filter(2 * col("n_wrong") > col("n_outputs"))
    enriched = hard_messages.join(
        messages.select("msg_no", "id", "label"), "msg_no", "left"
    )
    return enriched.select("msg_no", "id", "label", *error_stats.columns[1:])


def metrics_by_slice(
    outputs: DataFrame, messages: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each run's metrics by source and HTML flag, ignoring outputs with no message."""
    is_html = coalesce("body_is_html", lit(False)).alias("body_is_html")
    slices = messages.select("msg_no", "source_dataset", is_html)
    scored = outputs.select(*group_cols, "output_no", "msg_no", "label", "score")
    sliced = lookup_join(scored, slices, ["msg_no"], "inner").drop(
        "output_no", "msg_no"
    )
    return binary_metrics(
        materialize(sliced), [*group_cols, "source_dataset", "body_is_html"]
    )
