"""Extract predictions from a log of chat model calls and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from mailsift.functions.common import safe_divide
from mailsift.functions.labels import is_binary_label
from mailsift.functions.prompts import reply_label
from mailsift.functions.scores import confusion_counts, metrics_from_counts
from mailsift.operators.joins import lookup_join
from mailsift.runtime import materialize
from mailsift.sources.schemas import METRICS, SPLITS

MAX_TRIES = 3


def get_first_replies(calls: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Return each message's first `reply` within `max_tries` attempts and its parsed `pred`.

    `tries` is that attempt's number, or the attempt count if all failed. Later attempts are
    dropped before the shuffle by message, so heavily retried messages do not cause skew.
    """
    attempt_window = Window.partitionBy("msg_no").orderBy("call_no")
    attempts = (
        calls.select("call_no", "msg_no", "reply")
        .distinct()
        .withColumn("try_no", row_number().over(attempt_window))
        .filter(col("try_no") <= max_tries)
    )
    successful_try_no = when(col("reply").isNotNull(), col("try_no"))
    replies = attempts.groupBy("msg_no").agg(
        coalesce(F.min(successful_try_no), F.max("try_no")).alias("tries"),
        min_by("reply", successful_try_no).alias("reply"),
    )
    return replies.withColumn("pred", reply_label("reply"))


def prediction_metrics(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the six metrics for binary predictions and count missing predictions, per split.

    With only two possible scores, the ROC and PR curves have two points, so AUC needs no ranking.
    """
    labelled = messages.filter(is_binary_label() & col("split").isin(*SPLITS))
    scores = predictions.select("msg_no", col("pred").alias("score"))
    counts = (
        labelled.join(scores, "msg_no", "left")
        .groupBy("split")
        .agg(
            count("score").alias("n"),
            count_if(col("score").isNull()).alias("n_unanswered"),
            *confusion_counts(),
        )
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    roc_auc = (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
    pr_auc = safe_divide(
        tp * safe_divide(tp, tp + fp) + fn * safe_divide(tp + fn, "n"), tp + fn
    )
    return counts.select(
        "split",
        "n",
        "n_unanswered",
        *metrics_from_counts(*METRICS[:4]),
        coalesce(roc_auc, lit(0.0)).alias("roc_auc"),
        pr_auc.alias("pr_auc"),
    )


def failure_report(calls: DataFrame) -> DataFrame:
    """Count failed attempts, affected messages and unanswered messages per `failure` reason."""
    failed_calls = (
        calls.filter(col("reply").isNull())
        .select("call_no", "msg_no", "failure")
        .distinct()
    )
    failure_counts = failed_calls.groupBy("msg_no", "failure").agg(
        count("*").alias("n_tries")
    )
    unanswered = materialize(
        get_first_replies(calls).filter(col("reply").isNull()).select("msg_no", "tries")
    )
    return (
        lookup_join(failure_counts, unanswered, ["msg_no"], "left")
        .groupBy("failure")
        .agg(
            F.sum("n_tries").alias("n_tries"),
            count("*").alias("n_messages"),
            count("tries").alias("n_unanswered"),
        )
    )
