"""Attribute the misclassifications of linear models to individual terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, row_number, sqrt, try_divide

from mailsift.functions.scores import error_kind
from mailsift.functions.terms import UNIGRAM_BIGRAM_ANALYZER, count_terms
from mailsift.models.saved import SavedModels
from mailsift.operators.joins import lookup_join
from mailsift.runtime import materialize


def misleading_terms(
    labelled: DataFrame, key_cols: Sequence[str], models: SavedModels, top_n: int = 25
) -> DataFrame:
    """Return the `top_n` terms that contribute most to the wrong class, per model and error kind.

    `push` is a term's total contribution to the margins of the `n_messages` misclassified
    messages that contain it.
    """
    scored = models.score(labelled, [*key_cols, "label"])
    errors = materialize(
        scored.filter(col("pred") != col("label")).select("model", *key_cols)
    )
    term_counts = lookup_join(labelled, errors, key_cols, "inner").select(
        "model",
        *key_cols,
        "label",
        inline(count_terms(UNIGRAM_BIGRAM_ANALYZER.terms())),
    )
    matched_terms = lookup_join(term_counts, models.terms, ["model", "term"], "inner")

    tfidf = col("n") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("model", *key_cols)))
    contribution = try_divide(tfidf, l2_norm) * col("weight") * (1 - 2 * col("label"))
    terms = (
        matched_terms.withColumns(
            {"push": contribution, "error_kind": error_kind(col("label"))}
        )
        .filter(col("push") > 0)
        .groupBy("model", "error_kind", "term")
        .agg(count("*").alias("n_messages"), F.sum("push").alias("push"))
    )
    # Round so that floating-point noise in the distributed sum does not break ties between terms.
    window = Window.partitionBy("model", "error_kind").orderBy(
        F.round("push", 9).desc(), "term"
    )
    ranked = terms.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )
    return ranked.select("model", "error_kind", "place", "term", "n_messages", "push")
