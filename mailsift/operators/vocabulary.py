"""Fit vocabularies from the most frequent terms in the training messages."""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    log,
    posexplode,
    row_number,
)

from mailsift.functions.common import bind_once
from mailsift.functions.terms import UNIGRAM_BIGRAM_ANALYZER, Analyzer
from mailsift.runtime import materialize, get_parallelism

# A top-k merges k rows from every task in a single task; above this total, pre-filter the input.
_MAX_ROWS_TO_MERGE = 5_000_000


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for term extraction and for how many of the most frequent terms become features.

    Terms in fewer than `min_df` or more than `max_df` training messages are dropped first. Each
    limit is a message count if it is an int, and a fraction of the messages if it is a float.
    """

    max_features: int = 100_000
    analyzer: Analyzer = UNIGRAM_BIGRAM_ANALYZER
    min_df: int | float = 1
    max_df: int | float = 1.0

    def __post_init__(self) -> None:
        if self.max_features < 1:
            raise ValueError(
                f"A vocabulary needs room for a term, not {self.max_features}."
            )
        for limit in (self.min_df, self.max_df):
            if limit < 0 or isinstance(limit, float) and limit > 1:
                raise ValueError(
                    f"{limit} is neither a number of messages nor a share."
                )

    def doc_count_range(self, n_messages: int) -> tuple[int, int]:
        """Return the inclusive document frequency bounds as message counts."""
        min_count, max_count = (
            Decimal(str(limit)) * n_messages if isinstance(limit, float) else limit
            for limit in (self.min_df, self.max_df)
        )
        return math.ceil(min_count), math.floor(max_count)


DEFAULT_FEATURES = FeatureConfig()


def term_statistics(
    messages: DataFrame, analyzer: Analyzer = UNIGRAM_BIGRAM_ANALYZER
) -> DataFrame:
    """Compute each term's corpus frequency (`total_count`) and document frequency (`doc_count`)."""
    # Emit both the full and the distinct term list to avoid a shuffle by message and term.
    term_arrays = bind_once(
        analyzer.terms(), lambda terms: array(terms, array_distinct(terms))
    )
    exploded = messages.select(posexplode(term_arrays).alias("distinct", "terms"))
    occurrences = exploded.select("distinct", explode("terms").alias("term"))
    return occurrences.groupBy("term").agg(
        F.sum(1 - col("distinct")).alias("total_count"),
        F.sum("distinct").alias("doc_count"),
    )


def select_top_terms(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` terms by `total_count`, breaking ties by term in code point order."""
    if limit * get_parallelism(counts.sparkSession) > _MAX_ROWS_TO_MERGE:
        counts = materialize(counts)
        counts = counts.filter(col("total_count") >= _find_count_cutoff(counts, limit))
    return counts.orderBy(desc("total_count"), "term").limit(limit)


def _find_count_cutoff(counts: DataFrame, limit: int) -> int:
    """Find the top-k cutoff in the count histogram, which has at most sqrt(2 * occurrences) rows."""
    n_terms = 0
    histogram = counts.groupBy("total_count").count().orderBy(desc("total_count"))
    for total_count, n in histogram.take(limit):
        n_terms += n
        if n_terms >= limit:
            return total_count
    return 0


def top_term_rank(*order_cols: Column | str) -> Column:
    """Rank `select_top_terms` output from 1; its limit has already put it in a single partition."""
    return row_number().over(
        Window.partitionBy(col("term").isNull()).orderBy(*order_cols)
    )


def select_vocabulary(
    statistics: DataFrame, n_messages: int, features: FeatureConfig
) -> DataFrame:
    """Select terms from `term_statistics` output; add ids in code point order and smoothed IDF."""
    eligible_terms = statistics.filter(
        col("doc_count").between(*features.doc_count_range(n_messages))
    )
    return select_top_terms(eligible_terms, features.max_features).select(
        "term",
        (top_term_rank("term") - 1).alias("term_id"),
        "total_count",
        "doc_count",
        (log((1 + n_messages) / (1 + col("doc_count"))) + 1).alias("idf"),
    )


def fit_vocabulary(
    training: DataFrame, features: FeatureConfig = DEFAULT_FEATURES
) -> DataFrame:
    """Fit a TF-IDF vocabulary on the training messages."""
    statistics = term_statistics(training, features.analyzer)
    return select_vocabulary(statistics, training.count(), features)
