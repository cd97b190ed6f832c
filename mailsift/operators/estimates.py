"""Approximate statistics from mergeable sketches: tasks shuffle fixed-size summaries, not rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from mailsift.functions.common import null_to_empty
from mailsift.functions.terms import UNIGRAM_BIGRAM_ANALYZER
from mailsift.operators.joins import fill_missing_keys
from mailsift.operators.profiles import OVERALL, explode_scopes
from mailsift.operators.vocabulary import select_top_terms
from mailsift.runtime import create_local_df, get_parallelism
from mailsift.sources.feeds import SOURCES

LENGTH_PERCENTS = (5, 25, 50, 75, 95, 99)

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^16 HyperLogLog registers give a standard error of 0.4%.
_SKETCH_BITS = 16
# Fills a frequent-items sketch of 2^19 slots, whose error is at most 3.5 / 2^19 of the total.
_TRACKED_TERMS = 393_216
_SKETCHES_PER_MERGE = 32


def estimate_length_quantiles(
    messages: DataFrame, percents: Sequence[int] = LENGTH_PERCENTS
) -> DataFrame:
    """Estimate cleaned body length quantiles per source, with a rank error of at most 0.05%."""
    length = F.length(null_to_empty("body_clean"))
    quantiles = percentile_approx(
        length, [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    source_stats = messages.groupBy("source_dataset").agg(
        count("*").alias("n"), quantiles.alias("quantiles")
    )
    quantile_map = map_from_arrays(lit(list(percents)), "quantiles")
    exploded = source_stats.select(
        "*", explode(quantile_map).alias("percent", "n_chars")
    )
    return exploded.select("source_dataset", "percent", "n", "n_chars")


def estimate_distinct_terms(
    messages: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return total and approximate distinct unigram and bigram counts, per source and overall."""
    occurrences = messages.withColumn("term", explode(UNIGRAM_BIGRAM_ANALYZER.terms()))
    n_words = when(col("term").contains(" "), 2).otherwise(1)
    ngrams = occurrences.withColumn("n_words", n_words)
    counts = _estimate_distinct_per_scope(ngrams, "term", ["n_words"], sources)
    keys = [[scope, size] for scope in (*sources, OVERALL) for size in (1, 2)]
    report = fill_missing_keys(
        counts, keys, "scope string, n_words int", ["n", "n_distinct"]
    )
    return report.withColumnRenamed("n", "n_occurrences")


def duplicate_rate(
    fingerprints: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Estimate the duplicate rate per source and overall from `compute_fingerprints` output."""
    counts = _estimate_distinct_per_scope(fingerprints, "content_key", [], sources)
    keys = [[scope] for scope in (*sources, OVERALL)]
    report = fill_missing_keys(counts, keys, "scope string", ["n", "n_distinct"])
    return report.withColumn("duplicate_rate", 1 - try_divide("n_distinct", "n"))


def estimate_frequent_terms(messages: DataFrame, top_k: int = 1000) -> DataFrame:
    """Estimate the `top_k` most frequent terms, with count error at most 0.001% of the total.

    Falls back to exact counts if frequencies are too uniform for the sketch to return enough terms.
    """
    occurrences = messages.select(
        explode(UNIGRAM_BIGRAM_ANALYZER.terms()).alias("term")
    )
    capacity = lit(_TRACKED_TERMS)
    n_groups = get_parallelism(messages.sparkSession)
    sketches = (
        occurrences.withColumn("group", spark_partition_id() % n_groups)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("term"), capacity).alias(
                "sketch"
            )
        )
    )
    merged = call_function("approx_top_k_combine", col("sketch"), capacity).alias(
        "sketch"
    )
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _SKETCHES_PER_MERGE)
        sketches = sketches.groupBy((col("group") % n_groups).alias("group")).agg(
            merged
        )
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    counts = sketches.select(inline(estimates)).collect()
    if len(counts) < top_k:
        exact_counts = occurrences.groupBy("term").agg(count("*").alias("total_count"))
        counts = select_top_terms(exact_counts, top_k).collect()
    sorted_counts = sorted(counts, key=lambda row: (-row[1], row[0]))
    ranked = [(rank, *row) for rank, row in enumerate(sorted_counts, start=1)]
    return create_local_df(
        messages.sparkSession, ranked, "place int, term string, total_count bigint"
    )


def _estimate_distinct_per_scope(
    df: DataFrame, value_col: str, by: Sequence[str], sources: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts with HLL sketches, sharded so no task merges all partial sketches.

    Each source is sketched once. Its estimate unions its own shards; the overall one unions all.
    """
    shard = spark_partition_id() % get_parallelism(df.sparkSession)
    sharded = df.withColumn("shard", shard).groupBy("source_dataset", "shard", *by)
    sketch = hll_sketch_agg(xxhash64(value_col), _SKETCH_BITS)
    shards = sharded.agg(count("*").alias("n"), sketch.alias("seen"))
    estimate = hll_sketch_estimate(hll_union_agg("seen"))
    return (
        shards.withColumn("scope", explode_scopes(col("source_dataset"), sources))
        .groupBy("scope", *by)
        .agg(F.sum("n").alias("n"), least(estimate, F.sum("n")).alias("n_distinct"))
    )
