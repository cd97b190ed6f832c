"""Data profiling reports for the feeds and the processed dataset.

Each report aggregates first, so its window functions only run over a few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    try_divide,
    when,
)

from mailsift.functions.common import digest, null_to_empty
from mailsift.functions.labels import (
    binary_label,
    class_counts,
    class_name,
    is_binary_label,
)
from mailsift.functions.markup import has_markup
from mailsift.operators.cleaning import DEFAULT_CLEANING, CleaningConfig, clean_bodies
from mailsift.operators.dedup import compute_fingerprints, dedup_priority
from mailsift.operators.joins import fill_missing_keys
from mailsift.runtime import materialize
from mailsift.sources.feeds import MESSAGE_KEY, SOURCES
from mailsift.sources.schemas import SPLITS

OVERALL = "all"


def explode_scopes(scope: Column, scopes: Sequence[str]) -> Column:
    """Explode each row into one row for its scope, if it is in `scopes`, and one for 'all'."""
    return explode(array_compact(array(when(scope.isin(*scopes), scope), lit(OVERALL))))


def dataset_statistics(messages: DataFrame) -> DataFrame:
    """Compute row count, mean length and phishing, HTML and duplicate rates per split and overall."""
    message_stats = messages.select(
        "split",
        "label",
        "body_is_html",
        F.length(null_to_empty("body_clean")).alias("length"),
        digest("body_clean").alias("text"),
    )
    n = count("*")
    report = (
        message_stats.withColumn("split", explode_scopes(col("split"), SPLITS))
        .groupBy("split")
        .agg(
            n.alias("n"),
            (100 * avg(when(is_binary_label(), col("label")))).alias("pct_phishing"),
            avg("length").alias("avg_length"),
            (100 * count_if("body_is_html") / n).alias("pct_html"),
            ((n - count_distinct("text")) / n).alias("duplicate_rate"),
        )
    )
    return fill_missing_keys(
        report, [[name] for name in (*SPLITS, OVERALL)], "split string", ["n"]
    )


def split_balance(messages: DataFrame) -> DataFrame:
    """Compute the split distribution of each (source, label) stratum, including zero counts."""
    labelled = messages.filter(col("split").isin(*SPLITS) & is_binary_label())
    strata_cols = ["source_dataset", "label"]
    counts = (
        labelled.groupBy(*strata_cols)
        .agg(*[count_if(col("split") == split).alias(split) for split in SPLITS])
        .unpivot(strata_cols, list(SPLITS), "split", "n")
    )
    split_size = F.sum("n").over(Window.partitionBy("split"))
    return counts.select(
        "split",
        *strata_cols,
        "n",
        split_size.alias("split_size"),
        (col("n") / F.sum("n").over(Window.partitionBy(*strata_cols))).alias(
            "share_of_stratum"
        ),
        try_divide("n", split_size).alias("share_of_split"),
    )


def class_balance(messages: DataFrame) -> DataFrame:
    """Compute the class counts and shares of each source, including unlabelled messages."""
    counts = _group_by_source_and_class(messages).agg(count("*").alias("n"))
    source_size = F.sum("n").over(Window.partitionBy("source_dataset"))
    return counts.withColumn("share", col("n") / source_size)


def label_mapping(raw_labels: DataFrame) -> DataFrame:
    """Return the mapped label and row count for each source and `raw_label`."""
    counts = raw_labels.groupBy("source_dataset", "raw_label").agg(
        count("*").alias("n")
    )
    mapped_label = binary_label(col("raw_label")).alias("label")
    return counts.select("source_dataset", "raw_label", mapped_label, "n")


def markup_signs(messages: DataFrame, *extra: str) -> DataFrame:
    """Return HTML indicators per raw message: `flagged` by the source and `detected` from tags."""
    flagged = col("body_is_html").alias("flagged")
    detected = has_markup("body").alias("detected")
    return messages.select(*MESSAGE_KEY, "label", flagged, detected, *extra)


def html_prevalence(indicators: DataFrame) -> DataFrame:
    """Aggregate `markup_signs` output into flagged and detected HTML counts per source and class."""
    counts = _group_by_source_and_class(indicators).agg(
        count("*").alias("n"),
        count_if("flagged").alias("n_flagged"),
        count_if("detected").alias("n_detected"),
        count_if(col("flagged") | col("detected")).alias("n_html"),
    )
    return counts.withColumn("pct_html", 100 * col("n_html") / col("n"))


def cleaned_lengths(messages: DataFrame) -> DataFrame:
    """Return the body `length` of each raw message after cleaning."""
    length = F.length("body_clean").alias("length")
    return clean_bodies(messages).select(*MESSAGE_KEY, "label", length)


def length_histogram(lengths: DataFrame, bin_width: int = 100) -> DataFrame:
    """Build a per-source histogram of `cleaned_lengths` output, with cumulative shares."""
    bin_start = (col("length") - col("length") % bin_width).alias("bin_start")
    bins = lengths.groupBy("source_dataset", bin_start).agg(
        count("*").alias("n"), *class_counts()
    )
    source_window = Window.partitionBy("source_dataset")
    share = F.sum("n").over(source_window.orderBy("bin_start")) / F.sum("n").over(
        source_window
    )
    return bins.withColumn("cumulative_share", share)


def preprocess_funnel(
    delivered: DataFrame,
    config: CleaningConfig = DEFAULT_CLEANING,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Count each source's input rows, including redeliveries, by the first stage that drops them."""
    fingerprints = compute_fingerprints(
        clean_bodies(delivered, config), config.keeps().alias("fits")
    )
    distinct_rows = materialize(
        fingerprints.groupBy(*fingerprints.columns).agg(count("*").alias("deliveries"))
    )
    is_valid_length = col("fits")
    is_labelled = col("label").isNotNull()
    stage_counts = distinct_rows.groupBy("source_dataset").agg(
        F.sum("deliveries").alias("n_delivered"),
        (F.sum("deliveries") - count("*")).alias("n_repeated"),
        count_if(~is_valid_length).alias("n_too_long"),
        count_if(is_valid_length & ~is_labelled).alias("n_unlabelled"),
        count_if(is_valid_length & is_labelled).alias("n_candidates"),
    )
    deduplicated_counts = (
        distinct_rows.filter(is_valid_length & is_labelled)
        .groupBy("content_key")
        .agg(
            min_by(
                "source_dataset", dedup_priority(distinct_rows.columns, sources)
            ).alias("source_dataset")
        )
        .groupBy("source_dataset")
        .agg(count("*").alias("n_kept"))
    )
    joined = stage_counts.join(deduplicated_counts, "source_dataset", "left")
    keys = [[source] for source in sources]
    funnel = fill_missing_keys(
        joined, keys, "source_dataset string", joined.columns[1:]
    )
    n_duplicates = col("n_candidates") - col("n_kept")
    return funnel.select(
        *stage_counts.drop("n_candidates").columns,
        n_duplicates.alias("n_duplicates"),
        "n_kept",
        try_divide(n_duplicates, "n_candidates").alias("duplicate_rate"),
    )


def _group_by_source_and_class(messages: DataFrame) -> GroupedData:
    return messages.groupBy(
        "source_dataset", class_name(col("label")).alias("class_name")
    )
