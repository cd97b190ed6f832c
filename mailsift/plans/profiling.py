"""Data profiling for the feeds and corpus: row counts, classes, lengths, HTML and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.operators import dedup, estimates, profiles
from mailsift.operators.cleaning import clean_messages
from mailsift.sources.feeds import FEEDS, MESSAGE_KEY, union_by_name, read_feeds
from mailsift.sources.schemas import CORPUS
from mailsift.sources.tables import load


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, mean length and phishing, HTML and duplicate rates per split and overall."""
    return profiles.dataset_statistics(load(spark, data_dir, CORPUS))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of labels and sources across splits."""
    return profiles.split_balance(load(spark, data_dir, CORPUS))


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the message length per source."""
    return estimates.estimate_length_quantiles(load(spark, data_dir, CORPUS))


def preprocess_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows dropped at each preprocessing step, per source."""
    raw_df = union_by_name(
        feed.unify(load(spark, data_dir, feed.spec, spread=True)) for feed in FEEDS
    )
    return profiles.preprocess_funnel(raw_df)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of phishing, legitimate and unlabelled messages in each raw source."""
    labels_df = read_feeds(
        spark, data_dir, lambda df: df.select(*MESSAGE_KEY, "label"), spread=False
    )
    return profiles.class_balance(labels_df)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin cleaned lengths per source and class before filtering, to help choose length limits."""
    return profiles.length_histogram(
        read_feeds(spark, data_dir, profiles.cleaned_lengths)
    )


def html_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prevalence of source-flagged and detected HTML per source and class."""
    html_flags_df = read_feeds(spark, data_dir, profiles.markup_signs, spread=False)
    return profiles.html_prevalence(html_flags_df)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate groups with their sizes, source counts and label conflicts."""
    return dedup.find_duplicate_groups(_read_fingerprints(spark, data_dir))


def duplicate_rate_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of feed rows that deduplication would remove."""
    return estimates.duplicate_rate(_read_fingerprints(spark, data_dir))


def dedup_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five candidate deduplication keys by the groups and label conflicts they produce."""
    keys_df = read_feeds(
        spark, data_dir, lambda df: dedup.compute_candidate_keys(clean_messages(df))
    )
    return dedup.compare_dedup_keys(keys_df)


def _read_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feeds(
        spark, data_dir, lambda df: dedup.compute_fingerprints(clean_messages(df))
    )
