"""Build, store, split and validate the processed dataset."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsift.jobs import maintain
from mailsift.jobs.ingest import EXPORT_FEED
from mailsift.jobs.preprocess import merge_sources, preprocess
from mailsift.operators.cleaning import CleaningConfig
from mailsift.operators.splits import (
    SplitConfig,
    assign_splits,
    get_labelled_split,
    assign_nested_samples,
)
from mailsift.sources.feeds import FEEDS, MESSAGE_KEY
from mailsift.sources.schemas import CLEAN_MESSAGE, CORPUS, CORPUS_KEY, LABEL_FIXES
from mailsift.sources.tables import load, read_table, write_table
from mailsift.sources.workspace import Workspace


def preprocess_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Combine both feeds into one cleaned, deduplicated dataset with stratified splits."""
    return preprocess(Workspace(spark, work_dir), data_dir).select(
        *CLEAN_MESSAGE, "split"
    )


def preprocess_keep_markup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the dataset with markup and case preserved, for models that use them as features."""
    cleaning_config = CleaningConfig(lower=False, strip_html=False, min_length=1)
    dataset = preprocess(Workspace(spark, work_dir), data_dir, cleaning_config)
    return dataset.select(
        *MESSAGE_KEY, "id", "body_is_html", "body_clean", "label", "split"
    )


def preprocess_with_label_fixes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the dataset, applying manual label corrections before deduplication."""
    fixes = load(spark, data_dir, LABEL_FIXES)
    dataset = preprocess(Workspace(spark, work_dir), data_dir, fixes=fixes)
    return dataset.select(*CLEAN_MESSAGE, "old_label", "fix_no", "split")


def preprocess_added_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the dataset from both feeds plus the CSV exports as a third source."""
    dataset = preprocess(
        Workspace(spark, work_dir), data_dir, sources=(*FEEDS, EXPORT_FEED)
    )
    return dataset.select(*CLEAN_MESSAGE, "split")


def merge_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the cleaned sources and deduplicate on subject and body, keeping the preferred row."""
    merged = merge_sources(Workspace(spark, work_dir), data_dir)
    return merged.select(
        *MESSAGE_KEY, "id", "subject", "body_clean", "label", "n_copies"
    )


def merge_into_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge new labelled feed messages into a stored copy of the corpus (insert-only)."""
    workspace = Workspace(spark, work_dir)
    candidates = merge_sources(workspace, data_dir).filter(col("label").isNotNull())
    merged = maintain.merge_into_corpus(
        workspace, load(spark, data_dir, CORPUS), candidates
    )
    return merged.select("origin", "row_no", "id", "label", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split the corpus 70/10/20 with seed 7, stratified by label and source."""
    corpus = load(spark, data_dir, CORPUS).select("msg_no", "source_dataset", "label")
    return assign_splits(
        corpus, CORPUS_KEY, SplitConfig(val_size=0.1, test_size=0.2, seed=7)
    )


def learning_curve_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw nested samples of 10, 25, 50 and 100 percent of each class of the training split."""
    train_df = get_labelled_split(load(spark, data_dir, CORPUS), "train")
    return assign_nested_samples(train_df.select("msg_no", "label"), CORPUS_KEY)


def read_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus partitioned by split and read back only the test partition."""
    table = Workspace(spark, work_dir).table("processed", "corpus_by_split")
    maintain.write_by_split(table, load(spark, data_dir, CORPUS))
    return maintain.read_split(table, "test")


def corpus_csv_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the corpus as CSV and read it back; lossless except empty strings become null."""
    path = Workspace(spark, work_dir).path("exports", f"corpus-{uuid.uuid4().hex}.csv")
    write_table(load(spark, data_dir, CORPUS), path)
    return read_table(spark, path, CORPUS)


def validate_corpus(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the message validation rules that each corpus row violates."""
    return maintain.validate_dataset(
        Workspace(spark, work_dir), load(spark, data_dir, CORPUS)
    )
