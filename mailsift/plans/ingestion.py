"""Ingest the raw feeds, then normalize and correct their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailsift.jobs.ingest import ingest, ingest_exports
from mailsift.jobs.maintain import relabel
from mailsift.operators import profiles
from mailsift.operators.relabel import apply_fixes, summarize_fix_impact
from mailsift.operators.splits import with_draw_numbers
from mailsift.sources.csv_exports import parse_exports, get_rejections
from mailsift.sources.feeds import FEEDS, MESSAGE_KEY, union_by_name, read_feeds
from mailsift.sources.schemas import EXPORT_FILES, LABEL_FIXES
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace


def ingest_sources(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds into the unified message schema, with stable ids and binary labels."""
    return ingest(Workspace(spark, work_dir), data_dir)


def sample_per_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest a reproducible random sample of 100 messages per source, for quick experiments."""
    sample_workspace = Workspace(spark, Workspace(spark, work_dir).path("sample"))
    sample = ingest(sample_workspace, data_dir, sample=100, force=True)
    numbered = with_draw_numbers(sample.select(*MESSAGE_KEY, "id", "label"))
    return numbered.select(
        "source_dataset", col("draw_no").cast("int"), "row_no", "id", "label"
    )


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest valid records from the CSV exports and quarantine malformed files and records."""
    files = load(spark, data_dir, EXPORT_FILES, spread=True)
    return ingest_exports(Workspace(spark, work_dir), files).drop("record_no")


def export_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected export files and records so they can be requested again."""
    parsed = parse_exports(load(spark, data_dir, EXPORT_FILES, spread=True))
    return get_rejections(parsed).drop("rejected_text")


def relabel_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the latest manual correction for each id and drop messages left without a label."""
    fixes = load(spark, data_dir, LABEL_FIXES)
    relabelled = relabel(
        Workspace(spark, work_dir), _read_ids_and_labels(spark, data_dir), fixes
    )
    return relabelled.select(*MESSAGE_KEY, "id", "old_label", "label", "fix_no")


def label_fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages with a manual correction by source, old class and new class."""
    fixes = load(spark, data_dir, LABEL_FIXES)
    return summarize_fix_impact(
        apply_fixes(_read_ids_and_labels(spark, data_dir), fixes)
    )


def label_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapped label and row count for each raw label value in each source."""
    raw_label = col("label").cast("string").alias("raw_label")
    raw_labels_df = union_by_name(
        feed.once(load(spark, data_dir, feed.spec).select("row_no", "label")).select(
            lit(feed.name).alias("source_dataset"), raw_label
        )
        for feed in FEEDS
    )
    return profiles.label_mapping(raw_labels_df)


def _read_ids_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feeds(
        spark, data_dir, lambda df: df.select(*MESSAGE_KEY, "id", "label"), spread=False
    )
