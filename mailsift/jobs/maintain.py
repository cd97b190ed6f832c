"""Maintenance jobs for a stored dataset: incremental merges, label fixes and validation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from mailsift.operators.dedup import content_key
from mailsift.operators.relabel import apply_fixes
from mailsift.operators.validation import violations, violations_per_rule
from mailsift.runtime import create_local_df
from mailsift.sources.feeds import SOURCES
from mailsift.sources.schemas import CORPUS, CORPUS_KEY, SPLITS
from mailsift.sources.tables import check_schema
from mailsift.sources.versions import StoredTable
from mailsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def write_by_split(table: StoredTable, dataset: DataFrame) -> None:
    """Write a dataset with one partition per known split and one for all other rows.

    The `split` column stays in the data files. As a partition column, an empty value would become
    null, and 'Test' would share a directory with 'test' on case-insensitive file systems.
    """
    partition_col = when(col("split").isin(*SPLITS), col("split")).otherwise("other")
    table.publish(
        dataset.withColumn("split_folder", partition_col), partition_by=["split_folder"]
    )


def read_split(table: StoredTable, split: str) -> DataFrame:
    """Read one split written by `write_by_split`, pruning all other partitions."""
    if split not in SPLITS:
        raise ValueError(f"Unknown split {split!r}; choose from {', '.join(SPLITS)}.")
    return table.read().filter(col("split_folder") == split).drop("split_folder")


def merge_into_corpus(
    workspace: Workspace, corpus_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Append the rows of the deduplicated `candidates_df` whose content is not already stored.

    The table is initialised from `corpus_df` and is append-only. It stores each row's
    `content_key` so that later merges need not read the text. New rows have a null split.
    """
    table = workspace.table("processed", "corpus")
    record_cols = [*list(CORPUS.columns)[1:], content_key().alias("content_key")]
    if table.exists():
        existing_df = table.read()
    else:
        origin_cols = [lit("corpus").alias("origin"), col("msg_no").alias("row_no")]
        existing_df = table.publish(corpus_df.select(*origin_cols, *record_cols))

    incoming_df = candidates_df.withColumn("split", lit(None).cast("string")).select(
        col("source_dataset").alias("origin"), "row_no", *record_cols
    )
    new_df = incoming_df.join(
        existing_df.select("content_key").distinct(), "content_key", "anti"
    )
    table.append(new_df.select(*existing_df.columns))

    merged_df = table.read()
    n_inserted = merged_df.count() - existing_df.count()
    counts = (n_inserted, candidates_df.count() - n_inserted)
    report_df = create_local_df(
        workspace.spark, [counts], "n_inserted bigint, n_skipped bigint"
    )
    workspace.report("corpus_merge", kind="json").publish(report_df)
    logger.info("Inserted %d messages and skipped %d", *counts)
    return merged_df


def relabel(
    workspace: Workspace, messages_df: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Write the messages with corrected labels and quarantine any left unlabelled."""
    relabelled_df = apply_fixes(messages_df, fixes)
    has_label = col("label").isNotNull()
    table = workspace.interim("relabelled")
    quarantine_table = workspace.quarantine("ambiguous")
    return table.publish_sound(
        relabelled_df, has_label, relabelled_df.columns, quarantine_table
    )


def validate_dataset(
    workspace: Workspace,
    dataset: DataFrame,
    key: Sequence[str] = CORPUS_KEY,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Check the schema, write all violations and their counts per rule, and return the violations."""
    unused_key_cols = tuple(set(CORPUS_KEY).difference(key))
    check_schema(dataset.schema, replace(CORPUS, optional=unused_key_cols))
    violations_df = workspace.report("violations").publish(
        violations(dataset, key, sources)
    )
    summary_table = workspace.report("violations_per_rule", kind="json")
    counts_df = summary_table.publish(violations_per_rule(violations_df))
    logger.info("Violations per rule: %s", dict(counts_df.collect()))
    return violations_df
