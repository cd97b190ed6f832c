"""Build the processed dataset from raw feeds: clean, quarantine, deduplicate and split.

Each stage records its lineage. A rerun reuses the stages whose inputs and options are
unchanged and recomputes the others.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from mailsift.jobs.ingest import ingest
from mailsift.operators.cleaning import DEFAULT_CLEANING, CleaningConfig, clean_messages
from mailsift.operators.dedup import deduplicate
from mailsift.operators.relabel import apply_fixes, fixes_fingerprint
from mailsift.operators.splits import DEFAULT_SPLITTING, SplitConfig, assign_splits
from mailsift.runtime import map_concurrently, run_concurrently
from mailsift.sources.feeds import (
    MESSAGE_KEY,
    SOURCES,
    Feed,
    resolve_feeds,
    union_by_name,
)
from mailsift.sources.schemas import SPLITS
from mailsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def clean_sources(
    workspace: Workspace,
    data_dir: str,
    cleaning: CleaningConfig = DEFAULT_CLEANING,
    sources: Sequence[Feed | str] = SOURCES,
) -> DataFrame:
    """Write each source's cleaned interim table, ingesting the source first if needed."""

    def clean_feed(feed: Feed) -> DataFrame:
        raw_df = ingest(workspace, data_dir, [feed])
        recipe = {"raw": workspace.raw(feed.name).current().path, **asdict(cleaning)}
        table = workspace.interim(f"{feed.name}_clean")
        return table.ensure(recipe, lambda: clean_messages(raw_df, cleaning))

    return union_by_name(
        map_concurrently(workspace.spark, clean_feed, resolve_feeds(sources))
    )


def merge_sources(
    workspace: Workspace,
    data_dir: str,
    cleaning: CleaningConfig = DEFAULT_CLEANING,
    sources: Sequence[Feed | str] = SOURCES,
) -> DataFrame:
    """Deduplicate the cleaned messages of all sources and write the combined interim table."""
    cleaned_df = clean_sources(workspace, data_dir, cleaning, sources)
    return _ensure_merged_table(
        workspace, cleaned_df, _get_source_lineage(workspace, sources)
    )


def preprocess(
    workspace: Workspace,
    data_dir: str,
    cleaning: CleaningConfig = DEFAULT_CLEANING,
    splitting: SplitConfig = DEFAULT_SPLITTING,
    sources: Sequence[Feed | str] = SOURCES,
    fixes: DataFrame | None = None,
) -> DataFrame:
    """Write the processed dataset, partitioned by split, and return it.

    `sources` are listed in deduplication priority order. Label `fixes` are applied first, so they
    affect which duplicate is kept and the stratification; they also add `old_label` and `fix_no`.
    Messages without a usable label are quarantined. Duplicates are removed before splitting
    to prevent train/test leakage.
    """
    cleaned_df = clean_sources(workspace, data_dir, cleaning, sources)
    lineage = _get_source_lineage(workspace, sources)
    if fixes is not None:
        cleaned_df, lineage["fixes"] = apply_fixes(
            cleaned_df, fixes
        ), fixes_fingerprint(fixes)
    has_label = col("label").isNotNull()
    merged_df, _ = run_concurrently(
        workspace.spark,
        lambda: _ensure_merged_table(workspace, cleaned_df, lineage),
        lambda: workspace.quarantine("unlabelled").ensure(
            lineage, lambda: cleaned_df.filter(~has_label)
        ),
    )

    recipe = {**lineage, **asdict(splitting)}
    labelled_df = merged_df.filter(has_label).drop("n_copies")
    dataset = workspace.dataset.ensure(
        recipe,
        lambda: assign_splits(labelled_df, MESSAGE_KEY, splitting),
        partition_by=["split"],
    )
    count_cols = [count_if(col("split") == split).alias(split) for split in SPLITS]
    report = workspace.report("split_sizes", kind="json")
    sizes_df = report.ensure(recipe, lambda: dataset.agg(*count_cols))
    logger.info("Split sizes: %s", sizes_df.first().asDict())
    return dataset


def _ensure_merged_table(
    workspace: Workspace, cleaned_df: DataFrame, lineage: dict
) -> DataFrame:
    table = workspace.interim("combined")
    return table.ensure(lineage, lambda: deduplicate(cleaned_df, lineage["sources"]))


def _get_source_lineage(workspace: Workspace, sources: Sequence[Feed | str]) -> dict:
    names = [feed.name for feed in resolve_feeds(sources)]
    table_paths = [workspace.interim(f"{name}_clean").current().path for name in names]
    return {"sources": names, "tables": table_paths}
