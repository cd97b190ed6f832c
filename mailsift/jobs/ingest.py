"""Ingest feeds and CSV exports into raw tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailsift.operators.splits import DEFAULT_SEED, sample_feed
from mailsift.runtime import map_concurrently
from mailsift.sources.csv_exports import (
    EXPORT_RECORD,
    with_row_numbers,
    parse_exports,
    with_ids_and_labels,
)
from mailsift.sources.feeds import SOURCES, Feed, resolve_feeds, union_by_name
from mailsift.sources.schemas import EXPORT_FILES, MAIL_FEED
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def ingest(
    workspace: Workspace,
    data_dir: str,
    sources: Sequence[Feed | str] = SOURCES,
    sample: int | None = None,
    force: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write one raw table per source, in the unified schema, and return their union.

    Committed tables are reused unless `force` is set, so a restart ingests only missing sources.
    With `sample`, a table holds that many random messages, and reusing it logs a warning.
    """
    feeds = resolve_feeds(sources)
    if sample is not None and sample < 1:
        raise ValueError(f"A sample needs at least one message, not {sample}.")

    def ingest_feed(feed: Feed) -> DataFrame:
        table = workspace.raw(feed.name)
        if (latest_version := table.latest()) and not force:
            if sample_size := latest_version.manifest.get("sample"):
                hint = "ingest with force for the whole feed"
                logger.warning(
                    "The raw table of %s is a sample of %d; %s",
                    feed.name,
                    sample_size,
                    hint,
                )
            logger.info("Keeping the raw table of %s", feed.name)
            return table.read()
        needs_repartition = sample is None and not feed.redelivers
        delivered_df = feed.delivered(workspace, data_dir, spread=needs_repartition)
        if sample is None:
            return table.publish(feed.once(delivered_df))
        return table.publish(
            sample_feed(feed, delivered_df, sample, seed), sample=sample, seed=seed
        )

    return union_by_name(map_concurrently(workspace.spark, ingest_feed, feeds))


def ingest_exports(workspace: Workspace, files_df: DataFrame) -> DataFrame:
    """Write valid CSV export records to a raw table and quarantine the rest."""
    return workspace.raw("mail_exports").publish_sound(
        with_ids_and_labels(parse_exports(files_df)),
        col("reason").isNull(),
        ["file_no", "record_no", *EXPORT_RECORD.columns],
        workspace.quarantine("mail_exports"),
    )


def _load_exported_mail(workspace: Workspace, data_dir: str) -> DataFrame:
    files_df = load(workspace.spark, data_dir, EXPORT_FILES, spread=True)
    return with_row_numbers(ingest_exports(workspace, files_df))


# Exposes the CSV exports as a feed that can be passed in `sources` to `ingest` and `preprocess`.
EXPORT_FEED = Feed("export", MAIL_FEED, source_type="email", loader=_load_exported_mail)
