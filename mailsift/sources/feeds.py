"""The raw message feeds and their mapping to the unified message schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha1, when

from mailsift.functions.common import null_to_empty
from mailsift.functions.labels import binary_label
from mailsift.sources.schemas import ANALYST_FEED, MAIL_FEED, TableSpec
from mailsift.sources.tables import load
from mailsift.sources.workspace import Workspace

# Composite key of a feed message. `id` is not unique because sources reuse ids.
MESSAGE_KEY = ("source_dataset", "row_no")


def message_id(source_id: Column, body: Column) -> Column:
    """Return the source id, falling back to the SHA-1 of the body if it is null or empty."""
    return when(source_id != "", source_id).otherwise(sha1(null_to_empty(body)))


@dataclass(frozen=True)
class Feed:
    """A source of labelled messages.

    `source_type` is set when the feed has a single message type. `redelivers` marks an
    at-least-once feed, which may resend identical rows. For sources that are not a plain table,
    `loader` takes the workspace and data directory and returns a DataFrame matching `spec`.
    """

    name: str
    spec: TableSpec
    source_type: str | None = None
    redelivers: bool = False
    loader: Callable[[Workspace, str], DataFrame] | None = None

    def delivered(
        self, workspace: Workspace, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Load the feed's messages in the unified schema, including redelivered rows."""
        if self.loader:
            return self.unify(self.loader(workspace, data_dir))
        return self.unify(load(workspace.spark, data_dir, self.spec, spread))

    def unify(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Map the feed's rows to the unified schema and append `extra_cols`."""
        source_type = lit(self.source_type) if self.source_type else col("source_type")
        is_html = (
            col("body_is_html") if "body_is_html" in self.spec.columns else lit(False)
        )
        return df.select(
            lit(self.name).alias("source_dataset"),
            "row_no",
            message_id(col("id"), col("body")).alias("id"),
            source_type.alias("source_type"),
            "subject",
            "body",
            coalesce(is_html, lit(False)).alias("body_is_html"),
            binary_label(col("label")).alias("label"),
            *extra_cols,
        )

    def once(self, df: DataFrame) -> DataFrame:
        """Deduplicate on `row_no`, skipping the shuffle for feeds that never redeliver."""
        return df.dropDuplicates(["row_no"]) if self.redelivers else df


MAIL = Feed("mail", MAIL_FEED, source_type="email")
ANALYST = Feed("analyst", ANALYST_FEED, redelivers=True)

# Listed in priority order for deduplication.
FEEDS = (MAIL, ANALYST)
SOURCES = tuple(feed.name for feed in FEEDS)


def resolve_feeds(sources: Iterable[Feed | str]) -> list[Feed]:
    """Resolve names in `sources` to built-in feeds, preserving order. Raise on unknown names."""
    feeds_by_name = dict(zip(SOURCES, FEEDS, strict=True))
    feeds = [
        feeds_by_name.get(src, src) if isinstance(src, str) else src for src in sources
    ]
    if unknown := [feed for feed in feeds if isinstance(feed, str)]:
        raise ValueError(f"Unknown source {unknown}; choose from {', '.join(SOURCES)}.")
    if not feeds or len({feed.name for feed in feeds}) < len(feeds):
        raise ValueError("Select at least one source, and each only once.")
    return feeds


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    spread: bool = True,
) -> DataFrame:
    """Read and union all feeds, dropping redelivered rows.

    `transform` must be row-wise and preserve `row_no`. It runs before deduplication so that
    reports shuffle a few derived columns instead of the full message body.
    """
    return union_by_name(
        feed.once(transform(feed.unify(load(spark, data_dir, feed.spec, spread))))
        for feed in FEEDS
    )
