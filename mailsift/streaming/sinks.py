"""Idempotent table sinks: a micro-batch replayed after a restart takes effect only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from mailsift.operators.joins import MAX_BROADCAST_ROWS
from mailsift.sources.versions import StoredTable
from mailsift.sources.workspace import Workspace

Sink = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, a `sink` for its micro-batches, and a `read` function for the output.

    Progress and state are checkpointed in the workspace under `name`, so a restarted job resumes.
    """

    workspace: Workspace
    name: str
    rows: DataFrame
    sink: Sink
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with the given trigger, such as `processingTime="1 minute"`."""
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.workspace.path("streams", self.name))
            .foreachBatch(self.sink)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def make_dedup_append_sink(
    table: StoredTable, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> Sink:
    """Build a sink that transforms rows with a new `row_no` and appends them with their `batch_id`.

    Built-in streaming deduplication shuffles all duplicates of a row to one task. Here each task
    deduplicates before the shuffle, and the table scan is limited to the batch's `row_no` range.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(table, batch_id):
            return
        with _cache_batch(batch_df.dropDuplicates(["row_no"])) as deduped_df:
            new_df = (
                _filter_new_rows(deduped_df, table.read())
                if table.exists()
                else deduped_df
            )
            table.append(
                transform(new_df).withColumn("batch_id", lit(batch_id)),
                batch_id=batch_id,
            )

    return sink


def _filter_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    keys_df = rows.select("row_no")
    n_rows, *key_range = keys_df.agg(
        count("*"), F.min("row_no"), F.max("row_no")
    ).first()
    keys_df = broadcast(keys_df) if n_rows <= MAX_BROADCAST_ROWS else keys_df
    existing_keys_df = existing_df.select("row_no").filter(
        col("row_no").between(*key_range)
    )
    return rows.join(existing_keys_df.join(keys_df, "row_no", "semi"), "row_no", "anti")


def make_dedup_count_sink(
    state_table: StoredTable, report: StoredTable, group_col: str, *counts: Column
) -> Sink:
    """Build a sink that maintains running `counts` per `group_col`, deduplicated on `row_no`."""
    append_new_rows = make_dedup_append_sink(state_table)

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(batch_df, batch_id)
        if _is_batch_committed(report, batch_id):
            return
        delta_df = (
            state_table.read()
            .filter(col("batch_id") == batch_id)
            .groupBy(group_col)
            .agg(*counts)
        )
        combined_df = (
            delta_df.unionByName(report.read()) if report.exists() else delta_df
        )
        totals = [F.sum(name).alias(name) for name in delta_df.columns[1:]]
        report.publish(combined_df.groupBy(group_col).agg(*totals), batch_id=batch_id)

    return sink


def _is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    version = table.latest()
    return version is not None and version.manifest["batch_id"] == batch_id


@contextmanager
def _cache_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the context. The source bounds its size."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def make_overwrite_sink(table: StoredTable) -> Sink:
    """Build a sink that overwrites the table on each batch, for small complete-mode aggregates."""
    return lambda batch_df, batch_id: table.publish(batch_df, batch_id=batch_id)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read upsert sink for tables too large to rewrite on every batch.

    `resolve` must select one row per key, regardless of row order or duplicates.
    Batches are appended and then deduplicated at read time. The table is compacted only
    when its row count has doubled, which keeps the amortized cost per row low.
    """

    table: StoredTable
    resolve: Callable[[DataFrame], DataFrame]

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.table.latest()
        with _cache_batch(self.resolve(batch_df)) as deduped_df:
            if version is None:
                self.table.publish(deduped_df, n_resolved=deduped_df.count(), n_added=0)
                return
            n_resolved = version.manifest["n_resolved"]
            n_added = version.manifest["n_added"] + deduped_df.count()
            self.table.append(deduped_df, n_resolved=n_resolved, n_added=n_added)
        if n_added > n_resolved:
            self.table.publish(self.read(), n_resolved=n_resolved + n_added, n_added=0)

    def read(self) -> DataFrame:
        """Read the table, deduplicated to one row per key."""
        df = self.table.read()
        return self.resolve(df) if self.table.current().manifest["n_added"] else df
