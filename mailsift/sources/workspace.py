"""Storage locations for the tables, models and reports written by jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mailsift.runtime import new_scratch_path
from mailsift.sources.versions import StoredTable, VersionedFolder


class Workspace:
    """A project's directory layout. `root` defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "workspace")
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table(self, *parts: str, kind: str = "parquet") -> StoredTable:
        return StoredTable(self.spark, self.path(*parts), kind)

    def raw(self, source: str) -> StoredTable:
        """Return a source's raw table, mapped to the unified schema but otherwise unchanged."""
        return self.table("raw", source)

    def interim(self, name: str) -> StoredTable:
        """Return a table of cleaned messages not yet assigned to a dataset split."""
        return self.table("interim", name)

    def quarantine(self, name: str) -> StoredTable:
        """Return a table of rows rejected by a job."""
        return self.table("quarantine", name)

    def report(self, *parts: str, kind: str = "parquet") -> StoredTable:
        return self.table("reports", *parts, kind=kind)

    def run_record(self, run_id: str) -> StoredTable:
        """Return the table recording a training run's model, settings and validation metrics."""
        return self.table("runs", run_id, "record", kind="json")

    @property
    def dataset(self) -> StoredTable:
        """The processed dataset, partitioned by split."""
        return self.table("processed", "dataset")

    def checkpoint(
        self, model: str, checkpoint_dir: str | None = None
    ) -> VersionedFolder:
        """Return the model checkpoint at `checkpoint_dir`, defaulting to `models/<model>`."""
        return VersionedFolder(self.spark, checkpoint_dir or self.path("models", model))
