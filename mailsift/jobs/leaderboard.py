"""Read and update a workspace's persisted leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailsift.operators.leaderboard import (
    BOARD_SCHEMA,
    merge_entries,
    merge_results,
    parse_submissions,
    with_extra_columns,
)
from mailsift.runtime import create_local_df
from mailsift.sources.workspace import Workspace


class Leaderboard:
    """A versioned leaderboard. An interrupted update leaves the previous version readable."""

    def __init__(self, workspace: Workspace) -> None:
        self._table = workspace.report("leaderboard")
        self._export = workspace.report("leaderboard_csv", kind="csv")

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first update."""
        if not self._table.exists():
            return create_local_df(self._table.spark, [], BOARD_SCHEMA)
        return self._table.read().drop("outcome")

    def submit(self, submissions_df: DataFrame) -> DataFrame:
        """Merge submissions, keeping the highest `entry_no` per model and run."""
        return self._table.publish(
            merge_entries(self.read(), parse_submissions(submissions_df))
        )

    def record(self, results_df: DataFrame) -> DataFrame:
        """Upsert new evaluation results and return every row with its `outcome`."""
        return self._table.publish(merge_results(self.read(), results_df))

    def export_csv(self) -> DataFrame:
        """Write the current rows as CSV, with one column per extra metric."""
        return self._export.publish(with_extra_columns(self.read()))
