"""Streaming sources that watch a directory for new files or replay an existing table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from mailsift.sources.files import SharedPath
from mailsift.sources.schemas import TableSpec
from mailsift.sources.tables import locate_table, read_table, table_format
from mailsift.sources.workspace import Workspace

BYTES_PER_BATCH = 16 << 30
REPLAY_BATCHES = 3

_MIN_BYTES_PER_FILE = 1 << 20
# Spark's default would skip a file that is moved in a week after it was written.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from `source_dir` using the declared schema."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(spec.ddl).parquet(source_dir)


def replay_as_stream(
    workspace: Workspace,
    data_dir: str,
    spec: TableSpec,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a table from `data_dir` in about `n_batches` micro-batches, or more if it is large.

    A Parquet directory is streamed in place. A file cannot be split across micro-batches, so
    any other table is first repartitioned and staged in the workspace, once.
    """
    spark = workspace.spark
    path = locate_table(spark, data_dir, spec)
    if table_format(path) != "parquet" or not SharedPath(spark, path).is_folder():
        staging_table = workspace.table("deliveries", spec.name)
        if not staging_table.exists():
            max_files = math.ceil(
                SharedPath(spark, path).size() / (n_batches * _MIN_BYTES_PER_FILE)
            )
            files_per_batch = min(max_files, spark.sparkContext.defaultParallelism)
            df = read_table(spark, path, spec)
            staging_table.publish(df.repartition(n_batches * files_per_batch))
        path = staging_table.current().path
    # File sizes vary, so allow some headroom above the average batch size.
    batch_bytes = math.ceil(SharedPath(spark, path).size() / (n_batches - 0.5))
    return read_parquet_stream(
        spark, path, spec, min(max(batch_bytes, 1), BYTES_PER_BATCH)
    )
