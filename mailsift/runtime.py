"""Cluster execution helpers for shared scratch space, parallelism and concurrent jobs."""

from __future__ import annotations

import operator
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsift.sources.files import SharedPath

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 6


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage needed to keep the cluster busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder that `spark.checkpoint.dir` names.

    The path is new, and what is written there is removed when the application ends.
    Only a local session may go without that setting: on a cluster, a machine's own temporary
    folder is not visible to the other executors and disappears with the machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailsift-"))
        root = sc.getCheckpointDir()
    scratch_dir = f"{root.rstrip('/')}/mailsift-{uuid.uuid4().hex}"
    shared_path = SharedPath(spark, scratch_dir)
    shared_path.make_folder()
    shared_path.remove_at_exit()
    return f"{scratch_dir}/{name}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a Parquet table in shared scratch space and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage and allows column
    pruning for each consumer.
    """
    path = new_scratch_path(df.sparkSession, "table")
    if partition_by:
        # Rebalance so that each task does not write a small file to every partition directory.
        df = df.hint("rebalance", *partition_by)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share(spark: SparkSession, value: Item) -> Broadcast[Item]:
    """Broadcast an object of bounded size together with its class definitions.

    Each Python worker deserializes it once and does not need this package installed.
    """
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


class _CodeShippingWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as the original value."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can size without running a task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map `func` over `items` in a thread pool so that concurrent jobs can use idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables with `map_concurrently` and return their results."""
    return map_concurrently(spark, operator.call, funcs)


class locked_cached_property(cached_property):
    """A thread-safe cached property: concurrent callers block instead of recomputing the value."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
