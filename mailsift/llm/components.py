"""Distributed connected components for large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from mailsift.operators.joins import lookup_join
from mailsift.runtime import materialize

MAX_TASK_EDGES = 2_000_000


def connected_components(
    edges_df: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each `node` in an edge list of id pairs with the minimum id in its `component`.

    Each iteration merges every node into the neighbour with the smallest hash, shrinking the graph
    by a constant factor (Łącki et al., "Connected Components at Scale via Local Contractions",
    2018). Once at most `max_task_edges` edges remain, a single task resolves the rest. Iterations
    are materialized to shared storage, so losing an executor only recomputes part of one iteration.
    """
    edges = materialize(edges_df.toDF("a", "b"))
    contractions = []
    while edges.count() > max_task_edges:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        leader = min_by("other", xxhash64(lit(len(contractions)), "other"))
        contractions.append(
            materialize(neighbours.groupBy("node").agg(leader.alias("component")))
        )
        merged = _remap_column(
            _remap_column(edges, "a", contractions[-1]), "b", contractions[-1]
        ).filter("a != b")
        edges = materialize(
            merged.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _resolve_components_in_task, "node bigint, component bigint"
        )
    )
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        labels = materialize(_remap_column(leaders, "component", labels))
    min_ids = materialize(labels.groupBy("component").agg(F.min("node").alias("least")))
    return materialize(_remap_column(labels, "component", min_ids))


def _remap_column(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Remap `column` using the (old, new) pairs in `mapping_df`, keeping unmatched values."""
    joined = lookup_join(df, mapping_df.toDF(column, "new"), [column], "left")
    return joined.withColumn(column, coalesce("new", column)).select(*df.columns)


def _resolve_components_in_task(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(local_connected_components(*endpoints)), ["node", "component"]
        )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids of an edge list and the minimum id in each node's component."""
    nodes, (a, b) = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return nodes, nodes[root]
