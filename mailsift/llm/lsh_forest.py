"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree reads the signature from a different offset, giving each document one label per tree.
The trees are implicit: sorting by label makes documents under the same node adjacent. A label is
two integers. `branch` hashes the tree and the first five values, the minimum prefix that neighbours
must share. `path` packs four bits from each of the next fifteen values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    sort_array,
    struct,
)

from mailsift.llm.arrays import mix64, reduce_lists, run_bounds, run_starts

_BRANCH_DEPTH = 5
_PATH_DEPTH = 15
_DIGIT_BITS = 4


@dataclass(frozen=True)
class LSHForest:
    n_trees: int

    @classmethod
    def for_similarity(cls, jaccard: float, miss_rate: float) -> LSHForest:
        """Size a forest for a false negative rate of at most `miss_rate` at this similarity."""
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-(jaccard**_BRANCH_DEPTH)))
        )

    def labels(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the branches and paths for sets of shingle hashes, indexed by set and tree."""
        n_hashes = self.n_trees * _BRANCH_DEPTH
        # Multiplying by an odd number permutes the odd 32-bit integers.
        odd_hashes = shingles.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minima = [reduce_lists(odd_hashes * m, bounds, np.minimum) for m in multipliers]
        signature = mix64(np.column_stack(minima).astype(np.uint64) << 32 | multipliers)

        def get_hashes_at(depth: int) -> np.ndarray:
            return signature[
                :, (np.arange(self.n_trees) * _BRANCH_DEPTH + depth) % n_hashes
            ]

        branch = path = np.uint64(0)
        for depth in range(_BRANCH_DEPTH):
            branch = mix64(branch ^ get_hashes_at(depth))
        for depth in range(_BRANCH_DEPTH, _BRANCH_DEPTH + _PATH_DEPTH):
            path = path << _DIGIT_BITS | get_hashes_at(depth) >> 64 - _DIGIT_BITS
        return branch.astype(np.int64), path.astype(np.int64)


def find_neighbours(labelled_df: DataFrame) -> DataFrame:
    """Return one row per document (`doc_id`, `branches`, `paths`) and potentially shared branch.

    `depth` is the length of the longest label prefix shared with another document. It adapts to
    the data: small in sparse regions and large in dense ones. All other documents with that prefix
    are longest-common-prefix neighbours. `neighbour` is the one with the greatest depth of its
    own, which is the most representative among variants of the same text.

    Range partitioning spreads a skewed branch across tasks. Rows at a batch boundary are returned
    even without a neighbour, since their branch may continue in the adjacent batch.
    """
    exploded_df = labelled_df.select("doc_id", inline(arrays_zip("branches", "paths")))
    sort_keys = ["branch", "path", F.hash("doc_id", "branch")]
    partitioned_df = exploded_df.toDF("doc_id", "branch", "path").repartitionByRange(
        *sort_keys
    )
    schema = "doc_id bigint, branch bigint, depth bigint, neighbour bigint"
    return partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        _find_nearest_in_batches, schema
    )


def _find_nearest_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_id, branch, path = (column.to_numpy() for column in batch.columns)
        same_branch = np.concatenate([[True], branch[1:] == branch[:-1], [True]])
        doc_id, branch, path = (
            c[same_branch[:-1] | same_branch[1:]] for c in (doc_id, branch, path)
        )

        path_diff = path ^ np.roll(path, 1)
        common_digits = sum(
            path_diff >> _DIGIT_BITS * n == 0 for n in range(_PATH_DEPTH)
        )
        common_prefix_len = np.where(
            run_starts(branch), 0, _BRANCH_DEPTH + common_digits
        )
        depth = np.maximum(common_prefix_len, np.roll(common_prefix_len, -1))

        idx = np.arange(len(depth))
        neighbour_idx = idx.copy()
        for level in np.unique(depth[depth > 0]):
            subtree_bounds = run_bounds(common_prefix_len < level)
            first_deepest = reduce_lists(
                idx - depth * len(idx), subtree_bounds, np.minimum
            ) % len(idx)
            best_idx = np.repeat(first_deepest, np.diff(subtree_bounds))
            neighbour_idx = np.where(
                depth == level, best_idx + (best_idx == idx), neighbour_idx
            )
        columns = [
            doc_id,
            branch,
            depth,
            pa.array(doc_id[neighbour_idx], mask=depth == 0),
        ]
        yield pa.record_batch(columns, ["doc_id", "branch", "depth", "neighbour"])


def candidate_pairs(neighbours_df: DataFrame, max_per_document: int) -> DataFrame:
    """Return distinct pairs (`a`, `b`) of each document and its deepest neighbours across trees."""
    by_depth = sort_array(
        collect_list(struct("depth", "branch", "neighbour")), asc=False
    )
    top_neighbours = F.slice(array_distinct(by_depth["neighbour"]), 1, max_per_document)
    return (
        neighbours_df.filter("neighbour != doc_id")
        .groupBy("doc_id")
        .agg(top_neighbours.alias("best"))
        .select("doc_id", explode("best").alias("other"))
        .select(
            least("doc_id", "other").alias("a"), greatest("doc_id", "other").alias("b")
        )
        .distinct()
    )
