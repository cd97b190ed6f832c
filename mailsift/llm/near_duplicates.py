"""Cluster near-duplicate documents and keep one document per cluster.

1. Documents with identical shingle sets are linked directly to one canonical document.
2. An LSH forest generates candidates from longest-common-prefix neighbours, verified against full
   shingle sets. These few edges per document connect nearly all of a cluster of any size.
3. `bridges` runs an exact comparison on documents that share a branch but not yet a component.

There are no false positives, and a true edge is missed only if the pair shares no branch in any
tree.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    min_by,
    size,
    struct,
)

from mailsift.llm.arrays import to_list_array
from mailsift.llm.batches import add_computed_columns
from mailsift.llm.bridges import BLOCK_SHINGLES, find_bridging_edges
from mailsift.llm.components import connected_components
from mailsift.llm.lsh_forest import LSHForest, candidate_pairs, find_neighbours
from mailsift.llm.shingles import JaccardSimilarity
from mailsift.operators.joins import lookup_join
from mailsift.runtime import materialize

_SKETCH_SCHEMA = (
    "n_shingles bigint, set_key binary, branches array<bigint>, paths array<bigint>"
)
_CANDIDATES_PER_DOCUMENT = 3


def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    miss_rate: float = 1e-5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    `component_id` is the minimum id in the connected component, and that document is kept.
    `miss_rate` is the false negative rate at the similarity threshold and sets the number of trees.

    Rows with a null id, a null text or no words are never linked. Rows with the same id are treated
    as one document, linked through any of their texts. Other columns are ignored.
    """
    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    forest = LSHForest.for_similarity(similarity.percent / 100, miss_rate)
    sketches_df = materialize(_compute_sketches(texts_df, similarity, forest))
    with_canonical_df = _with_canonical_ids(
        sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    duplicates_df = with_canonical_df.filter("doc_id != original").select(
        "doc_id", "original"
    )

    neighbours_df = materialize(
        find_neighbours(with_canonical_df.filter("doc_id = original"))
    )
    candidate_ids_df = materialize(neighbours_df.select("doc_id").distinct())
    shingles_df = materialize(
        _shingle_sets(
            lookup_join(texts_df, candidate_ids_df, ["doc_id"], "semi"), similarity
        )
    )
    pairs_df = candidate_pairs(neighbours_df, _CANDIDATES_PER_DOCUMENT)
    initial_components_df = connected_components(
        _verify_pairs(pairs_df, shingles_df, similarity)
    )

    unresolved_df = lookup_join(
        shingles_df,
        materialize(_find_unresolved_documents(neighbours_df, initial_components_df)),
        ["doc_id"],
        "inner",
    )
    bridging_edges_df = find_bridging_edges(unresolved_df, similarity, block_shingles)
    components_df = connected_components(
        duplicates_df.union(initial_components_df).union(bridging_edges_df)
    )
    return _with_components(
        sketches_df.select("doc_id", "n_shingles"), components_df
    ).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, with all their columns.

    Rows that share a kept id are deduplicated to one row whose text sorts first.
    """
    id_counts_df = (
        near_duplicate_groups(documents, similarity).groupBy("doc_id", "kept").count()
    )
    duplicates_df = materialize(id_counts_df.filter("NOT kept OR count > 1"))
    repeated_id_df = lookup_join(
        documents, duplicates_df.filter("kept").select("doc_id"), ["doc_id"], "semi"
    )
    min_text_row = min_by(struct("*"), struct("text")).alias("row")
    deduplicated_df = repeated_id_df.groupBy("doc_id").agg(min_text_row).select("row.*")
    unique_df = lookup_join(
        documents, duplicates_df.select("doc_id"), ["doc_id"], "anti"
    )
    return unique_df.unionByName(deduplicated_df)


def _compute_sketches(
    texts_df: DataFrame, similarity: JaccardSimilarity, forest: LSHForest
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingles, bounds = similarity.shingle_sets(texts)
        set_keys = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds.tolist())
        ]
        label_bounds = np.arange(len(bounds)) * forest.n_trees
        labels = [
            to_list_array(x.ravel(), label_bounds)
            for x in forest.labels(shingles, bounds)
        ]
        return [np.diff(bounds), set_keys, *labels]

    return add_computed_columns(texts_df, sketch_batch, _SKETCH_SCHEMA, "text").drop(
        "text"
    )


def _with_canonical_ids(sketches_df: DataFrame) -> DataFrame:
    """Add `original`, the minimum id among documents with the same shingle set."""
    canonical_id = F.min("doc_id").alias("original")
    duplicate_sets_df = (
        sketches_df.groupBy("set_key")
        .agg(canonical_id, count("*").alias("n"))
        .filter("n > 1")
    )
    joined_df = lookup_join(
        sketches_df, materialize(duplicate_sets_df.drop("n")), ["set_key"], "left"
    )
    return joined_df.withColumn("original", coalesce("original", "doc_id"))


def _shingle_sets(texts_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> list:
        return [to_list_array(*similarity.shingle_sets(texts))]

    return add_computed_columns(
        texts_df.distinct(), shingle_batch, "shingles array<bigint>", "text"
    ).drop("text")


def _verify_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    joined_df = pairs_df.join(shingles_df.toDF("a", "left"), "a").join(
        shingles_df.toDF("b", "right"), "b"
    )
    intersection = array_intersect("left", "right")
    sizes = [
        size(shingles).cast("bigint") for shingles in (intersection, "left", "right")
    ]
    return joined_df.filter(similarity.links(*sizes)).select("a", "b")


def _find_unresolved_documents(
    neighbours_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return (`doc_id`, `component`) for documents that share a branch with another component."""
    members_df = _with_components(
        neighbours_df.select("doc_id", "branch"), components_df
    )
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_branches_df = materialize(
        members_df.groupBy("branch").agg(is_mixed).filter("is_mixed").select("branch")
    )
    return (
        lookup_join(members_df, mixed_branches_df, ["branch"], "semi")
        .select("doc_id", "component")
        .distinct()
    )


def _with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df, components_df.toDF("doc_id", "component"), ["doc_id"], "left"
    )
    return joined_df.withColumn("component", coalesce("component", "doc_id"))
