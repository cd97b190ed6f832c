"""Find edges between still-disconnected components with an exact similarity join.

Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) partitions the documents into groups with no
edges between them. Boilerplate shared by many documents is never among their rarest shingles, so it
does not group them together. Within a group, size-limited blocks are compared by matrix products.
The group's largest component is not compared with itself, and only enough edges to preserve
connectivity are emitted, so a large duplicate cluster never produces a quadratic number of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mailsift.llm.components import connected_components, local_connected_components
from mailsift.llm.shingles import JaccardSimilarity
from mailsift.operators.joins import lookup_join
from mailsift.runtime import materialize

BLOCK_SHINGLES = 1 << 19
# Each document counts as at least this many shingles, which also limits the documents per block.
_MIN_WEIGHT = 512
_COLUMNS_AT_ONCE = 2048


def find_bridging_edges(
    shingle_sets_df: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return enough edges (`a`, `b`) to connect all similar documents (`doc_id`, `shingles`).

    Documents with the same `component` count as already connected. The input is read several times.
    """
    profiles_df = materialize(_build_prefix_profiles(shingle_sets_df, similarity))
    # Shingles act as graph nodes here. A hash colliding with a document id only merges two groups.
    groups_df = connected_components(profiles_df.select("doc_id", explode("prefix")))
    grouped = lookup_join(
        profiles_df, groups_df.toDF("doc_id", "group"), ["doc_id"], "inner"
    )
    candidates_df = materialize(_filter_candidate_profiles(grouped, similarity))
    tiles_df = _tiles(
        lookup_join(shingle_sets_df, candidates_df, ["doc_id"], "inner"), block_shingles
    )

    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        left, right = (tile.filter(pc.equal(tile["block"], block)) for block in key[1:])
        sizes = [
            pc.list_value_length(side["shingles"]).to_numpy() for side in (left, right)
        ]
        n_shared = _intersection_sizes(left["shingles"], right["shingles"])
        row_indices, col_indices = np.nonzero(
            similarity.links(n_shared, sizes[0][:, None], sizes[1])
        )
        doc_ids = [side["doc_id"].to_numpy() for side in (left, right)]
        a, b = local_connected_components(
            doc_ids[0][row_indices], doc_ids[1][col_indices]
        )
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return tiles_df.groupBy("group", "left", "right").applyInArrow(
        compare_blocks, "a bigint, b bigint"
    )


def _build_prefix_profiles(
    shingle_sets_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute each document's `size`, number of shingles shared with others, and `prefix`.

    The prefix holds enough of the rarest shingles to overlap the prefix of any similar document.
    Shingles unique to the document rank first and are omitted. A document with too many of
    them has an empty prefix, which proves that it has no match.
    """
    sized_df = shingle_sets_df.withColumn("size", F.size("shingles").cast("bigint"))
    postings_df = materialize(
        sized_df.select("doc_id", "size", explode("shingles").alias("shingle"))
    )
    shared_shingles_df = materialize(
        postings_df.groupBy("shingle").count().where("count > 1")
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    excess_overlap = col("n_shared") - ceil(col("size") * similarity.percent / 100)
    prefix = F.slice("ranked", 1, greatest(excess_overlap + 1, lit(0)).cast("int"))
    return (
        lookup_join(postings_df, shared_shingles_df, ["shingle"], "inner")
        .groupBy("doc_id")
        .agg(rarest_first, F.min("size"), count("*"))
        .toDF("doc_id", "ranked", "size", "n_shared")
        .select("doc_id", "size", "n_shared", prefix.alias("prefix"))
    )


def _filter_candidate_profiles(
    grouped: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `doc_id` and `group` for profiles whose similarity upper bound meets the threshold.

    The bound assumes that all of a document's shared shingles occur in a single other document.
    In a matching pair, the smaller document must share enough to match one of its own size, and
    the larger enough to match the smallest such document in the group. This prunes variants with
    slightly too many unique shingles without any pairwise comparison.
    """
    n_shared, size = col("n_shared"), col("size")
    smaller_candidates_df = grouped.where(similarity.links(n_shared, size, size))
    min_sizes_df = materialize(
        smaller_candidates_df.groupBy("group").agg(F.min(size).alias("smallest"))
    )
    joined_df = lookup_join(grouped.drop("prefix"), min_sizes_df, ["group"], "inner")
    is_candidate = similarity.links(n_shared, size, col("smallest"))
    return joined_df.where(is_candidate).select("doc_id", "group")


def _tiles(grouped: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each document to every tile, a block pair (`left`, `right`), containing its `block`.

    A group that fits in one block forms a single tile. Otherwise the last blocks are reserved for
    its largest component (the core) and are paired only with non-core blocks.
    """
    weight = greatest(F.size("shingles"), lit(_MIN_WEIGHT)) / block_shingles
    core_weight = when(col("weight") > 1, col("core.weight")).otherwise(0)
    layout_df = (
        grouped.groupBy("group", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("group")
        .agg(
            count("*").alias("n_components"),
            F.sum("weight").alias("weight"),
            F.max(struct("weight", "component")).alias("core"),
        )
        .where("n_components > 1")
        .select(
            "group",
            when(core_weight > 0, col("core.component")).alias("core"),
            ceil(core_weight).alias("n_core"),
            ceil(col("weight") - core_weight).alias("n_outer"),
        )
    )
    in_core = col("component") == col("core")
    n_outer = col("n_outer")
    doc_hash = xxhash64("doc_id")
    block = when(in_core, n_outer + pmod(doc_hash, "n_core")).otherwise(
        pmod(doc_hash, n_outer)
    )
    n_paired_blocks = when(in_core, n_outer).otherwise(n_outer + col("n_core"))
    return (
        lookup_join(grouped, materialize(layout_df), ["group"], "inner")
        .withColumn("block", block)
        .withColumn("met", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns({"left": least("block", "met"), "right": greatest("block", "met")})
        .select("group", "left", "right", "block", "doc_id", "shingles")
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the `left` and `right` shingle sets."""
    shingles = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    shared_shingles = pd.Index(shingles[0]).intersection(pd.Index(shingles[1]))
    sparse_matrices = []
    for side, side_shingles in zip((left, right), shingles):
        col_indices = shared_shingles.get_indexer(side_shingles)
        order = np.argsort(col_indices)
        sparse_matrices.append(
            (
                len(side),
                pc.list_parent_indices(side).to_numpy()[order],
                col_indices[order],
            )
        )

    sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_shingles), _COLUMNS_AT_ONCE):
        end = min(start + _COLUMNS_AT_ONCE, len(shared_shingles))
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, start, end) for side in sparse_matrices
        )
        sizes += left_matrix @ right_matrix.T
    return sizes


def _build_incidence_matrix(
    n_rows: int, row_indices: np.ndarray, col_indices: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Build columns `start:end` of a binary matrix from its nonzero coordinates, sorted by column."""
    matrix = np.zeros((n_rows, end - start), np.float32)
    entry_slice = slice(*np.searchsorted(col_indices, [start, end]))
    matrix[row_indices[entry_slice], col_indices[entry_slice] - start] = 1
    return matrix
