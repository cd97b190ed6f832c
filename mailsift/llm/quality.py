"""Score document quality with a factorisation machine.

Each feature has a latent vector, and each pair of features in a document contributes the dot
product of their vectors. This captures interactions between words, text statistics and metadata:
for example, having few distinct words signals low quality in a long text but not in a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)

from mailsift.llm.arrays import lengths_to_bounds, to_list_array
from mailsift.llm.batches import add_computed_columns
from mailsift.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from mailsift.llm.quality_features import N_FEATURES, FeatureScaler, featurise
from mailsift.runtime import materialize, share

SIZE_BUCKET_EXPR = "floor(log2(1 + coalesce(octet_length(text), 0)))"


@dataclass(frozen=True)
class QualityModel:
    """A fitted, fixed-size factorisation machine with its scaler and metadata SQL expressions."""

    machine: FactorisationMachine
    scaling: FeatureScaler
    metadata: tuple[str, ...]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (SIZE_BUCKET_EXPR,),
    max_documents: int = 10_000,
    max_cells: int = 4_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a binary classifier on document `text` and `quality` labels, joined on `doc_id`.

    `metadata` lists document columns or SQL expressions to use as categorical features. The
    training sample is taken in `doc_id` hash order and capped at `max_documents` labels and
    `max_cells` feature values. Labels other than 0 and 1 are ignored. Both inputs are deduplicated
    by `doc_id`, keeping the lowest label and one document row.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    inputs = documents.select(
        "doc_id", "text", _hash_metadata(metadata).alias("metadata")
    )
    labelled = inputs.join(broadcast(sampled_labels), "doc_id")
    schema = "features array<int>, values array<float>"
    examples = materialize(
        add_computed_columns(
            labelled, _sparse_feature_columns, schema, "text", "metadata"
        )
        .groupBy("doc_id", "label")
        .agg(F.min(struct("features", "values")).alias("cells"))
        .select("doc_id", "label", "cells.*", size("cells.features").alias("n_cells"))
    )
    # A single-partition window is safe here: the sample has at most `max_documents` rows.
    window = Window.partitionBy(lit(0)).orderBy(xxhash64("doc_id"))
    running_totals = examples.select(
        "doc_id", F.sum("n_cells").over(window).alias("n_cells")
    )
    within_limit = broadcast(running_totals.filter(col("n_cells") <= max_cells))
    sample = examples.join(within_limit, "doc_id", "semi").toArrow().sort_by("doc_id")

    features, values = (
        sample[c].combine_chunks().flatten() for c in ("features", "values")
    )
    bounds = lengths_to_bounds(sample["n_cells"].to_numpy())
    rows = SparseRows(features.to_numpy(), values.to_numpy(), bounds)
    scaler = FeatureScaler.of(rows)
    machine = config.fit(scaler.apply(rows), sample["label"].to_numpy(), N_FEATURES)
    return QualityModel(machine, scaler, tuple(metadata))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the predicted probability that the full `text` has quality 1.

    Null text is scored as an empty string. Rows are scored independently, without a shuffle.
    A model fitted on an empty training set returns 0.5.
    """
    model_bc = share(documents.sparkSession, model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> list:
        rows = model_bc.value.scaling.apply(featurise(texts, metadata))
        return [model_bc.value.machine.probabilities(rows)]

    return add_computed_columns(
        documents, score_batch, "score double", "text", _hash_metadata(model.metadata)
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(field), expr(field)) for field in metadata]
    return array(*hashes).cast("array<bigint>")


def _sparse_feature_columns(texts: pa.Array, metadata: pa.Array) -> list:
    features, values, bounds = featurise(texts, metadata)
    downcast_columns = (features.astype(np.int32), values.astype(np.float32))
    return [to_list_array(column, bounds) for column in downcast_columns]
