"""Training messages and the derived tables shared across models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from mailsift.functions.common import total
from mailsift.operators.tfidf import Vectorizer, explode_features
from mailsift.operators.vocabulary import (
    DEFAULT_FEATURES,
    FeatureConfig,
    select_vocabulary,
    term_statistics,
)
from mailsift.runtime import locked_cached_property, materialize


class TrainingSet:
    """Messages with label 0 or 1, identified by `key`. Each derived table is computed once.

    Training sets that differ only in feature count can reuse the same term `statistics`.
    Set `shared` when training several models so that they all reuse the materialized `vectors`.
    """

    def __init__(
        self,
        messages: DataFrame,
        key: Sequence[str],
        features: FeatureConfig = DEFAULT_FEATURES,
        statistics: DataFrame | None = None,
        shared: bool = False,
    ) -> None:
        self.messages = messages
        self.key = tuple(key)
        self.features = features
        self._statistics = statistics
        self._shared = shared

    @locked_cached_property
    def class_sizes(self) -> dict[int, int]:
        """Message count for each label present in the data."""
        return dict(sorted(self.messages.groupBy("label").count().collect()))

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def has_both_classes(self) -> bool:
        return len(self.class_sizes) == 2

    @property
    def class_weights(self) -> dict[int, float]:
        """Balanced class weights: each class has equal total weight and all rows sum to `size`."""
        n_classes = len(self.class_sizes)
        return {
            label: self.size / (n * n_classes) for label, n in self.class_sizes.items()
        }

    @locked_cached_property
    def vocabulary(self) -> DataFrame:
        statistics = self._statistics
        if statistics is None:
            statistics = term_statistics(self.messages, self.features.analyzer)
        return materialize(select_vocabulary(statistics, self.size, self.features))

    @locked_cached_property
    def doc_counts(self) -> np.ndarray:
        """Document frequencies indexed by term id, with at most `max_features` entries."""
        terms = (
            self.vocabulary.select("term_id", "doc_count").toArrow().sort_by("term_id")
        )
        return terms["doc_count"].to_numpy()

    @property
    def n_terms(self) -> int:
        return len(self.doc_counts)

    @locked_cached_property
    def vectorizer(self) -> Vectorizer:
        return Vectorizer(self.vocabulary, self.features.analyzer)

    @locked_cached_property
    def vectors(self) -> DataFrame:
        """Materialized table of `identity` (a hash of the key), `label` and `features`."""
        vectorized = self.vectorizer.transform(self.messages)
        key_hash = xxhash64(*self.key).alias("identity")
        return materialize(vectorized.select(key_hash, "label", "features"))

    def weighted_vectors(self, balanced: bool) -> DataFrame:
        """Return `vectors` with a `weight` column: the class weight if `balanced`, else 1."""
        weights = [self.class_weights[label] if balanced else 1.0 for label in (0, 1)]
        return self.vectors.withColumn("weight", lit(weights)[col("label")])

    def weighted_terms(self, weights: np.ndarray) -> DataFrame:
        """Return each `term` with its `idf` and `weight`, given `weights` indexed by term id."""
        table = pa.table(
            {"term_id": np.arange(len(weights), dtype=np.int32), "weight": weights}
        )
        term_weights = self.messages.sparkSession.createDataFrame(table)
        return self.vocabulary.join(term_weights, "term_id").select(
            "term", "idf", "weight"
        )

    @locked_cached_property
    def class_mass(self) -> DataFrame:
        """Per-class TF-IDF sums, `mass_0` and `mass_1`, for each vocabulary term."""
        vectorized = (
            self.vectors if self._shared else self.vectorizer.transform(self.messages)
        )
        exploded = vectorized.select("label", explode_features())
        mass_aggs = [
            total(when(col("label") == label, col("tfidf"))).alias(f"mass_{label}")
            for label in (0, 1)
        ]
        sums = exploded.groupBy("term_id").agg(*mass_aggs)
        return materialize(
            sums.join(self.vocabulary.select("term_id", "term", "idf"), "term_id")
        )
