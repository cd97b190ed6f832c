"""Linear models over TF-IDF features, with one weight per term and an intercept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from mailsift.functions.scores import predict, sigmoid
from mailsift.functions.terms import UNIGRAM_BIGRAM_ANALYZER, Analyzer
from mailsift.operators.tfidf import Vectorizer, vector_sum
from mailsift.runtime import map_concurrently
from mailsift.sources.feeds import union_by_name
from mailsift.sources.versions import Version

_MODELS_PER_SCAN = 8
_MARGINS_TYPE = "array<struct<model:string,margin:double>>"


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier. `terms` has the columns `term`, `idf` and `weight`."""

    terms: DataFrame
    intercept: float
    analyzer: Analyzer = UNIGRAM_BIGRAM_ANALYZER

    @cached_property
    def vectorizer(self) -> Vectorizer:
        return Vectorizer(self.terms, self.analyzer)

    def score(self, messages: DataFrame) -> DataFrame:
        """Add `margin`, `score` (the sigmoid of the margin) and `pred`."""
        return score_linear_models(messages, {"": self}).drop("model")

    def save(self, path: str) -> dict[str, Any]:
        self.terms.write.parquet(f"{path}/terms")
        return {"intercept": self.intercept, "analyzer": asdict(self.analyzer)}

    @classmethod
    def load(cls, spark: SparkSession, version: Version) -> LinearModel:
        terms = spark.read.parquet(f"{version.path}/terms")
        return cls(
            terms,
            version.manifest["intercept"],
            Analyzer(**version.manifest["analyzer"]),
        )


def score_linear_models(
    messages: DataFrame, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per message and `model`, with `margin`, `score` and `pred`.

    Intended for a small number of models: there is no shuffle, and models with the same analyzer
    share a scan and a tokenization pass. Use `SavedModels` to score entire tables of models.
    """
    map_concurrently(
        messages.sparkSession, lambda model: model.vectorizer, models.values()
    )
    scans = [] if models else [_compute_margins(messages, UNIGRAM_BIGRAM_ANALYZER, [])]
    for analyzer in dict.fromkeys(model.analyzer for model in models.values()):
        group = [
            (name, model)
            for name, model in models.items()
            if model.analyzer == analyzer
        ]
        scans += [
            _compute_margins(messages, analyzer, batch)
            for batch in batched(group, _MODELS_PER_SCAN)
        ]
    scored = union_by_name(scans).withColumn("score", sigmoid(col("margin")))
    return scored.withColumn("pred", predict(col("score")))


def _compute_margins(
    messages: DataFrame, analyzer: Analyzer, models: Sequence[tuple[str, LinearModel]]
) -> DataFrame:
    df = messages.withColumn("terms", analyzer.terms())
    margin_structs = []
    for i, (name, model) in enumerate(models):
        margin = model.intercept + vector_sum("products")
        df = model.vectorizer.weigh(df).select(*df.columns, margin.alias(f"margin_{i}"))
        margin_structs.append(
            struct(lit(name).alias("model"), col(f"margin_{i}").alias("margin"))
        )
    return df.select(
        *messages.columns, inline(array(*margin_structs).cast(_MARGINS_TYPE))
    )
