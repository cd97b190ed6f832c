"""Store and apply any number of linear models using the saved_models and saved_terms tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, inline, lit, rint, sqrt

from mailsift.functions.common import safe_divide
from mailsift.functions.scores import predict, sigmoid
from mailsift.functions.terms import UNIGRAM_BIGRAM_ANALYZER, count_terms
from mailsift.models.linear import LinearModel
from mailsift.operators.joins import lookup_join
from mailsift.runtime import create_local_df
from mailsift.sources.feeds import union_by_name
from mailsift.sources.schemas import SAVED_MODELS, SAVED_TERMS
from mailsift.sources.tables import load, write_table
from mailsift.sources.versions import VersionedFolder

# Sentinel term that no text produces. It is added to every message as the join key for intercepts.
_INTERCEPT = ""
# Multiples of 1/scale sum without rounding error, for millions of terms and totals up to 2^45.
_GRID_SCALES = (2.0**8, 2.0**38)


@dataclass(frozen=True)
class SavedModels:
    """Linear models as tables: `intercepts` has one row per `model`, `terms` one per model and term."""

    intercepts: DataFrame
    terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SavedModels:
        return cls(load(spark, folder, SAVED_MODELS), load(spark, folder, SAVED_TERMS))

    def only(self, names: Sequence[str]) -> SavedModels:
        """Filter to the named models, raising `ValueError` for unknown names."""
        if unknown := set(names).difference(self.each_of(names)):
            raise ValueError(
                f"Unknown model {sorted(unknown)}; it is not among the saved ones."
            )
        is_selected = col("model").isin(list(names))
        return SavedModels(
            self.intercepts.filter(is_selected), self.terms.filter(is_selected)
        )

    def each_of(self, names: Sequence[str]) -> dict[str, LinearModel]:
        """Return a `LinearModel` for each name, skipping names with no saved model."""
        intercept_rows = self.intercepts.filter(
            col("model").isin(list(names))
        ).collect()
        return {
            name: LinearModel(
                self.terms.filter(col("model") == name).drop("model"), intercept
            )
            for name, intercept in intercept_rows
        }

    def score(self, messages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per `model` and message, with `margin`, `score` and `pred`.

        `key_cols` identify a message. Its terms are counted once and joined to the terms of all
        models, so the number of scans and jobs does not grow with the number of models.
        """
        terms = count_terms(array_append(UNIGRAM_BIGRAM_ANALYZER.terms(), _INTERCEPT))
        intercepts = self.intercepts.withColumn("term", lit(_INTERCEPT))
        weights = union_by_name(
            [self.terms.filter(col("term") != _INTERCEPT), intercepts]
        )
        matched_terms = lookup_join(
            messages.select(*key_cols, inline(terms)), weights, ["term"], "inner"
        )
        tfidf = col("n") * col("idf")
        dot_product = _stable_sum(tfidf * col("weight"))
        squared_norm = _stable_sum(tfidf * tfidf)
        margin = F.max("intercept") + safe_divide(dot_product, sqrt(squared_norm))
        margins = matched_terms.groupBy("model", *key_cols).agg(margin.alias("margin"))
        scored = margins.filter("margin IS NOT NULL").withColumn(
            "score", sigmoid(col("margin"))
        )
        return scored.withColumn("pred", predict(col("score")))


def _stable_sum(value: Column, scales: Sequence[float] = _GRID_SCALES) -> Column:
    """Return a sum aggregate that is independent of row order, so identical texts score the same.

    Each value is split on fixed grids and the parts are summed separately (Demmel and Nguyen, "Fast
    Reproducible Floating-Point Summation", 2013). This shuffles three partial sums, not every value.
    """
    if not scales:
        return F.sum(value)
    quantized = rint(value * scales[0]) * (1 / scales[0])
    return F.sum(quantized) + _stable_sum(value - quantized, scales[1:])


def export_saved_models(
    folder: VersionedFolder, models: Mapping[str, LinearModel]
) -> str:
    """Write the two tables that `SavedModels` reads and return the output folder."""
    if any(model.analyzer != UNIGRAM_BIGRAM_ANALYZER for model in models.values()):
        raise ValueError(
            "The tables have no place for an analyzer other than the default."
        )
    path = folder.begin()
    intercepts = [(name, model.intercept) for name, model in models.items()]
    terms = union_by_name(
        model.terms.withColumn("model", lit(name)) for name, model in models.items()
    )
    tables = {
        SAVED_MODELS.name: create_local_df(folder.spark, intercepts, SAVED_MODELS.ddl),
        SAVED_TERMS.name: terms.select(*SAVED_TERMS.columns),
    }
    for name, df in tables.items():
        write_table(df, f"{path}/{name}.parquet")
    return folder.commit(path, {"models": list(models)}).path
