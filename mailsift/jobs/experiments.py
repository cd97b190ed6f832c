"""Experiments that retrain a model while varying the sample size, features or source."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, split, struct

from mailsift.functions.terms import Analyzer
from mailsift.models.linear import LinearModel, score_linear_models
from mailsift.models.logistic import fit_logistic
from mailsift.models.naive_bayes import NaiveBayes
from mailsift.models.training_set import TrainingSet
from mailsift.operators.metrics import binary_metrics
from mailsift.operators.splits import (
    LEARNING_CURVE_PERCENTS,
    get_labelled_split,
    assign_nested_samples,
)
from mailsift.operators.vocabulary import (
    FeatureConfig,
    select_top_terms,
    term_statistics,
)
from mailsift.runtime import map_concurrently, create_local_df, materialize
from mailsift.sources.feeds import SOURCES

_METRICS_SCHEMA = "accuracy double, f1 double, roc_auc double"
_EMPTY_METRICS = (0, 0.0, 0.0, 0.0)


def learning_curve(
    dataset: DataFrame,
    key: Sequence[str],
    percents: Sequence[int] = LEARNING_CURVE_PERCENTS,
) -> DataFrame:
    """Fit a logistic regression on each nested sample and return the validation metrics."""
    spark = dataset.sparkSession
    sampled_df = assign_nested_samples(
        get_labelled_split(dataset, "train"), key, percents
    )
    training_sets = {
        p: TrainingSet(sampled_df.filter(col("percent") <= p), key) for p in percents
    }
    models = _fit_variants(training_sets, fit_logistic)
    metrics = _evaluate_variants(get_labelled_split(dataset, "val"), models)
    rows = [
        (p, training_sets[p].size, *metrics.get((p,), _EMPTY_METRICS)) for p in models
    ]
    return create_local_df(
        spark, rows, f"percent int, n_train bigint, n_val bigint, {_METRICS_SCHEMA}"
    )


def feature_ablation(
    dataset: DataFrame,
    key: Sequence[str],
    ngram_maxima: Sequence[int] = (1, 2),
    vocab_sizes: Sequence[int] = (1_000, 10_000, 100_000),
) -> DataFrame:
    """Return naive Bayes validation metrics for every n-gram range and vocabulary size.

    Term statistics are computed once and reused to select each vocabulary.
    """
    spark = dataset.sparkSession
    train_df = get_labelled_split(dataset, "train")
    term_stats_df = materialize(
        term_statistics(train_df, Analyzer(ngram_max=max(ngram_maxima)))
    )
    training_sets = {}
    for ngram_max in ngram_maxima:
        eligible_terms_df = term_stats_df.filter(size(split("term", " ")) <= ngram_max)
        top_terms_df = materialize(
            select_top_terms(eligible_terms_df, max(vocab_sizes))
        )
        for vocab_size in vocab_sizes:
            features = FeatureConfig(vocab_size, Analyzer(ngram_max=ngram_max))
            training_sets[ngram_max, vocab_size] = TrainingSet(
                train_df, key, features, top_terms_df
            )
    models = _fit_variants(training_sets, NaiveBayes().fit)
    metrics = _evaluate_variants(get_labelled_split(dataset, "val"), models)
    rows = [
        (*v, training_sets[v].n_terms, *metrics.get((v,), _EMPTY_METRICS))
        for v in models
    ]
    schema = f"ngram_max int, max_features int, n_features int, n_val bigint, {_METRICS_SCHEMA}"
    return create_local_df(spark, rows, schema)


def cross_source_transfer(
    dataset: DataFrame, key: Sequence[str], sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Fit naive Bayes on each source separately and return its test metrics on every source."""
    train_df = get_labelled_split(dataset, "train")
    training_sets = {
        s: TrainingSet(train_df.filter(col("source_dataset") == s), key)
        for s in sources
    }
    models = _fit_variants(training_sets, NaiveBayes().fit)
    test_df = get_labelled_split(dataset, "test").filter(
        col("source_dataset").isin(*sources)
    )
    metrics = _evaluate_variants(test_df, models, ["source_dataset"])
    rows = [
        (
            source,
            target,
            training_sets[source].size,
            *metrics.get((source, target), _EMPTY_METRICS),
        )
        for source in models
        for target in sources
    ]
    schema = f"train_source string, test_source string, n_train bigint, n_test bigint, {_METRICS_SCHEMA}"
    return create_local_df(dataset.sparkSession, rows, schema)


def _fit_variants(
    training_sets: Mapping[Hashable, TrainingSet], fit: Callable
) -> dict[Hashable, LinearModel]:
    """Fit the variants concurrently, skipping any whose training set is missing a class."""
    if not training_sets:
        return {}
    spark = next(iter(training_sets.values())).messages.sparkSession
    models = map_concurrently(
        spark, lambda s: fit(s) if s.has_both_classes else None, training_sets.values()
    )
    return {
        variant: model
        for variant, model in zip(training_sets, models, strict=True)
        if model
    }


def _evaluate_variants(
    messages_df: DataFrame,
    models: Mapping[Hashable, LinearModel],
    group_by: Sequence[str] = (),
) -> dict[tuple, tuple]:
    """Return (message count, accuracy, F1, ROC-AUC), keyed by variant and `group_by` values."""
    variants = {str(variant): variant for variant in models}
    scored_df = score_linear_models(
        messages_df, {name: models[v] for name, v in variants.items()}
    )
    group_cols = ["model", *group_by]
    metrics_df = binary_metrics(
        materialize(scored_df.select(*group_cols, "label", "score")), group_cols
    )
    metrics_struct = struct("n", "accuracy", "f1", "roc_auc")
    rows = metrics_df.select(*group_cols, metrics_struct).collect()
    return {
        (variants[name], *group_values): tuple(metrics)
        for name, *group_values, metrics in rows
    }
