"""Tests that approximate results stay within their stated error bounds of the exact values."""

import math

import pytest
from pyspark.sql.functions import col, format_string, rand

from mailsift.operators import estimates
from mailsift.operators.binned_areas import approximate_auc
from mailsift.operators.metrics import RUN_KEY, binary_metrics
from mailsift.operators.vocabulary import term_statistics
from mailsift.plans import evaluation, features, profiling
from mailsift.plans.evaluation_sql import EVALUATE_RUNS
from mailsift.plans.features_sql import EXACT_DISTINCT_TERMS, EXACT_TRAINING_TERM_COUNTS
from mailsift.plans.profiling_sql import EXACT_DISTINCT_MESSAGES
from tests.support import assert_same_rows, run_sql, read_table_rows


def test_length_quantiles(spark, any_dir):
    corpus = read_table_rows(any_dir, "corpus")
    rows = profiling.length_quantiles_approx(spark, any_dir).collect()
    assert len(rows) == 6 * len({message["source_dataset"] for message in corpus})
    for row in rows:
        source_messages = [
            message
            for message in corpus
            if message["source_dataset"] == row.source_dataset
        ]
        lengths = [len(message["body_clean"] or "") for message in source_messages]
        assert row.n == len(lengths) and row.n_chars in lengths
        assert (
            100 * sum(n < row.n_chars for n in lengths) <= (row.percent + 0.5) * row.n
        )
        assert (
            100 * sum(n <= row.n_chars for n in lengths) >= (row.percent - 0.5) * row.n
        )


def test_distinct_terms(spark, any_dir):
    exact = {
        (row["scope"], row["n_words"]): row
        for row in run_sql(any_dir, EXACT_DISTINCT_TERMS)
    }
    rows = features.distinct_terms_approx(spark, any_dir).collect()
    assert len(rows) == 6
    for row in rows:
        expected = exact.get(
            (row.scope, row.n_words), {"n_occurrences": 0, "n_distinct": 0}
        )
        assert row.n_occurrences == expected["n_occurrences"]
        assert row.n_distinct == pytest.approx(expected["n_distinct"], rel=0.02, abs=2)


def test_duplicate_rate(spark, any_dir):
    exact = {row["scope"]: row for row in run_sql(any_dir, EXACT_DISTINCT_MESSAGES)}
    rows = profiling.duplicate_rate_approx(spark, any_dir).collect()
    assert sorted(row.scope for row in rows) == sorted(exact)
    for row in rows:
        assert row.n_distinct <= row.n == exact[row.scope]["n"]
        assert row.n_distinct == pytest.approx(
            exact[row.scope]["n_distinct"], rel=0.02, abs=2
        )
        assert row.duplicate_rate == (1 - row.n_distinct / row.n if row.n else None)


def assert_frequent_items(rows, exact_counts, top_k):
    max_error = math.ceil(sum(exact_counts.values()) / 100_000)
    assert len({row.term for row in rows}) == len(rows) == min(top_k, len(exact_counts))
    sorted_rows = sorted(rows, key=lambda row: (-row.total_count, row.term))
    assert [row.place for row in sorted_rows] == list(range(1, len(rows) + 1))
    assert all(
        abs(row.total_count - exact_counts[row.term]) <= max_error for row in rows
    )
    min_top_count = min((exact_counts.pop(row.term) for row in rows), default=0)
    assert max(exact_counts.values(), default=0) <= min_top_count + 2 * max_error


def test_frequent_terms(spark, any_dir):
    exact_rows = run_sql(any_dir, EXACT_TRAINING_TERM_COUNTS)
    exact = {row["term"]: row["total_count"] for row in exact_rows}
    assert_frequent_items(
        features.frequent_terms_approx(spark, any_dir).collect(), exact, 1000
    )


@pytest.mark.parametrize("top", [20, 100], ids=["from the sketch", "too flat for it"])
def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, top
):
    monkeypatch.setattr(estimates, "_SKETCHES_PER_MERGE", 3)
    body = format_string("common%d rare%d", col("id") % 30, "id")
    messages = spark.range(250_000).select(body.alias("body_clean"))
    exact = term_statistics(messages).toArrow().to_pydict()
    counts = dict(zip(exact["term"], exact["total_count"], strict=True))
    assert_frequent_items(
        estimates.estimate_frequent_terms(messages, top).collect(), counts, top
    )


def test_approximate_auc_matches_exact_auc(spark, any_dir):
    sql = f"SELECT {', '.join(RUN_KEY)}, n, roc_auc, pr_auc FROM ({EVALUATE_RUNS})"
    assert_same_rows(
        evaluation.auc_approx(spark, any_dir), run_sql(any_dir, sql), tolerance=0.01
    )


def test_approximate_auc_is_accurate_for_tightly_clustered_scores(spark):
    label = (col("id") % 3 == 0).cast("int")
    df = spark.range(20_000).withColumns(
        {"label": label, "x": (rand(1) + label / 2) / 1.5}
    )
    x = col("x")
    distributions = {
        "even": x,
        "near 0": x * 1e-200,
        "near 1": 1 - (1 - x) * 1e-12,
        "narrow": 0.3 + x * 1e-9,
    }
    scored_df = df.withColumns(distributions).unpivot(
        "label", list(distributions), "run", "score"
    )
    exact_df = binary_metrics(scored_df, ["run"]).select(
        "run", "n", "roc_auc", "pr_auc"
    )
    assert_same_rows(approximate_auc(scored_df, ["run"]), exact_df, tolerance=0.01)
