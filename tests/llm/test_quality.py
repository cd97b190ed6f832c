"""Test the factorisation machine against its definition and quality scoring on synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mailsift.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from mailsift.llm.quality import fit_quality_model, score_quality
from mailsift.llm.quality_features import compute_text_statistics
from mailsift.llm.words import ALPHANUMERIC, split_words
from mailsift.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, VOCABULARY, collect_sorted, documents

LABELS_SCHEMA = "doc_id bigint, quality int"
ROWS = SparseRows(
    np.array([0, 2, 3, 1, 2]), np.array([1, -2, 0.5, 3, 1]), np.array([0, 3, 3, 5])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (4, 4))


def machine(parameters):
    return FactorisationMachine(0.3, parameters[0], parameters[1:])


def test_linear_time_margin_matches_pairwise_sum():
    expected = []
    for start, end in zip(ROWS.bounds, ROWS.bounds[1:]):
        terms = [
            PARAMETERS[:, ROWS.features[i]] * ROWS.values[i] for i in range(start, end)
        ]
        interaction_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        expected.append(0.3 + sum(term[0] for term in terms) + interaction_sum)
    assert machine(PARAMETERS).margins(ROWS)[0] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    labels = np.array([1, 0, 0])

    def compute_loss(delta):
        margins, _ = machine(PARAMETERS + delta.reshape(4, 4)).margins(ROWS)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    expected = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(16)
    ]
    assert machine(PARAMETERS).gradients(ROWS, labels)[2].ravel() == pytest.approx(
        expected, abs=1e-6
    )


def test_feature_interactions_fit_non_linearly_separable_labels():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    assert TrainingConfig().fit(rows, labels, 4).probabilities(rows) == pytest.approx(
        labels, abs=0.1
    )


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(
        split_words(pa.array(["Go go 42!\nGo go 42!", ""]), ALPHANUMERIC)
    )
    expected = {
        "capitals": 2 / 19,
        "digits": 4 / 19,
        "spaces": 5 / 19,
        "symbols": 2 / 19,
        "repeated_words": 4 / 6,
        "top_word": 3 / 6,
        "repeated_triples": 1 / 4,
        "repeated_lines": 1 / 2,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())


def test_model_learns_text_and_metadata_from_bounded_sample_and_scores_edge_cases(
    spark,
):
    rng = random.Random(3)
    texts = [
        ("!!! " if n % 3 == 0 else " ").join(rng.sample(VOCABULARY, 30))
        for n in range(300)
    ]
    site_expr = "if(doc_id < 300, doc_id % 5, NULL) AS site"
    df = documents(spark, texts + EDGE_CASE_TEXTS).selectExpr(
        "*", site_expr, "'' AS score"
    )
    true_labels = [int(n % 3 > 0 and n % 5 > 0) for n in range(300)]
    labels_df = create_local_df(
        spark,
        [*enumerate(true_labels[:200]), (0, 1), (300, None), (None, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(
        df.union(df), labels_df, ["site"], max_documents=180, max_cells=8000
    )
    scores = [row.score for row in collect_sorted(score_quality(df, model))]
    assert [score >= 0.5 for score in scores[200:300]] == true_labels[200:]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[300] == scores[301] and scores[-3] == scores[-2]


def test_empty_tables(spark):
    empty_model = fit_quality_model(
        documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA), metadata=[]
    )
    assert score_quality(documents(spark, []), empty_model).isEmpty()
    assert score_quality(documents(spark, [None]), empty_model).first().score == 0.5
