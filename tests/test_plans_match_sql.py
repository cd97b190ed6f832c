"""Tests that every query with reference SQL returns the same rows as DuckDB."""

import importlib

import pytest

from mailsift.plans.catalog import QUERIES
from tests.support import assert_same_rows, run_sql


def get_reference_sql(name):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


PLANS_WITH_LOOKUPS = [
    "chat_failure_report",
    "error_analysis",
    "leaderboard_ranking",
    "linear_score",
    "metrics_by_slice",
    "misleading_terms",
    "relabel_messages",
    "stream_score_messages",
    "subword_encode",
    "tfidf_apply_saved",
    "tfidf_transform",
    "tfidf_with_options",
    "token_id_sequences",
    "validate_corpus",
    "vocabulary_coverage",
]


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(spark, any_dir, name):
    assert_same_rows(
        QUERIES[name](spark, any_dir), run_sql(any_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", PLANS_WITH_LOOKUPS)
def test_query_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, nothing_fits_broadcast, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )
