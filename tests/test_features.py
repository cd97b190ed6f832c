"""Tests for features with partly implementation-defined values, and for vocabulary limits."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import split

from mailsift.functions.terms import Analyzer
from mailsift.operators import tfidf, vocabulary
from mailsift.operators.vocabulary import FeatureConfig, fit_vocabulary
from mailsift.plans import features
from mailsift.plans.features_sql import (
    IS_TRAINING,
    TERM_COUNTS,
    TOKEN_ID_SEQUENCES,
    tfidf_ctes,
)
from mailsift.sources.schemas import CORPUS
from mailsift.sources.tables import load
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def texts(spark, *bodies):
    return spark.createDataFrame(
        list(enumerate(bodies)), "msg_no bigint, body_clean string"
    )


def test_tfidf_matches_hand_computed_values(spark):
    messages = texts(spark, "reset password", "reset reset")
    vectorizer = tfidf.Vectorizer(
        fit_vocabulary(messages, FeatureConfig(max_features=2))
    )
    unseen = texts(spark, "password reset now reset", "nothing known", None)
    rows = (
        vectorizer.transform(unseen)
        .orderBy("msg_no")
        .select(*tfidf.feature_arrays())
        .collect()
    )
    # 'password' has IDF ln(3/2) + 1 and occurs once; 'reset' has IDF 1 and occurs twice.
    assert rows[0].term_ids == [0, 1]
    assert rows[0].tfidf == pytest.approx([0.574962, 0.818180], abs=1e-6)
    assert [tuple(row) for row in rows[1:]] == [([], []), ([], [])]


@pytest.mark.parametrize("narrow_first", [False, True])
@pytest.mark.parametrize("max_features", [1, 150, 100_000])
def test_vocabulary_is_truncated_by_count_then_term(
    spark, awkward_dir, monkeypatch, max_features, narrow_first
):
    if narrow_first:
        monkeypatch.setattr(vocabulary, "_MAX_ROWS_TO_MERGE", 0)
    train_df = load(spark, awkward_dir, CORPUS).filter(IS_TRAINING)
    vocabulary_df = fit_vocabulary(train_df, FeatureConfig(max_features))
    sql = f"WITH {tfidf_ctes(max_features=max_features)} SELECT * FROM vocabulary"
    assert_same_rows(vocabulary_df, run_sql(awkward_dir, sql))


def test_feature_hashing_preserves_totals_with_few_collisions(spark, any_dir):
    counts = defaultdict(list)
    for row in run_sql(any_dir, TERM_COUNTS):
        counts[row["msg_no"]].append(row["n"])
    rows = features.hashing_features(spark, any_dir).collect()
    assert len(rows) == len(read_table_rows(any_dir, "corpus"))
    for row in rows:
        assert row.n_terms == sum(row.counts) == sum(counts[row.msg_no])
        assert row.buckets == sorted(set(row.buckets))
        assert all(0 <= bucket < tfidf.HASH_BUCKETS for bucket in row.buckets)
        assert len(row.counts) == len(row.buckets) <= len(counts[row.msg_no])
    assert sum(len(row.buckets) for row in rows) >= 0.99 * sum(
        map(len, counts.values())
    )


def test_hash_bucket_depends_only_on_term(spark):
    single_term = tfidf.with_hashed_counts(texts(spark, "invoice")).first()
    multi_term = tfidf.with_hashed_counts(
        texts(spark, "INVOICE for an invoice")
    ).first()
    assert (
        dict(zip(multi_term.buckets, multi_term.counts, strict=True))[
            single_term.buckets[0]
        ]
        == 2
    )


def test_batches_are_full_and_padded_to_longest_sequence_in_batch(spark, any_dir):
    rows = collect_rows(features.padded_batches(spark, any_dir))
    sizes = Counter(row["batch_no"] for row in rows)
    assert sizes == Counter(position // 32 for position in range(len(rows)))
    max_lengths = {
        b: max(row["n_tokens"] for row in rows if row["batch_no"] == b) for b in sizes
    }
    for row in rows:
        assert len(row["ids"]) == max_lengths[row.pop("batch_no")]
        row["ids"] += [0] * (512 - len(row["ids"]))
    sql = f"""SELECT msg_no, label, n_tokens, ids
              FROM ({TOKEN_ID_SEQUENCES}) JOIN corpus USING (msg_no) WHERE {IS_TRAINING}"""
    assert_same_rows(rows, run_sql(any_dir, sql))


def test_batch_shuffling_is_independent_of_corpus_order(spark, small_dir, tmp_path):
    reordered_dir = write_tables(
        tmp_path, corpus=read_table_rows(small_dir, "corpus")[::-1]
    )
    batches = features.padded_batches(spark, small_dir)
    assert_same_rows(features.padded_batches(spark, reordered_dir), batches)
    batch_numbers = [row.batch_no for row in batches.orderBy("msg_no").collect()]
    assert batch_numbers != sorted(batch_numbers)


def comma_separated(text):
    return split(text, ",")


def test_reloaded_vectorizer_applies_saved_options(spark, workspace):
    tokenizer = f"{__name__}:comma_separated"
    analyzer = Analyzer(tokenizer=tokenizer, stop_words=["s"], sublinear_tf=True)
    config = FeatureConfig(analyzer=analyzer, min_df=2, max_df=0.5)
    messages = texts(spark, "a,s,b,all", "all,a,b,a,a", "all,rare", "all,s")
    table = workspace.table("vocabulary")
    tfidf.save_vocabulary(table, fit_vocabulary(messages, config), config)
    cells = (
        tfidf.load_vectorizer(table)
        .cells(messages, "msg_no")
        .filter("msg_no = 1")
        .collect()
    )
    # All three vocabulary terms have equal IDF; 'a' occurs three times, so its TF is 1 + ln 3.
    expected = {"a": 0.829279, "b": 0.395156, "a b": 0.395156}
    assert {cell.term: cell.tfidf for cell in cells} == pytest.approx(
        expected, abs=1e-6
    )
