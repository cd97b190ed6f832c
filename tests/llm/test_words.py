"""Test vectorised word splitting against regular expressions, and batched column computation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.llm.batches import add_computed_columns, iter_slices
from mailsift.llm.shingles import JaccardSimilarity
from mailsift.llm.words import ALPHANUMERIC, split_words
from tests.llm.support import (
    ascii_lower,
    collect_sorted,
    documents,
    plain_shingles,
    plain_words,
)
from tests.support import get_physical_plan

TEXT_FRAGMENT_STRATEGY = st.sampled_from([*"aAbÉé0 \n\t.\x00😀", "x" * 7, "y" * 64])
TEXT_LIST_STRATEGY = st.lists(
    st.lists(TEXT_FRAGMENT_STRATEGY, max_size=30).map("".join), max_size=5
)


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], ALPHANUMERIC)
    actual = [
        ascii_lower(words.data[start:end].decode())
        for start, end in zip(words.start, words.end)
    ]
    assert actual == [word for text in texts for word in plain_words(text)]
    assert words.counts.tolist() == [len(plain_words(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY)
def test_shingle_hashes_preserve_set_overlap(texts):
    hashes, bounds = JaccardSimilarity().shingle_sets(pa.array(texts, pa.string()))
    hashed_shingles = [
        hashes[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ]
    expected_shingles = list(map(plain_shingles, texts))
    assert list(map(len, hashed_shingles)) == list(map(len, expected_shingles))
    assert len(set(hashes)) == len(set().union(*expected_shingles))


def test_slices_batch_by_byte_size_without_splitting_texts():
    texts = pa.array(["abc", None, "abcd", "x" * 50, "a", "b"])
    assert list(iter_slices(texts, 10)) == [slice(0, 3), slice(3, 6)]
    assert list(iter_slices(texts[:0])) == []


def test_computed_columns_replace_existing_columns_and_evaluate_once_when_filtered(
    spark,
):
    df = documents(spark, ["ab", None, "c"]).selectExpr(
        "*", "'old' AS N", "map(1, 2) AS `a.b`"
    )
    lengths_df = add_computed_columns(
        df, lambda texts: [[len(t) for t in texts.to_pylist()]], "n int", "text"
    )
    filtered_df = lengths_df.filter("n < 2")
    assert [tuple(row) for row in collect_sorted(filtered_df)] == [
        (1, None, {1: 2}, 0),
        (2, "c", {1: 2}, 1),
    ]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
