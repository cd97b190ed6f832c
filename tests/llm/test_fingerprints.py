"""Test one-permutation MinHash steps against their definitions and estimates against exact Jaccard."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from mailsift.functions.common import bind_once
from mailsift.llm.fingerprints import OnePermutationMinHash, fingerprint_to_hex
from mailsift.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_sorted,
    documents,
    plain_shingles,
)
from tests.support import get_physical_plan


def test_each_bin_keeps_its_minimum_hash(spark):
    minhash = OnePermutationMinHash(n_bins=16)
    texts = [" ".join(VOCABULARY[:n]) for n in (2, 20, 99)]
    columns = minhash.shingle_hashes("text"), minhash.bin_minima("text")
    df = documents(spark, texts).select(*columns)
    for text, (hashes, minima) in zip(texts, df.collect(), strict=True):
        assert len(set(hashes)) == len(plain_shingles(text))
        bins = [
            [value for value in hashes if value >> 60 == bin_id]
            for bin_id in range(-8, 8)
        ]
        assert minima == [min(values, default=None) for values in bins]


def test_densification_keeps_source_bin_when_another_bin_is_emptied(spark):
    minhash = OnePermutationMinHash(n_bins=64)
    rows = [
        ([b if b in filled else None for b in range(64)],)
        for filled in ({3}, {40}, {3, 40})
    ]
    minima_df = create_local_df(spark, rows, "minima array<bigint>")
    densified = minima_df.select(bind_once(col("minima"), minhash.densified)).collect()
    first, second, both = (np.array(row[0]) for row in densified)
    assert ((both == first) ^ (both == second)).all() and 20 < (
        both == first
    ).sum() < 44


@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits):
    rng = random.Random(0)
    pairs = []
    minhash = OnePermutationMinHash(bits=bits)
    for n_words in [8, 40, 900] * 40:
        words = rng.sample(VOCABULARY, 2 * n_words)
        shift = rng.randint(1, n_words // 4)
        pairs.append(
            (" ".join(words[:n_words]), " ".join(words[shift : shift + n_words]))
        )
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    estimates = (
        create_local_df(spark, pairs, "a string, b string").select(similarity).collect()
    )
    shingle_sets = [(plain_shingles(a), plain_shingles(b)) for a, b in pairs]
    errors = np.ravel(estimates) - [len(a & b) / len(a | b) for a, b in shingle_sets]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.06


def test_edge_case_fingerprints_match_only_when_words_match(spark):
    fingerprint_col = fingerprint_to_hex(
        OnePermutationMinHash().fingerprint("text")
    ).alias("fingerprint")
    df = documents(spark, EDGE_CASE_TEXTS).select("doc_id", fingerprint_col)
    fingerprints = [row.fingerprint for row in collect_sorted(df)]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        11,
    ]
    assert set(map(len, fingerprints)) == {256} and "Python" not in get_physical_plan(
        df
    )
    assert documents(spark, []).select(fingerprint_col).isEmpty()
