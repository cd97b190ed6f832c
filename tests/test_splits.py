"""Tests for seeded splits, nested samples and the distributed ranking they rely on."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, row_number, when

from mailsift.functions.common import deterministic_random
from mailsift.operators.ordering import with_random_positions
from mailsift.operators.splits import SplitConfig, assign_splits, assign_nested_samples
from mailsift.plans import datasets
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def messages(spark):
    """Return messages with one stratum of each size from 1 to 40."""
    sizes = range(1, 41)
    rows = [
        (100 * size + n, f"source {size}", size % 2)
        for size in sizes
        for n in range(size)
    ]
    return spark.createDataFrame(
        rows, "msg_no bigint, source_dataset string, label int"
    )


def test_random_positions_match_window_row_number(spark):
    df = spark.range(3000).withColumn(
        "group", when(col("id") % 7 > 0, col("id") % 7 % 2)
    )
    sort_key = deterministic_random("test", 1, "id")
    window = Window.partitionBy("group")
    expected_df = df.select(
        "group",
        "id",
        row_number().over(window.orderBy(sort_key)).alias("position"),
        count("*").over(window).alias("position_total"),
    )
    assert_same_rows(
        with_random_positions(df, ["group"], ["id"], sort_key), expected_df
    )


@pytest.mark.parametrize(
    ("val_pct", "test_pct"), [(10, 20), (35, 15), (0, 0), (50, 50), (0, 100)]
)
def test_split_sizes_round_half_up_in_every_stratum(messages, val_pct, test_pct):
    split_df = assign_splits(
        messages, ["msg_no"], SplitConfig(val_pct / 100, test_pct / 100)
    )
    split_counts = Counter(
        (row.source_dataset, row.split) for row in split_df.collect()
    )
    for size in range(1, 41):
        n_test = (size * test_pct + 50) // 100
        n_val = min((size * val_pct + 50) // 100, size - n_test)
        actual = [
            split_counts[f"source {size}", name] for name in ("test", "val", "train")
        ]
        assert actual == [n_test, n_val, size - n_test - n_val]


def test_assignments_depend_on_seed_not_row_order_or_partitioning(messages):
    shuffled_df = messages.orderBy(desc("msg_no")).repartition(13)
    split_df = assign_splits(messages, ["msg_no"])
    assert_same_rows(assign_splits(shuffled_df, ["msg_no"]), split_df)
    assert_same_rows(
        assign_nested_samples(shuffled_df, ["msg_no"]),
        assign_nested_samples(messages, ["msg_no"]),
    )
    assert (
        assign_splits(messages, ["msg_no"], SplitConfig(seed=7))
        .subtract(split_df)
        .count()
        > 100
    )


def test_split_is_unchanged_when_strata_exceed_broadcast_limit(messages, request):
    expected_df = assign_splits(messages, ["msg_no"])
    request.getfixturevalue("nothing_fits_broadcast")
    assert_same_rows(assign_splits(messages, ["msg_no"]), expected_df)


def test_split_config_rejects_fractions_summing_above_one():
    with pytest.raises(ValueError):
        SplitConfig(0.6, 0.5)


def test_stratified_split_reassigns_corpus_splits(spark, any_dir):
    split_df = datasets.stratified_split(spark, any_dir)
    corpus_rows = run_sql(any_dir, "SELECT msg_no, source_dataset, label FROM corpus")
    assert_same_rows(split_df.drop("split"), corpus_rows)
    rows = split_df.collect()
    assert all((row.split is None) == (row.label not in (0, 1)) for row in rows)
    split_counts = Counter(row[1:] for row in rows)
    for stratum, n in Counter(row[1:3] for row in rows if row.split).items():
        assert split_counts[*stratum, "test"] == (2 * n + 5) // 10
        assert split_counts[*stratum, "val"] == (n + 5) // 10


def test_learning_curve_samples_are_nested_and_stratified_by_label(spark, any_dir):
    samples_df = datasets.learning_curve_samples(spark, any_dir)
    sql = "SELECT msg_no, label FROM corpus WHERE split = 'train' AND label IN (0, 1)"
    assert_same_rows(samples_df.drop("percent"), run_sql(any_dir, sql))
    rows = samples_df.collect()
    for label, n in Counter(row.label for row in rows).items():
        for percent in (10, 25, 50, 100):
            sample_size = sum(
                row.label == label and row.percent <= percent for row in rows
            )
            assert sample_size == math.ceil(n * percent / 100)
