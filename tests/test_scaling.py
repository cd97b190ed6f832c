"""Tests for query plan scalability: pushdown, minimal shuffles and balanced partitions."""

import re

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from mailsift.operators.cleaning import clean_messages
from mailsift.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, lookup_join
from mailsift.operators.metrics import compute_operating_points
from mailsift.operators.splits import assign_splits, sample_feed
from mailsift.plans.catalog import QUERIES
from mailsift.sources.feeds import MAIL
from mailsift.sources.schemas import CORPUS, CORPUS_KEY, MAIL_FEED
from mailsift.sources.tables import load
from tests.support import (
    assert_same_rows,
    default_settings,
    get_physical_plan,
    read_table_rows,
    write_tables,
)

SHUFFLE_PATTERN = re.compile(r"(?<!Broadcast)Exchange")


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(df.sparkSession, no_coalesce_conf):
        partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "build_prompts",
        "export_rejections",
        "hashing_features",
        "mask_placeholders",
        "normalize_text",
        "score_outputs",
        "term_counts",
        "tfidf_apply_saved",
        "tfidf_transform",
        "tokenize_words",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert not SHUFFLE_PATTERN.search(plan) and "Python" not in plan


def test_length_filter_does_not_duplicate_cleaning_expression(spark, small_dir):
    assert (
        get_physical_plan(clean_messages(load(spark, small_dir, MAIL_FEED))).count(
            "<url>"
        )
        == 1
    )


def test_assign_splits_does_not_shuffle_message_text(spark, small_dir):
    dataset = assign_splits(load(spark, small_dir, CORPUS), CORPUS_KEY)
    assert not SHUFFLE_PATTERN.search(get_physical_plan(dataset))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    matrix = QUERIES["confusion_matrix"](spark, small_dir)
    assert "PushedFilters: [In(label" in get_physical_plan(matrix)
    for name in (
        "class_balance",
        "label_mapping_audit",
        "split_balance",
        "chat_model_metrics",
    ):
        assert "body" not in get_physical_plan(QUERIES[name](spark, small_dir))


def test_extra_attempts_are_dropped_before_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["parse_replies"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_table_with_few_wide_rows_is_not_broadcast(spark):
    df = spark.range(100).withColumn(
        "text", repeat(lit("x"), MAX_BROADCAST_BYTES // 99)
    )
    assert fits_broadcast(df.filter("id < 50")) and not fits_broadcast(df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_distributes_skewed_key_across_partitions(
    spark, nothing_fits_broadcast, how
):
    join_key = when(col("id") % 3 == 0, 8).when(col("id") % 3 == 1, col("id"))
    df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(0, 6000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )
    assert get_max_partition_fraction(lookup_join(df, lookup_df, ["key"], how)) < 0.2


def test_single_run_with_clustered_scores_is_ranked_in_parallel(
    spark, nothing_fits_broadcast
):
    score = 0.5 + col("id") * 1e-13
    scored_df = spark.range(20_000).select(
        (col("id") % 2).alias("label"), score.alias("score")
    )
    assert get_max_partition_fraction(compute_operating_points(scored_df, [])) < 0.3


def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, nothing_fits_broadcast
):
    df = spark.range(0, 6000, numPartitions=1).selectExpr("if(id < 3000, 0, id) AS key")
    lookup_df = spark.range(6000).toDF("key")
    assert (
        get_max_partition_fraction(lookup_join(df, lookup_df, ["key"], "inner")) < 0.2
    )


def test_sampling_uses_top_k_without_shuffle(workspace, small_dir):
    plan = get_physical_plan(
        sample_feed(MAIL, MAIL.delivered(workspace, small_dir), 10)
    )
    assert "TakeOrderedAndProject" in plan and not SHUFFLE_PATTERN.search(plan)


@pytest.mark.parametrize(
    "name", ["linear_score", "evaluate_saved_models", "misleading_terms"]
)
def test_job_count_does_not_grow_with_number_of_saved_models(
    spark, small_dir, tmp_path, name
):
    def count_jobs(n_models):
        models = [{"model": f"m{n}", "intercept": 0.1} for n in range(n_models)]
        terms = [
            model | {"term": "the", "idf": 1.0, "weight": -1.0} for model in models
        ]
        tables = {"corpus": read_table_rows(small_dir, "corpus"), "saved_terms": terms}
        input_dir = write_tables(
            tmp_path / str(n_models), saved_models=models, **tables
        )
        spark.sparkContext.setJobGroup(input_dir, name)
        QUERIES[name](spark, input_dir).write.format("noop").mode("append").save()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(input_dir))

    # Adaptive query execution may add or skip a job, depending on which stage finishes first.
    assert count_jobs(200) <= count_jobs(3) + 2
