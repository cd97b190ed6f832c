"""The leaderboard: one row of metrics per model and run."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    max_by,
    nanvl,
    struct,
    transform,
    try_element_at,
    when,
)

from mailsift.operators.joins import lookup_join
from mailsift.operators.ordering import with_descending_totals, estimate_quantile_edges
from mailsift.runtime import materialize
from mailsift.sources.schemas import LEADERBOARD_LOG, METRICS

BOARD_KEY = ("model", "run_id")
BOARD_SCHEMA = ", ".join(
    [
        *[f"{name} string" for name in BOARD_KEY],
        *[f"{name} double" for name in METRICS],
        "entry_no bigint",
        f"extras {LEADERBOARD_LOG.columns['extras']}",
    ]
)


def parse_submissions(log: DataFrame) -> DataFrame:
    """Convert submissions to leaderboard rows. Missing or NaN metrics become null."""
    metric_cols = [
        nanvl(col("metrics")[name], lit(None)).alias(name) for name in METRICS
    ]
    return log.select(*BOARD_KEY, *metric_cols, "entry_no", "extras")


def merge_entries(board: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert entries, keeping the row with the highest `entry_no` per key.

    Ties keep the existing row, so entries can arrive late, duplicated or in arbitrary batches.
    """
    existing = board.withColumn("stored", lit(True))
    return _get_latest_per_key(
        existing.unionByName(entries.withColumn("stored", lit(False))), "stored"
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each model and run."""
    return _get_latest_per_key(entries)


def _get_latest_per_key(df: DataFrame, *tie_breakers: str) -> DataFrame:
    latest = max_by(
        struct(*METRICS, "entry_no", "extras"), struct("entry_no", *tie_breakers)
    )
    return df.groupBy(*BOARD_KEY).agg(latest.alias("row")).select(*BOARD_KEY, "row.*")


def merge_results(board: DataFrame, results: DataFrame) -> DataFrame:
    """Upsert computed results, one per key; `outcome` marks each row as kept, added or replaced.

    A replaced row keeps its `entry_no`, so replaying old submissions cannot restore stale
    metrics, while newer submissions still take precedence.
    """
    null_extras = lit(None).cast(LEADERBOARD_LOG.columns["extras"]).alias("extras")
    new_row = struct(*METRICS, "extras" if "extras" in results.columns else null_extras)
    existing = board.select(
        *BOARD_KEY, "entry_no", struct(*METRICS, "extras").alias("old")
    )
    joined = existing.join(
        results.select(*BOARD_KEY, new_row.alias("new")), list(BOARD_KEY), "full"
    )
    merged_row = coalesce("new", "old")
    outcome = when(col("new").isNull(), "kept").when(col("old").isNull(), "added")
    return joined.select(
        *BOARD_KEY,
        *[merged_row[name].alias(name) for name in METRICS],
        "entry_no",
        merged_row["extras"].alias("extras"),
        outcome.otherwise("replaced").alias("outcome"),
    )


def with_extra_columns(board: DataFrame) -> DataFrame:
    """Flatten the leaderboard to model, run_id, the six metrics and one column per extra metric.

    Extra metrics whose names collide with another column (case-insensitive) get an 'extra_' prefix.
    """
    names = board.select(explode("extras.metric").alias("name")).dropna().distinct()
    extras = sorted(row.name for row in names.collect())
    col_names = {name: name for name in (*BOARD_KEY, *METRICS)}
    for col_name in extras:
        while not col_name or col_name.lower() in col_names:
            col_name = f"extra_{col_name}"
        col_names[col_name.lower()] = col_name
    # Compute all values in one array, since an expression per metric would take minutes to plan.
    values = transform(
        from_json(lit(json.dumps(extras)), "array<string>"), _get_extra_metric
    )
    extra_exprs = [f"amounts[{i}]" for i in range(len(extras))]
    flattened = board.withColumn("amounts", values).selectExpr(
        *BOARD_KEY, *METRICS, *extra_exprs
    )
    return flattened.toDF(*col_names.values())


def _get_extra_metric(name: Column) -> Column:
    matches = F.filter("extras", lambda extra: extra["metric"] == name)
    return try_element_at(matches, lit(-1))["amount"]


def rank_by_f1(board: DataFrame) -> DataFrame:
    """Add `overall_rank` and `model_rank`. Ties share a rank; both are null when F1 is null.

    Ranks distinct F1 values rather than rows, to avoid skew from a model with many runs or a
    large number of ties.
    """
    entries = materialize(board)
    with_f1 = entries.filter(col("f1").isNotNull())
    # A null `league` represents the overall ranking across all models.
    scoped = with_f1.select(explode(array("model", lit(None))).alias("league"), "f1")
    f1_counts = scoped.groupBy("league", "f1").agg(count("*").alias("n"))
    edges = estimate_quantile_edges(with_f1, "f1")
    totals = with_descending_totals(
        f1_counts, ["league"], "f1", {"at_least": col("n")}, edges
    )
    ranks = materialize(
        totals.select("league", "f1", (col("at_least") - col("n") + 1).alias("rank"))
    )
    overall_ranks = (
        ranks.filter(col("league").isNull()).drop("league").toDF("f1", "overall_rank")
    )
    model_ranks = ranks.filter(col("league").isNotNull()).toDF(
        "model", "f1", "model_rank"
    )
    ranked = lookup_join(entries, overall_ranks, ["f1"], "left")
    ranked = lookup_join(ranked, model_ranks, ["model", "f1"], "left")
    return ranked.select(*board.columns, "overall_rank", "model_rank")
