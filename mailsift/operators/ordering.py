"""Exact ranks and running totals within groups of any size.

Each window partition runs in one task, so a source with a third of all rows would cause heavy skew.
Instead, each group is range-partitioned into buckets. Windows run per bucket, and the totals of
preceding buckets are added as offsets. Bucketing affects load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, shiftright, struct

from mailsift.runtime import get_parallelism

_BUCKETS_PER_TASK = 4
_MAX_QUANTILES = 10_000
_SAMPLES_PER_BUCKET = 100


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total (`name`) and overall total (`name_total`) per group.

    `df` must have a `bucket` column that is non-decreasing in `order_by` order; it is dropped.
    """
    # A struct key makes the join null-safe and lets the window and join share one shuffle.
    keyed = df.withColumn("_cell", struct(*group_cols, "bucket")).drop(
        *group_cols, "bucket"
    )
    group_window = Window.partitionBy(*[col("_cell")[name] for name in group_cols])
    offset_window = group_window.orderBy("_cell.bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = {
        name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in measures
    }
    offsets = (
        keyed.groupBy("_cell")
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            "_cell",
            *[offset_cols[name].alias(f"_{name}") for name in measures],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = keyed.withColumns(
        {name: F.sum(measures[name]).over(window) for name in measures}
    )
    return partial_sums.join(offsets, "_cell").select(
        *[col("_cell")[name].alias(name) for name in group_cols],
        *keyed.drop("_cell").columns,
        *[(col(name) + col(f"_{name}")).alias(name) for name in measures],
        *[f"{name}_total" for name in measures],
    )


def with_descending_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Mapping[str, Column],
    edges: Sequence[float],
) -> DataFrame:
    """Apply `with_running_totals` by descending `value_col`, which must be unique per group."""
    bucketed = with_buckets(df, value_col, edges).withColumn("bucket", -col("bucket"))
    return with_running_totals(bucketed, group_cols, [desc(value_col)], measures)


def with_buckets(df: DataFrame, value_col: str, edges: Sequence[float]) -> DataFrame:
    """Add an ascending `bucket` index by splitting `value_col` at the given edges."""
    splits = sorted({-math.inf, 0.0, *map(float, edges), math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="bucket"
    ).transform(df)
    return bucketed.withColumn("bucket", col("bucket").cast("int"))


def estimate_quantile_edges(df: DataFrame, value_col: str) -> list[float]:
    """Estimate edges that give a few equal-frequency buckets per task, even for skewed values.

    Edges only affect load balancing, so a fixed-size sample is enough. A quantile sketch at this
    resolution would send megabytes from every task to a single reducer.
    """
    n_buckets = min(
        _BUCKETS_PER_TASK * get_parallelism(df.sparkSession), _MAX_QUANTILES
    )
    fraction = min(1.0, _SAMPLES_PER_BUCKET * n_buckets / max(df.count(), 1))
    sample = (
        df.select(value_col).sample(fraction, seed=0).toArrow()[value_col].to_numpy()
    )
    probabilities = np.arange(1, n_buckets) / n_buckets
    return (
        np.quantile(sample, probabilities, method="lower").tolist()
        if len(sample)
        else []
    )


def with_random_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    random_col: Column,
) -> DataFrame:
    """Number each group's rows from 1, ordered by a `deterministic_random` column.

    Ties are broken by `key_cols`. Adds `position` and the group size, `position_total`.
    """
    bits = (_BUCKETS_PER_TASK * get_parallelism(df.sparkSession)).bit_length()
    bucketed = df.withColumn("_draw", random_col).withColumn(
        "bucket", shiftright("_draw", 64 - bits)
    )
    order_by = ["_draw", *(name for name in key_cols if name not in group_cols)]
    return with_running_totals(
        bucketed, group_cols, order_by, {"position": lit(1)}
    ).drop("_draw")
