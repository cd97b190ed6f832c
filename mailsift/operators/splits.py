"""Seeded splits and samples with exact sizes, independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    least,
    lit,
    row_number,
    struct,
    when,
)

from mailsift.functions.common import deterministic_random
from mailsift.functions.labels import is_binary_label
from mailsift.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from mailsift.operators.ordering import with_random_positions
from mailsift.runtime import materialize
from mailsift.sources.feeds import MESSAGE_KEY, Feed

DEFAULT_SEED = 42
LEARNING_CURVE_PERCENTS = (10, 25, 50, 100)


@dataclass(frozen=True)
class SplitConfig:
    """Validation and test fractions per stratum, and the random seed for the split."""

    val_size: float = 0.1
    test_size: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.val_size, self.test_size) < 0 or self.val_size + self.test_size > 1:
            raise ValueError(
                f"Invalid split fractions {self.val_size} and {self.test_size}."
            )


DEFAULT_SPLITTING = SplitConfig()


def get_labelled_split(messages: DataFrame, split: str) -> DataFrame:
    """Return the messages in `split` that have a valid binary label."""
    return messages.filter((col("split") == split) & is_binary_label())


def assign_splits(
    messages: DataFrame,
    key_cols: Sequence[str],
    config: SplitConfig = DEFAULT_SPLITTING,
) -> DataFrame:
    """Assign `split`, stratified by label and source; rows without a valid label get null.

    Test and validation get their fraction of each stratum, rounded half up; train gets the rest.
    """

    def get_split_size(fraction: float) -> Column:
        return F.round(col("stratum_size") * lit(Decimal(str(fraction)))).cast("long")

    n_test = get_split_size(config.test_size)
    quotas = {"test": n_test, "val": n_test + get_split_size(config.val_size)}
    random_value = deterministic_random("split", config.seed, *key_cols)
    tiered = _assign_tiers(
        messages, ["label", "source_dataset"], key_cols, random_value, quotas
    )
    split = when(is_binary_label(), coalesce("tier", lit("train")))
    return tiered.withColumn("split", split).drop("tier")


def assign_nested_samples(
    messages: DataFrame,
    key_cols: Sequence[str],
    percents: Sequence[int] = LEARNING_CURVE_PERCENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `percent`, identifying the smallest nested sample that contains the message.

    Sample p contains p percent of each label's messages, rounded up.
    """
    quotas = {
        p: ceil(col("stratum_size") * lit(Decimal(p) / 100)) for p in sorted(percents)
    }
    random_value = deterministic_random("learning curve", seed, *key_cols)
    return _assign_tiers(
        messages, ["label"], key_cols, random_value, quotas
    ).withColumnRenamed("tier", "percent")


def with_draw_numbers(sample: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add `draw_no`, each message's rank within its source in the `sample_feed` sampling order."""
    sample_window = Window.partitionBy("source_dataset").orderBy(*_sample_order(seed))
    return sample.withColumn("draw_no", row_number().over(sample_window))


def sample_feed(
    feed: Feed, messages: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` messages from a feed, deduplicating so redeliveries do not bias the sample.

    Each task's top `size` keys are merged into a global top-k, then a semi join fetches the rows.
    """
    sampled_keys = (
        feed.once(messages.select(*MESSAGE_KEY))
        .orderBy(*_sample_order(seed))
        .limit(size)
    )
    join_keys = sampled_keys.select("row_no")
    join_keys = broadcast(join_keys) if size <= MAX_BROADCAST_ROWS else join_keys
    return feed.once(messages.join(join_keys, "row_no", "semi")).select(
        *messages.columns
    )


def _sample_order(seed: int) -> list[Column | str]:
    return [deterministic_random("sample", seed, *MESSAGE_KEY), "row_no"]


def _assign_tiers(
    df: DataFrame,
    strata_cols: Sequence[str],
    key_cols: Sequence[str],
    random_value: Column,
    quotas: Mapping[str | int, Column],
) -> DataFrame:
    """Add `tier`: the first of the cumulative `quotas` that covers the row's random rank.

    Quotas are expressions over `stratum_size`. Only keys are ranked, to find the cutoff sort key
    for each quota. Full rows are then compared with those few cutoffs and are never shuffled.
    """
    with_sort_keys = df.withColumns(
        {
            "_stratum": struct(*strata_cols),
            "_lot": struct(random_value.alias("draw"), *key_cols),
        }
    )
    ranked = with_random_positions(
        with_sort_keys.select("_stratum", *key_cols),
        ["_stratum"],
        key_cols,
        random_value,
    ).select(
        "_stratum",
        struct(random_value.alias("draw"), *key_cols).alias("_lot"),
        "position",
        col("position_total").alias("stratum_size"),
    )
    cutoff_ranks = [least(quota, "stratum_size") for quota in quotas.values()]
    cutoff_keys = [
        F.max(when(col("position") == rank, col("_lot"))) for rank in cutoff_ranks
    ]
    cutoffs = (
        ranked.filter(col("position").isin(cutoff_ranks))
        .groupBy("_stratum")
        .agg(array(*cutoff_keys).alias("_cuts"))
    )
    tier_cases = [
        when(col("_lot") <= col("_cuts")[i], tier) for i, tier in enumerate(quotas)
    ]
    with_cutoffs = lookup_join(
        with_sort_keys, materialize(cutoffs), ["_stratum"], "left"
    )
    return with_cutoffs.select(*df.columns, coalesce(*tier_cases).alias("tier"))
