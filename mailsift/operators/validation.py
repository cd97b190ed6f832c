"""Validate a processed dataset against the data quality rules for message records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    length,
    when,
)

from mailsift.functions.common import digest
from mailsift.functions.labels import is_binary_label
from mailsift.operators.cleaning import MAX_BODY_LENGTH
from mailsift.operators.dedup import content_key
from mailsift.operators.joins import fill_missing_keys, lookup_join
from mailsift.runtime import materialize
from mailsift.sources.feeds import SOURCES
from mailsift.sources.schemas import SOURCE_TYPES, SPLITS


def _row_rules(sources: Sequence[str] = SOURCES) -> dict[str, Column]:
    """Return the row-level predicates by rule name. A null result counts as a violation."""
    return {
        "source_dataset": col("source_dataset").isin(*sources),
        "source_type": col("source_type").isin(*SOURCE_TYPES),
        "body_is_html": col("body_is_html").isNotNull(),
        "body_clean": length("body_clean") <= MAX_BODY_LENGTH,
        "label": is_binary_label(),
        "split": col("split").isNull() | col("split").isin(*SPLITS),
    }


def _uniqueness_rules() -> dict[str, Column]:
    """Return the expressions that must be unique across rows, by rule name."""
    return {"id": digest("id"), "duplicate": content_key()}


def violations(
    messages: DataFrame, key_cols: Sequence[str], sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Return one row per message and violated `rule`. Message text is scanned only once."""
    row_rules = _row_rules(sources)
    uniqueness_rules = _uniqueness_rules()
    failed_rules = [
        when(~predicate.eqNullSafe(True), name) for name, predicate in row_rules.items()
    ]
    check_results = materialize(
        messages.select(
            *key_cols,
            array_compact(array(*failed_rules)).alias("broken"),
            *[value.alias(name) for name, value in uniqueness_rules.items()],
        )
    )
    values = check_results.unpivot(
        list(key_cols), list(uniqueness_rules), "rule", "value"
    )
    duplicates = (
        values.groupBy("rule", "value").count().filter(col("count") > 1).drop("count")
    )
    uniqueness_violations = lookup_join(
        values, materialize(duplicates), ["rule", "value"], "semi"
    )
    row_violations = check_results.select(*key_cols, explode("broken").alias("rule"))
    return row_violations.unionByName(uniqueness_violations.drop("value"))


def violations_per_rule(violations_df: DataFrame) -> DataFrame:
    """Count the violations of each rule, including rules with none."""
    rules = [[name] for name in (*_row_rules(), *_uniqueness_rules())]
    counts = violations_df.groupBy("rule").agg(count("*").alias("n"))
    return fill_missing_keys(counts, rules, "rule string", ["n"])
