"""Exact deduplication by subject and cleaned body.

Duplicates are removed by aggregation rather than window ranking, so partial aggregation reduces
a mass mailing to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    size,
    struct,
)

from mailsift.functions.common import digest
from mailsift.functions.labels import class_counts
from mailsift.functions.text import NUMBER
from mailsift.operators.joins import fill_missing_keys
from mailsift.sources.feeds import MESSAGE_KEY, SOURCES


def content_key() -> Column:
    """Hash the subject and cleaned body into a deduplication key, treating null as empty."""
    return digest("subject", "body_clean")


def dedup_priority(columns: Sequence[str], sources: Sequence[str] = SOURCES) -> Column:
    """Return a sort key for duplicates: labelled first, then e-mails, then by source and row.

    Messages without `source_type` are not e-mails. If `row_no` is absent, `id` breaks ties.
    """
    source_type = col("source_type") if "source_type" in columns else lit(None)
    source_rank = -array_position(lit(list(reversed(sources))), col("source_dataset"))
    return struct(
        col("label").isNull().alias("unlabelled"),
        (~source_type.eqNullSafe("email")).alias("not_email"),
        source_rank.alias("source_rank"),
        "source_dataset",
        "row_no" if "row_no" in columns else "id",
    )


def deduplicate(messages: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Keep the highest-priority row per `content_key` and add the group size as `n_copies`."""
    canonical = min_by(
        struct(*messages.columns), dedup_priority(messages.columns, sources)
    )
    groups = messages.groupBy(content_key()).agg(
        canonical.alias("kept"), count("*").alias("n_copies")
    )
    return groups.select("kept.*", "n_copies")


def compute_fingerprints(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Project cleaned messages to the metadata and content hash used by duplicate reports."""
    return messages.select(
        *MESSAGE_KEY,
        "source_type",
        "label",
        content_key().alias("content_key"),
        *extra_cols,
    )


def find_duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """Summarize duplicate groups in `compute_fingerprints` output, keyed by the retained row."""
    groups = fingerprints.groupBy("content_key").agg(
        min_by(struct(*MESSAGE_KEY), dedup_priority(fingerprints.columns)).alias(
            "kept"
        ),
        count("*").alias("n_copies"),
        size(collect_set("source_dataset")).alias("n_sources"),
        *class_counts(),
        count_if(col("label").isNull()).alias("n_unlabelled"),
    )
    return groups.filter(col("n_copies") > 1).select(
        "kept.*",
        *groups.columns[2:],
        ((col("n_phishing") > 0) & (col("n_legitimate") > 0)).alias("label_conflict"),
    )


def _candidate_key_columns() -> dict[str, Column]:
    return {
        "id": digest("id"),
        "body": digest("body"),
        "body_clean": digest("body_clean"),
        "subject_body": content_key(),
        "subject_body_masked": digest("subject", NUMBER.replace(col("body_clean"))),
    }


def compute_candidate_keys(messages: DataFrame) -> DataFrame:
    """Return the label and all candidate deduplication keys for each cleaned message."""
    keys = [key.alias(name) for name, key in _candidate_key_columns().items()]
    return messages.select("row_no", "label", *keys)


def compare_dedup_keys(candidate_keys: DataFrame) -> DataFrame:
    """Count the groups and label conflicts for each key in `compute_candidate_keys` output."""
    names = list(_candidate_key_columns())
    groups = (
        candidate_keys.unpivot("label", names, "key_name", "key")
        .groupBy("key_name", "key")
        .agg(count("*").alias("n"), (F.min("label") < F.max("label")).alias("mixed"))
    )
    report = groups.groupBy("key_name").agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_groups"),
        F.max("n").alias("largest_group"),
        count_if("mixed").alias("n_conflicts"),
    )
    return fill_missing_keys(
        report, [[name] for name in names], "key_name string", report.columns[1:]
    )
