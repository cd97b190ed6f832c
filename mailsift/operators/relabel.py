"""Apply manual label corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, struct, when, xxhash64

from mailsift.functions.labels import binary_label, class_name
from mailsift.operators.joins import lookup_join
from mailsift.runtime import materialize


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest fix per id, breaking ties by highest `fix_no`; null dates rank oldest."""
    verdict = binary_label(col("verdict")).alias("verdict")
    latest_fix = F.max(struct("decided_at", "fix_no", verdict))
    latest_per_id = (
        fixes.filter(col("id").isNotNull()).groupBy("id").agg(latest_fix.alias("fix"))
    )
    return latest_per_id.select("id", "fix.fix_no", "fix.verdict")


def fixes_fingerprint(fixes: DataFrame) -> list[int | None]:
    """Return the count and checksum of the latest fixes, ignoring row order and duplicates."""
    checksum = bit_xor(xxhash64("id", "fix_no", "verdict"))
    return list(get_latest_fixes(fixes).agg(count("*"), checksum).first())


def apply_fixes(messages: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace `label` with the latest verdict for the message id; add `old_label` and `fix_no`.

    A verdict that does not map to a class, such as 'ambiguous', sets the label to null.
    """
    joined = lookup_join(messages, materialize(get_latest_fixes(fixes)), ["id"], "left")
    label = when(col("fix_no").isNull(), col("label")).otherwise(col("verdict"))
    relabelled = joined.withColumns({"old_label": col("label"), "label": label})
    return relabelled.select(*messages.columns, "old_label", "fix_no")


def summarize_fix_impact(relabelled: DataFrame) -> DataFrame:
    """Count the corrected messages in `apply_fixes` output by source, old class and new class."""
    class_cols = {
        "old_class": class_name(col("old_label")),
        "new_class": class_name(col("label")),
    }
    corrected = relabelled.filter(col("fix_no").isNotNull()).withColumns(class_cols)
    return corrected.groupBy("source_dataset", *class_cols).agg(count("*").alias("n"))
