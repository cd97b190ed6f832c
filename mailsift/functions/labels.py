"""Binary labels: 1 is phishing, 0 is legitimate and null is unknown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from mailsift.functions.text import lower_case, trim_whitespace

PHISHING = "phishing"
LEGITIMATE = "legitimate"


def binary_label(raw: Column) -> Column:
    """Map a text or numeric source label to 1 or 0; unrecognized values become null."""
    normalized = lower_case(trim_whitespace(raw.cast("string")))
    label_map = map_from_arrays(
        lit([PHISHING, "1", LEGITIMATE, "0"]), lit([1, 1, 0, 0])
    )
    return try_element_at(label_map, normalized)


def is_binary_label(label_col: str = "label") -> Column:
    """Check whether the label is 0 or 1. A null label yields null, as in any comparison."""
    return col(label_col).isin(0, 1)


def class_name(label: Column) -> Column:
    """Map a label to the class name used in reports."""
    return (
        when(label == 1, PHISHING).when(label == 0, LEGITIMATE).otherwise("unlabelled")
    )


def class_counts() -> list[Column]:
    """Return the `n_phishing` and `n_legitimate` aggregates over the `label` column."""
    return [
        count_if(col("label") == 1).alias("n_phishing"),
        count_if(col("label") == 0).alias("n_legitimate"),
    ]
