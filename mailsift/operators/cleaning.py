"""Clean message bodies for deduplication and model input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, length, lit

from mailsift.functions.common import null_to_empty
from mailsift.functions.markup import has_markup, strip_html
from mailsift.functions.text import (
    ALL_PLACEHOLDERS,
    collapse_whitespace,
    normalize_text,
)

MAX_BODY_LENGTH = 5000


@dataclass(frozen=True)
class CleaningConfig:
    """Body cleaning options and limits on the cleaned length, in code points."""

    lower: bool = True
    strip_html: bool = True
    min_length: int = 0
    max_length: int = MAX_BODY_LENGTH
    placeholders: tuple[str, ...] = ("url", "email")

    def __post_init__(self) -> None:
        if not 0 <= self.min_length <= self.max_length:
            raise ValueError(
                f"Invalid length limits {self.min_length} to {self.max_length}."
            )
        if unknown := set(self.placeholders).difference(
            kind.name for kind in ALL_PLACEHOLDERS
        ):
            raise ValueError(f"Unknown placeholders {sorted(unknown)}.")

    def keeps(self, text: Column | str = "body_clean") -> Column:
        """Return whether the text length is within the limits (inclusive)."""
        return length(text).between(self.min_length, self.max_length)


DEFAULT_CLEANING = CleaningConfig()


def clean_bodies(
    messages: DataFrame, config: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """Add `body_clean`. When stripping HTML, also set `body_is_html` if markup is detected."""
    has_flag = "body_is_html" in messages.columns
    is_html = coalesce("body_is_html", lit(False)) if has_flag else lit(False)
    text = col("body")
    if config.strip_html:
        text, is_html = strip_html(text), is_html | has_markup(text)
    placeholders = [
        kind for kind in ALL_PLACEHOLDERS if kind.name in config.placeholders
    ]
    cleaned = normalize_text(text, config.lower, placeholders)
    # Wrap the expression in a generator to block predicate pushdown. Otherwise Spark would
    # inline it into any filter on the column and clean every body twice.
    body_clean = explode(array(cleaned)).alias("body_clean")
    return (
        messages.drop("body_clean")
        .withColumn("body_is_html", is_html)
        .select("*", body_clean)
    )


def clean_messages(
    messages: DataFrame, config: CleaningConfig = DEFAULT_CLEANING
) -> DataFrame:
    """Clean bodies and drop messages outside the length limits rather than truncating them."""
    return clean_bodies(messages, config).filter(config.keeps())


def mask_placeholders(messages: DataFrame) -> DataFrame:
    """Add `text`, the body with all placeholders applied, and a match count per placeholder."""
    masked = messages.withColumn("text", null_to_empty("body"))
    text = col("text")
    for kind in ALL_PLACEHOLDERS:
        count_and_replace = {
            f"n_{kind.name}s": kind.count(text),
            "text": kind.replace(text),
        }
        masked = masked.withColumns(count_and_replace)
    return masked.withColumn("text", collapse_whitespace(text))
