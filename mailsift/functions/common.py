"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often it is referenced.

    Spark inlines a column expression at every reference and re-evaluates it per element inside
    array functions. That is very expensive for chained transformations on long texts.
    """
    return transform(array(value), func)[0]


def replace_matches(
    text: Column, pattern: str, replacement: str, prefilters: Sequence[str]
) -> Column:
    """Apply `regexp_replace` only to texts containing one of the `prefilters` substrings.

    Every match must contain one of them. A byte search is several times cheaper than the regex.
    """

    def replace(value: Column) -> Column:
        may_match = reduce(operator.or_, map(value.contains, prefilters))
        return when(may_match, regexp_replace(value, pattern, replacement)).otherwise(
            value
        )

    return bind_once(text, replace)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def digest(*texts: Column | str) -> Column:
    """Hash a tuple of texts into a 32-byte shuffle key, treating null as empty.

    Every text except the last is length-prefixed, so ('ab', 'c') differs from ('a', 'bc').
    Senders control the texts, so SHA-256 is used for collision resistance.
    """
    *leading, last = [null_to_empty(text) for text in texts]
    prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in leading
    ]
    return unhex(sha2(concat(*prefixed, last), 256))


def deterministic_random(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit value determined only by the salt, seed and key columns.

    Unlike `rand`, it is stable across task retries and independent of input partitioning and order.
    """
    return xxhash64(lit(f"{salt}/{seed}"), *key_cols)
