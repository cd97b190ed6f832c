"""Join helpers that handle large lookup tables and skewed keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from mailsift.functions.common import digest, total, temp_column_name
from mailsift.operators.ordering import estimate_quantile_edges
from mailsift.runtime import create_local_df, materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

_SALTS_PER_QUANTILE = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is within the broadcast row and byte limits.

    Both are measured directly because file sizes are unreliable for filtered or compressed data.
    """
    numeric_cols = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    other_cols = [
        col(name).cast("string") for name in table.columns if name not in numeric_cols
    ]
    n_rows, *sizes = table.agg(
        count("*"), *[total(octet_length(c)) for c in other_cols]
    ).first()
    n_bytes = 8 * len(numeric_cols) * n_rows + sum(sizes)
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    `how` is 'inner', 'left', 'semi' or 'anti'. Both sides may be read more than once, so
    materialize inputs that are expensive to compute.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(on), how)
    return salted_join(df, table, on, how)


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys in `df` to avoid skew.

    A key is hot if it spans several quantiles of the key hashes, and gets a proportional number
    of salts. Only rows with hot keys are replicated in `table`.
    """
    key_hash = F.hash(*on)
    edge_counts = Counter(
        estimate_quantile_edges(df.select(key_hash.alias("key")), "key")
    )
    hot_keys = {
        int(value): n * _SALTS_PER_QUANTILE for value, n in edge_counts.items() if n > 1
    }
    if not hot_keys:
        return df.join(table, list(on), how)
    salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    n_salts = coalesce(try_element_at(salt_counts, key_hash), lit(1))
    salt_col = temp_column_name("salt")
    # Salt by position to spread identical rows too. Sorting keeps task retries deterministic.
    row_hash = when(n_salts > 1, xxhash64(to_json(struct("*"))))
    ordered = df.withColumn(salt_col, row_hash).sortWithinPartitions(salt_col)
    salted = ordered.withColumn(
        salt_col, pmod(F.hash(monotonically_increasing_id()), n_salts)
    )
    replicated = table.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def fill_missing_keys(
    report: DataFrame, keys: Sequence[Sequence], schema: str, fill_cols: Sequence[str]
) -> DataFrame:
    """Return exactly one report row per listed key, filling missing `fill_cols` values with 0."""
    expected_keys = create_local_df(report.sparkSession, keys, schema)
    return expected_keys.join(report, expected_keys.columns, "left").fillna(
        0, list(fill_cols)
    )


def map_distinct_values(
    df: DataFrame, column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the distinct values of a string array `column` and join the result back.

    `transform` maps rows of (`value_key`, `column`) to at most one row per `value_key`.
    """
    keyed = df.withColumn("value_key", digest(to_json(column)))
    derived = transform(keyed.select("value_key", column).dropDuplicates(["value_key"]))
    return salted_join(keyed, materialize(derived), ["value_key"], "left").drop(
        "value_key"
    )
