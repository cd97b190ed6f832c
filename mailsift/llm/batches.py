"""Run vectorised Python functions over text columns in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsift.functions.common import temp_column_name
from mailsift.llm.arrays import run_bounds, run_starts

SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding at most `max_bytes` plus one text.

    Intermediate arrays are many times larger than the text, so a full Arrow batch is too large.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, end in pairwise(
        run_bounds(run_starts(end_offsets // max_bytes)).tolist()
    ):
        yield slice(start, end)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Requires the session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with exactly this schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], ddl: str
) -> DataFrame:
    """Run `mapInArrow` with a batch size limit suited to rows that contain full texts."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, ddl)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Results are unaffected.

    Several copies of each batch are held off-heap, and the default limit is 64 MB per batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def add_computed_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    ddl: str,
    text_col: Column | str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns in `ddl` by applying `func` to slices of `text_col` and `extra_cols`.

    Null texts are passed as empty strings. Only the input columns are serialised to Python.
    Existing columns are preserved unless replaced by a new column of the same name.
    """
    _limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        inputs = (texts.fill_null(""), *extra_arrays)
        results = (
            func(*(column[row_slice] for column in inputs))
            for row_slice in iter_slices(texts)
        )
        return pa.concat_arrays(
            [to_record_batch(r, schema).to_struct_array() for r in results]
        )

    result_col = arrow_udf(process_batch, StructType.fromDDL(ddl))(
        text_col, *extra_cols
    )
    temp_name = temp_column_name("result")
    # The explode blocks predicate pushdown, which could otherwise make Spark run `func` twice.
    return flatten_struct(
        df.withColumn(temp_name, explode(array(result_col))), temp_name
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)
