"""Read and write tables, inferring the format from the file extension."""

from __future__ import annotations

import math
import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from mailsift.sources.files import SharedPath, count_files
from mailsift.sources.schemas import SchemaError, TableSpec

_FORMATS = {".parquet": "parquet", ".pq": "parquet", ".csv": "csv"}

# Use standard CSV quoting and preserve every character. By default, Spark escapes with a
# backslash, trims values and drops U+0000.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_MIN_BYTES_TO_REPARTITION = 1 << 20
# Spark's minimum file split size.
_MIN_BYTES_PER_SCAN = 4 << 20


def table_format(path: str) -> str:
    """Return 'parquet' or 'csv' based on the extension, or raise `ValueError` if unsupported."""
    suffix = posixpath.splitext(path.rstrip("/"))[1]
    if suffix not in _FORMATS:
        raise ValueError(
            f"Unsupported table format in {path!r}; use one of {', '.join(_FORMATS)}."
        )
    return _FORMATS[suffix]


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table. Fail without overwriting if the path already exists."""
    file_format = table_format(path)
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema, filling missing optional columns with nulls.

    In CSV files with CRLF line endings, Spark reads a quoted CRLF as LF. Files written by
    `write_table` use LF line endings, so both are preserved inside quoted values.
    """
    if table_format(path) == "csv":
        return _read_csv(spark, path, spec)
    check_schema(spark.read.parquet(path).schema, spec)
    return spark.read.schema(spec.ddl).parquet(path)


def check_schema(actual_schema: StructType, spec: TableSpec) -> None:
    """Raise a `SchemaError` listing all missing required columns and type mismatches, if any."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for name, expected_type in spec.columns.items():
        if name not in actual_types and name not in spec.optional:
            errors.append(f"required column '{name}' is missing")
        elif actual_types.get(name, expected_type) != expected_type:
            errors.append(
                f"column '{name}' is {actual_types[name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {spec.name}: {'; '.join(errors)}.")


def _read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV with the declared types in header order, as Spark applies them by position."""
    declared = StructType.fromDDL(spec.ddl)
    header = spark.read.options(**FORMAT_OPTIONS["csv"]).csv(path).schema
    schema = StructType(
        [declared[f.name] if f.name in spec.columns else f for f in header]
    )
    check_schema(schema, spec)
    reader = spark.read.options(
        **FORMAT_OPTIONS["csv"], mode="FAILFAST", enforceSchema="false"
    )
    df = reader.schema(schema).csv(path)
    missing = {
        f.name: lit(None).cast(f.dataType)
        for f in declared
        if f.name not in schema.names
    }
    return df.withColumns(missing).select(*spec.columns)


def locate_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Return the table's path in `data_dir`, trying each supported file extension."""
    for suffix in _FORMATS:
        path = f"{str(data_dir).rstrip('/')}/{spec.name}{suffix}"
        if SharedPath(spark, path).exists():
            return path
    raise FileNotFoundError(f"No table {spec.name} in {data_dir}.")


def load(
    spark: SparkSession, data_dir: str, spec: TableSpec, spread: bool = False
) -> DataFrame:
    """Read a table from `data_dir`.

    Set `spread` before expensive per-row work. If the table has too few input splits to use more
    than half the cores, it is then repartitioned across all cores. Other tables are not shuffled.
    """
    path = locate_table(spark, data_dir, spec)
    df = read_table(spark, path, spec)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if spread and _is_underpartitioned(df, path, cores)
        else df
    )


def _is_underpartitioned(df: DataFrame, path: str, cores: int) -> bool:
    spark = df.sparkSession
    if (
        2 * count_files(df) > cores
        or SharedPath(spark, path).size() < _MIN_BYTES_TO_REPARTITION
    ):
        return False
    if table_format(path) == "csv":
        return True
    files = [SharedPath(spark, unquote(file)) for file in df.inputFiles()]
    return 2 * sum(map(_estimate_scan_tasks, files)) <= cores


def _estimate_scan_tasks(file: SharedPath) -> int:
    return min(file.row_groups(), math.ceil(file.size() / _MIN_BYTES_PER_SCAN))
