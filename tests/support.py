"""Write small input tables, run SQL over them and compare results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from mailsift.sources import schemas

TABLE_SPECS = {
    s.name: s for s in vars(schemas).values() if isinstance(s, schemas.TableSpec)
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    schemas.LEADERBOARD_LOG.columns["metrics"]: pa.struct(
        dict.fromkeys(schemas.METRICS, pa.float64())
    ),
    schemas.LEADERBOARD_LOG.columns["extras"]: pa.list_(
        pa.struct({"metric": pa.string(), "amount": pa.float64()})
    ),
}


def to_arrow_table(name, rows):
    """Convert dict rows to an Arrow table with the named table's schema; missing values are null."""
    types = {
        column: _ARROW_TYPES[spark_type]
        for column, spark_type in TABLE_SPECS[name].columns.items()
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def read_table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query over the Parquet tables in `folder` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns and rows match, ignoring row order; floats may differ by `tolerance`."""
    actual, expected = (
        r if isinstance(r, list) else collect_rows(r) for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(left) == list(right)
        assert _values_match(left, right, tolerance), f"\n{left}\n{right}"


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _values_match(left, right, tolerance):
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_match(list(left.values()), list(right.values()), tolerance)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right and type(left) is type(right)


def roc_auc(rows):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    positives = [row["score"] for row in rows if row["label"] == 1]
    negatives = [row["score"] for row in rows if row["label"] == 0]
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to each text and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(column_fn(df["text"])).collect()]


@contextmanager
def default_settings(spark, settings):
    """Temporarily apply the Spark config values in `settings` that are not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
