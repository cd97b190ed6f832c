"""Predefined queries over a directory of input tables.

Each takes a SparkSession and the data directory and returns a DataFrame. Queries that write tables
also take `work_dir`, the workspace root, which defaults to a new shared scratch directory.
Each `<topic>_sql` module reimplements `<topic>` in DuckDB SQL as an independent check.
"""
