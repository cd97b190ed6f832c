"""Path utilities for any file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def count_files(df: DataFrame) -> int:
    """Count input files, avoiding the per-file JVM call made by `len(df.inputFiles())`."""
    return len(df._jdf.inputFiles())


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(self._conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is the same on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names_descending(self) -> Iterator[str]:
        """Iterate over entry names in descending order; empty if the directory does not exist.

        Names are fetched lazily because each one requires JVM calls.
        """
        sorted_statuses = self._fs.globStatus(self._path.suffix("/*"))
        return (status.getPath().getName() for status in reversed(sorted_statuses))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file, which limits scan parallelism."""
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(self._path, self._conf)
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. Use only for paths created by the current run."""
        self._fs.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def create_json(self, value: Any) -> None:
        """Create the JSON file atomically by writing a temporary file and renaming it."""
        tmp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(tmp_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(tmp_path, self._path):
            raise FileExistsError(f"Another writer has created {self._path}.")
