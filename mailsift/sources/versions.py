"""Versioned outputs that tolerate concurrent reads and interrupted writes.

Each write goes to a new numbered directory and is committed once its manifest exists. Overwriting
in place would destroy the old table before the new one is complete.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailsift.sources.files import SharedPath
from mailsift.sources.tables import FORMAT_OPTIONS

_MANIFEST = "_manifest.json"
_PARTS_PER_TIER = 16


@dataclass(frozen=True)
class Version:
    """A committed version directory and its manifest."""

    path: str
    manifest: Mapping[str, Any]

    def made_from(self, recipe: Any) -> bool:
        """Return whether this version was built from the inputs and options in `recipe`."""
        return self.manifest.get("recipe") == json.loads(json.dumps(recipe))


class VersionedFolder:
    """A directory of versions (`v000000001`, `v000000002`, ...). Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def finished(self) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping incomplete writes."""
        for number in self._numbers():
            manifest = SharedPath(
                self.spark, f"{self._version_path(number)}/{_MANIFEST}"
            )
            if manifest.exists():
                yield Version(self._version_path(number), manifest.read_json())

    def latest(self) -> Version | None:
        """Return the latest committed version, or None."""
        return next(self.finished(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError`."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing finished is stored at {self.path}.")
        return version

    def exists(self) -> bool:
        return self.latest() is not None

    def is_made_from(self, recipe: Any) -> bool:
        """Return whether the latest version matches `recipe` and can be reused on a rerun."""
        version = self.latest()
        return version is not None and version.made_from(recipe)

    def begin(self) -> str:
        """Return the output path for the next version."""
        return self._version_path(next(self._numbers(), 0) + 1)

    def commit(self, path: str, manifest: Mapping[str, Any]) -> Version:
        """Write the manifest to `path`, making that version current."""
        SharedPath(self.spark, f"{path}/{_MANIFEST}").create_json(manifest)
        return Version(path, manifest)

    def _numbers(self) -> Iterator[int]:
        """Return the version numbers in descending order."""
        names = SharedPath(self.spark, self.path).names_descending()
        return (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:09d}"


class StoredTable(VersionedFolder):
    """A versioned table stored as plain Parquet, JSON or CSV directories."""

    def __init__(self, spark: SparkSession, path: str, kind: str = "parquet") -> None:
        super().__init__(spark, path)
        self.kind = kind

    def read(self) -> DataFrame:
        return self._read(self.current())

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back. `df` may be derived from this table."""
        return self._read(self._write(df, partition_by, [], metadata))

    def ensure(
        self,
        recipe: Any,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table, first publishing `build()` unless the latest version matches `recipe`."""
        version = self.latest()
        if version is not None and version.made_from(recipe):
            return self._read(version)
        return self.publish(build(), partition_by, recipe=recipe)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Atomically append `df` to an unpartitioned table.

        Uses tiered compaction: every 16th append merges the previous 15 parts, and every 256th
        also merges the 15 larger ones. This keeps the part count low and rewrites infrequent.
        """
        version = self.latest()
        parts = version.manifest["parts"] if version else []
        n_appends = version.manifest.get("n_appends", 0) + 1 if version else 1
        tiers = 0
        while n_appends % _PARTS_PER_TIER ** (tiers + 1) == 0:
            tiers += 1
        if n_merged := tiers * (_PARTS_PER_TIER - 1):
            parts, df = parts[:-n_merged], df.unionByName(
                self._read(version, parts[-n_merged:])
            )
        self._write(df, (), parts, {**metadata, "n_appends": n_appends})

    def publish_sound(
        self,
        df: DataFrame,
        is_valid: Column,
        columns: Sequence[str],
        quarantine: StoredTable,
    ) -> DataFrame:
        """Overwrite this table with `columns` of the valid rows, and `quarantine` with the rest.

        The data is computed and written once, as two partitions of this table's new version.
        """
        path = self.begin()
        df.withColumn("sound", is_valid).write.partitionBy("sound").parquet(path)
        for table, version_path, partition_value, output_df in (
            (quarantine, quarantine.begin(), "false", df),
            (self, path, "true", df.select(*columns)),
        ):
            SharedPath(self.spark, f"{path}/sound={partition_value}").make_folder()
            part = posixpath.relpath(f"{path}/sound={partition_value}", table.path)
            table.commit(
                version_path, {"parts": [part], "schema": output_df.schema.jsonValue()}
            )
        return self.read()

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        existing_parts: list[str],
        metadata: Mapping,
    ) -> Version:
        path = self.begin()
        writer = df.write.format(self.kind).options(**FORMAT_OPTIONS[self.kind])
        writer.partitionBy(*partition_by).save(path)
        parts = [*existing_parts, path.rpartition("/")[2]]
        manifest = {**metadata, "parts": parts, "schema": df.schema.jsonValue()}
        return self.commit(path, manifest)

    def _read(self, version: Version, parts: Sequence[str] = ()) -> DataFrame:
        schema = StructType.fromJson(version.manifest["schema"])
        reader = self.spark.read.format(self.kind).options(**FORMAT_OPTIONS[self.kind])
        if self.kind == "csv":
            reader = reader.option("maxColumns", len(schema) + 1)
        part_paths = [
            f"{self.path}/{part}" for part in parts or version.manifest["parts"]
        ]
        return reader.schema(schema).load(part_paths)
