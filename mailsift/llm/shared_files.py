"""Executor-side file I/O on shared storage, for formats that Spark has no writer for."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from mailsift.sources.files import SharedPath


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI for use in tasks. Fail if it already exists."""
    folder = SharedPath(spark, str(path))
    if folder.exists():
        raise FileExistsError(f"{path} exists already.")
    folder.make_folder()
    return folder.uri()


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each task attempt writes its own temporary file, dot-prefixed so that Spark's readers ignore it.
    A lost executor therefore leaves no partial output visible, and retries are idempotent.
    """
    fs, path = FileSystem.from_uri(uri)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
