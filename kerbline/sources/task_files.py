"""Direct file I/O from executor tasks, by URI, on any file system that PyArrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from kerbline.sources.files import exists, make_folder, qualify_path


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI. Raises ``FileExistsError`` if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    return qualify_path(spark, path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by renaming it on success, so a failed task leaves at most a hidden temporary file."""
    fs, path = _resolve_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)
