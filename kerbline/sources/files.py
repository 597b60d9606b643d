"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` if ``target`` exists."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file. Raises ``FileExistsError`` if ``path`` exists."""
    publish_bytes(spark, path, text.encode())


def publish_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Like :func:`publish_text`, for binary contents."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    move(spark, temp_path, path)
