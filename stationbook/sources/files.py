"""Utilities for small files and temporary directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Per-process prefix of every name returned by ``generate_unique_name``.
_RUN_ID = uuid.uuid4().hex[:16]


def generate_unique_name() -> str:
    """Return a unique name prefixed with the run ID, which ``remove_if_owned`` checks for."""
    return f"{_RUN_ID}{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_relative_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is local and relative, and so may resolve differently per process."""
    fs, hadoop_path = _resolve(spark, path)
    return not hadoop_path.isAbsolute() and fs.getUri().getScheme() == "file"


def get_file_size_and_mtime(spark: SparkSession, path: str) -> list[int] | None:
    """Return a file's size and modification time, or None for a directory."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return [status.getLen(), status.getModificationTime()] if status.isFile() else None


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read an entire UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy the file ``source`` to ``target``, overwriting any existing file."""
    delete_source, overwrite = False, True
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve(spark, source),
        *_resolve(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def remove_if_owned(spark: SparkSession, directory: str) -> bool:
    """Delete a directory if its name contains this run's ID. Return whether it was deleted."""
    fs, hadoop_path = _resolve(spark, directory)
    return _RUN_ID in hadoop_path.getName() and fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique directory path starting with ``prefix``, and delete the directory on exit."""
    temp_dir = f"{prefix}-{generate_unique_name()}"
    try:
        yield temp_dir
    finally:
        remove_if_owned(spark, temp_dir)


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
