"""Helpers for folders and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import datetime

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def try_create_folder(
    spark: SparkSession, folder: str, filename: str, text: str
) -> bool:
    """Try to create a folder containing one file, and return whether this writer won the race.

    The folder is written to a temporary path and renamed. A rename never replaces a non-empty
    folder, so only one writer succeeds where folder renames are atomic, as on HDFS and POSIX.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    temp_folder = f"{folder}-{uuid.uuid4().hex}"
    write_text(spark, f"{temp_folder}/{filename}", text)
    fs.rename(_get_fs_and_path(spark, temp_folder)[1], hadoop_path)
    committed_text = read_text(spark, f"{folder}/{filename}")
    if committed_text is None:
        raise OSError(f"Cannot create {folder}")
    return committed_text == text


def format_run_name(run_at: datetime) -> str:
    """Format a run timestamp for file names as ISO 8601 without colons: ``2025-04-08T000000``."""
    name = run_at.isoformat().replace(":", "")
    return name.rstrip("0") if run_at.microsecond else name
