"""Helpers for small files, such as reports and progress markers, on any Spark file system."""

from __future__ import annotations

import json
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

from tickvol.errors import JobError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves consistently across the cluster."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_last_modified(spark: SparkSession, folder: str) -> int:
    """Return the latest data file mtime under ``folder`` in epoch microseconds, or 0 if none."""
    if not exists(spark, folder):
        return 0
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.selectExpr("max(unix_micros(modificationTime))").first()[0] or 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, creating its parent directory if needed."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a UTF-8 file, returning None if it does not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document on one line, so Spark can read a directory of them as JSON Lines."""
    write_text(spark, path, json.dumps(document) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, returning None if it is missing or invalid (e.g. a partial write)."""
    try:
        return json.loads(read_text(spark, path) or "null")
    except json.JSONDecodeError:
        return None


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and path, as Python tasks cannot use Spark's."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def resolve_task_dir(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a directory known to exist before the task started, using :func:`task_file_system`.

    Raise if the task cannot see it: a node-local path would scatter files across machines.
    """
    file_system, path = task_file_system(uri)
    if (
        uri.startswith("file:")
        and file_system.get_file_info(path).type != fs.FileType.Directory
    ):
        raise JobError(f"{uri} is not shared with the executors")
    return file_system, path


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
