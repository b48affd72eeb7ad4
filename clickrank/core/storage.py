"""Helpers for small metadata files on any file system Spark is configured to access."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a `_SUCCESS` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_completed_dirs(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names of the subdirectories of `folder` that start with `prefix` and have a `_SUCCESS` marker."""
    escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{folder}/{prefix}")
    fs, pattern = resolve_hadoop_path(spark, f"{escaped_prefix}*/_SUCCESS")
    return [marker.getPath().getParent().getName() for marker in fs.globStatus(pattern)]


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create a `_SUCCESS` marker in `folder`. Spark's own writers have usually created one already."""
    fs, marker = resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(marker)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, ensure_ascii=False, indent=2).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def check_or_save_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save a resumable job's settings in `folder`, or raise `ValueError` if they differ from those already saved."""
    if not is_write_complete(spark, folder):
        write_json(spark, f"{folder}/settings.json", settings)
        mark_finished(spark, folder)
    elif read_json(spark, f"{folder}/settings.json") != settings:
        raise ValueError(
            f"{folder} records a run with other settings; choose a new output folder."
        )
