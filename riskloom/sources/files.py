"""Helpers for directory listings, temporary storage and small JSON files on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession

from riskloom.runtime import new_temp_path, get_shared_dir


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it, with its contents, on exit."""
    folder = new_temp_path(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_checkpoint(spark: SparkSession, items: RDD) -> Iterator[RDD]:
    """Checkpoint a new RDD to shared storage and delete the checkpoint on exit."""
    get_shared_dir(spark)
    items.checkpoint()
    items.count()
    fs, hadoop_path = _resolve_hadoop_path(spark, items.getCheckpointFile())
    try:
        yield items
    finally:
        fs.delete(hadoop_path, True)


def write_json_file(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` to a single JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    text = json.dumps(content, indent=2, ensure_ascii=False) + "\n"
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json_file`."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)
