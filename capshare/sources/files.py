"""Hadoop FileSystem helpers for small files and directory listings."""

import json
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_basenames(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, destination)[1]):
        raise OSError(f"cannot move {source} to {destination}")


def write_json(spark: SparkSession, path: str, content: object) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> object | None:
    """Read a file from `write_json`. Return None if it is missing or only partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
