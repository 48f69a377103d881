"""File utilities for any Hadoop-compatible file system, resolved from the path."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths, relative to `base_dir`, that match the glob `pattern`."""
    fs, glob_path = resolve(spark, f"{literal(base_dir)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, which resolves to the same location in every session."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to `new_path`, which must not already exist."""
    fs, source = resolve(spark, path)
    _, destination = resolve(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {new_path}")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
