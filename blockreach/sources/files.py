"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, so it resolves the same way on every node."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    filesystem, path = resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def read_first_bytes(spark: SparkSession, location: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file."""
    filesystem, path = resolve(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. Fails if it exists."""
    filesystem, path = resolve(spark, location)
    filesystem.create(path, False).close()
