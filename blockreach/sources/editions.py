"""Versioned outputs for safe overwrites: each run writes a new version, and readers use the latest published one.

Spark reads lazily, so a job cannot overwrite its own input, and an interrupted overwrite loses the existing data.
A version is a directory ``edition-<number>-<run>`` that is published by writing a marker file into it. No rename
is required, so this also works on object stores. Nothing is ever deleted; retention of old versions is left to
the storage owner.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from blockreach.sources import files

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "edition-[0-9]*-*"


@contextmanager
def new_edition(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the path of a new version, and publish it if the block exits without an exception."""
    if files.is_file(spark, location):
        raise ValueError(
            f"{location} is a file; outputs are folders, so name a folder to hold the editions"
        )
    version_numbers = [
        int(re.findall(r"edition-(\d+)", path)[-1])
        for path in files.find(spark, location, _VERSION_GLOB)
    ]
    version_path = f"{location}/edition-{max(version_numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    yield version_path
    files.touch(spark, f"{version_path}/{_PUBLISHED_MARKER}")


def list_published_versions(
    spark: SparkSession, location: str, subdir_glob: str = ""
) -> list[str]:
    """List published version paths, oldest first. ``subdir_glob`` matches intermediate directories under ``location``."""
    return [
        path.removesuffix(f"/{_PUBLISHED_MARKER}")
        for path in files.find(
            spark, location, f"{subdir_glob}{_VERSION_GLOB}/{_PUBLISHED_MARKER}"
        )
    ]


def current_version_path(spark: SparkSession, location: str) -> str | None:
    """Return the latest published version path, else ``location`` if it holds unversioned files, else None."""
    versions = list_published_versions(spark, location)
    if versions:
        return versions[-1]
    unversioned_paths = set(files.find(spark, location, "[!._]*")) - set(
        files.find(spark, location, _VERSION_GLOB)
    )
    return location if unversioned_paths or files.is_file(spark, location) else None


def require_version_path(spark: SparkSession, location: str) -> str:
    """Like ``current_version_path``, but raise ``FileNotFoundError`` if there is nothing to read."""
    version_path = current_version_path(spark, location)
    if version_path is None:
        raise FileNotFoundError(f"there is no finished table at {location}")
    return version_path
