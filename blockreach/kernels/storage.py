"""Shared storage access from within a task, for file formats that Spark cannot read or write."""

from __future__ import annotations

import urllib.parse

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), urllib.parse.unquote(
            urllib.parse.urlsplit(path).path
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
