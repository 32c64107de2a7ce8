"""Public URLs for stored listing images."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

# The storage service's URL prefix for objects in a public bucket.
_PUBLIC_PREFIX = "{base_url}/storage/v1/object/public/{bucket}/"


@dataclass(frozen=True)
class ImageStore:
    """A storage bucket whose objects are served under a base URL."""

    base_url: str
    bucket: str = "listing-images"

    def url(self, path: Column) -> Column:
        """Build the public URL for a path without trimming or escaping it. Returns null for a null or empty path."""
        prefix = _PUBLIC_PREFIX.format(
            base_url=self.base_url.rstrip("/"), bucket=self.bucket
        )
        return when(path != "", concat(lit(prefix), path))
