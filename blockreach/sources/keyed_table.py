"""A merge-on-read table that is updated by numbered batches of changes.

Parquet files are immutable, and rewriting a large table for every small batch would be expensive. Instead, each
batch writes only its changed rows and readers merge them by key. The merged rows are periodically compacted into
a snapshot that supersedes all earlier batches. Rewriting a batch number replaces that batch, so replaying it
after a failure is idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from blockreach.operators.skew import skew_join
from blockreach.sources import files
from blockreach.sources.editions import new_edition, list_published_versions

Merge = Callable[[DataFrame], DataFrame]


def sum_by_key(*keys: str) -> Merge:
    """Return a merge function that treats rows as increments and sums all non-key columns per key."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
    )


def keep_latest(keys: Sequence[str], version_column: str) -> Merge:
    """Return a merge function that keeps the row with the highest ``version_column`` value per key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_struct = struct(*[name for name in rows.columns if name not in keys])
        return (
            rows.groupBy(*keys)
            .agg(max_by(value_struct, version_column).alias("_row"))
            .select(*keys, "_row.*")
        )

    return merge


def append_only(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, for tables where each key is written only once."""
    return rows


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``location``. ``merge`` combines rows from multiple batches into one row per key."""

    spark: SparkSession
    location: str
    schema: str
    merge: Merge = append_only
    batches_per_snapshot: int = 32

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one batch of changes. The last batch of a series also writes a snapshot."""
        series_id, batch_offset = divmod(batch_id, self.batches_per_snapshot)
        path_prefix = f"{self.location}/series-{series_id:010d}/batch-{batch_id:012d}"
        with new_edition(self.spark, f"{path_prefix}-changes") as changes_path:
            changes_df.to(StructType.fromDDL(self.schema)).write.parquet(changes_path)
        if batch_offset == self.batches_per_snapshot - 1:
            with new_edition(self.spark, f"{path_prefix}-snapshot") as snapshot_path:
                self.merge(
                    self._scan([*self._folders(batch_id).values(), changes_path])
                ).write.parquet(snapshot_path)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``, optionally filtered to the keys in ``matching``."""
        paths = self._folders(before).values()
        df = self._scan(paths)
        if paths and matching is not None:
            df = skew_join(df, matching, matching.columns, df.columns, "left_semi")
        return self.merge(df)

    def next_batch(self) -> int:
        """Return the last stored batch ID plus one, or 0 for a new table."""
        return max(self._folders(None), default=-1) + 1

    def _folders(self, before: int | None) -> dict[int, str]:
        """Map batch IDs to their latest version paths, back to the latest snapshot. Older series are not scanned."""
        paths_by_batch: dict[int, str] = {}
        for series_path in reversed(files.find(self.spark, self.location, "series-*")):
            for version_path in reversed(
                list_published_versions(self.spark, series_path, "batch-*/")
            ):
                batch_id, batch_type = re.findall(r"/batch-(\d+)-(\w+)/", version_path)[
                    -1
                ]
                if before is None or int(batch_id) < before:
                    paths_by_batch.setdefault(int(batch_id), version_path)
                    if batch_type == "snapshot":
                        return paths_by_batch
        return paths_by_batch

    def _scan(self, paths: Collection[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)
