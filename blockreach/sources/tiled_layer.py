"""Store a layer partitioned by coarse map tile, so that a small batch reads only nearby geometries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    greatest,
    sequence,
    when,
)

from blockreach.functions import geometry as geo
from blockreach.operators.layers import reproject, filter_usable_geometries
from blockreach.sources.editions import (
    current_version_path,
    new_edition,
    require_version_path,
)

# The mapped area has about 35,000 tiles of this size, which bounds the partition count and each batch's tile filter.
_TILE_M = 16_000.0
_GRID_COLUMNS = 1_000
# A geometry is stored in the tile of its centre. If it extends further than this from its centre, it goes to the
# oversize partition, which every batch reads.
_REACH_M = 3_000.0
_OVERSIZE_TILE = _GRID_COLUMNS**2


@dataclass(frozen=True)
class TiledLayer:
    """A layer's usable geometries, projected to metres and partitioned by tile at ``location``."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        """Return whether a layer has been stored."""
        return current_version_path(self.spark, self.location) is not None

    def store(self, layer: DataFrame) -> None:
        """Replace the stored layer."""
        geometries = filter_usable_geometries(reproject(layer))
        tile_x, tile_y = (floor(geo.centre(axis) / _TILE_M) for axis in "xy")
        fits_tile = greatest(geo.bbox_extent("x"), geo.bbox_extent("y")) <= 2 * _REACH_M
        tiled = geometries.withColumn(
            "tile",
            when(fits_tile, tile_y * _GRID_COLUMNS + tile_x).otherwise(_OVERSIZE_TILE),
        )
        with new_edition(self.spark, self.location) as version_path:
            tiled.hint("rebalance", "tile").write.partitionBy("tile").parquet(
                version_path
            )
            # Write an empty file so that the schema can be inferred even if the layer has no rows.
            geometries.limit(0).write.mode("append").parquet(
                f"{version_path}/tile={_OVERSIZE_TILE}"
            )
        self.__dict__.pop("_shapes", None)

    def near(self, batch_df: DataFrame, distance: float) -> DataFrame:
        """Read every tile that could contain a geometry within ``distance`` of a geometry in the batch."""
        bboxes = filter_usable_geometries(reproject(batch_df)).select("geometry.bbox.*")
        margin = distance + _REACH_M + 1
        for axis in "xy":
            start = floor((col(f"{axis}min") - margin) / _TILE_M)
            end = floor((col(f"{axis}max") + margin) / _TILE_M)
            bboxes = bboxes.withColumn(axis, explode(sequence(start, end)))
        (tile_ids,) = bboxes.agg(
            collect_set(col("y") * _GRID_COLUMNS + col("x"))
        ).first()
        return self._shapes.filter(
            f"tile IN ({', '.join(map(str, [_OVERSIZE_TILE, *tile_ids]))})"
        ).drop("tile")

    @cached_property
    def _shapes(self) -> DataFrame:
        """The stored layer. The DataFrame is reused to avoid listing its files for every batch."""
        return self.spark.read.parquet(require_version_path(self.spark, self.location))
