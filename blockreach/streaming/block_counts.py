"""Maintain per-block amenity counts from streams of amenities or amenity edits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blockreach.operators import stop_edits
from blockreach.operators.counts import (
    WALKING_DISTANCE_M,
    attach_counts,
    build_indicator_layer,
    sum_weights_within,
)
from blockreach.operators.master import BLOCK_ID
from blockreach.sources.editions import current_version_path, require_version_path
from blockreach.sources.keyed_table import KeyedTable, sum_by_key
from blockreach.sources.stored import write_table
from blockreach.sources.tiled_layer import TiledLayer
from blockreach.streaming.runner import start_foreach_batch
from blockreach.streaming.state import deduplicate_by_key, get_latest_changes

_AMENITY_KEY = ["layer", "feature_id"]


class _BlockCounts:
    """Per-block counts stored as deltas. Each micro-batch reads only nearby blocks and writes only affected ones.

    The blocks are stored, partitioned by tile, when the first micro-batch arrives.
    """

    def __init__(
        self,
        blocks: DataFrame,
        location: str,
        count_cols: Sequence[str],
        distance: float = WALKING_DISTANCE_M,
    ) -> None:
        self._blocks = blocks
        self._location = location
        self._names = list(count_cols)
        self._distance = distance
        schema = ", ".join(f"{name} bigint" for name in (BLOCK_ID, *count_cols))
        self._counts = KeyedTable(
            blocks.sparkSession, f"{location}/counts", schema, sum_by_key(BLOCK_ID)
        )
        self._tiles = TiledLayer(blocks.sparkSession, f"{location}/blocks")

    def read(self) -> DataFrame:
        """Return every block with its current counts."""
        return attach_counts(
            self._blocks.select(BLOCK_ID), self._counts.read(), BLOCK_ID
        )

    def _add(self, weighted_df: DataFrame, batch_id: int) -> None:
        if not self._tiles.exists():
            self._tiles.store(self._blocks.select(BLOCK_ID, "geometry"))
        nearby_blocks = self._tiles.near(weighted_df, self._distance)
        self._counts.upsert(
            sum_weights_within(
                nearby_blocks, BLOCK_ID, weighted_df, self._names, self._distance
            ),
            batch_id,
        )


class AmenityCounts(_BlockCounts):
    """Streaming job that counts the distinct amenities near each block.

    Only the layer and id of each amenity are kept in state.
    """

    def start(
        self,
        layers: Mapping[str, tuple[DataFrame, str]],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``layers`` maps each count to a streaming layer and the id column used to deduplicate it."""
        keyed_layers = {
            name: layer.withColumns(
                {"layer": lit(name), "feature_id": col(id_column).cast("string")}
            )
            for name, (layer, id_column) in layers.items()
        }
        new_amenities = deduplicate_by_key(
            build_indicator_layer(keyed_layers, keep=_AMENITY_KEY), _AMENITY_KEY
        )
        return start_foreach_batch(
            new_amenities, self._add, self._location, trigger_interval
        )


class StopEditCounts(_BlockCounts):
    """Streaming job that updates ``stop_count`` and ``edited_stops`` per block as stops are added, moved and deleted.

    Each stop's latest edit is kept in state. A newer edit decrements the counts at the stop's old position and
    increments them at its new one.
    """

    def __init__(
        self, blocks: DataFrame, location: str, distance: float = WALKING_DISTANCE_M
    ) -> None:
        super().__init__(blocks, location, ["stop_count", "edited_stops"], distance)

    def start(
        self, stops: DataFrame, edits: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start applying a stream of edits to the static ``stops`` layer, which is read only on the first start."""
        states = self._starting_states(stops).unionByName(
            stop_edits.edited_states(edits)
        )
        version = [unix_micros("edited_at"), col("edit_id")]
        changes = get_latest_changes(
            states, "stop_id", version, ["edit_id", "present", "lon", "lat"]
        )
        return start_foreach_batch(
            stop_edits.to_point_deltas(changes),
            self._add,
            self._location,
            trigger_interval,
        )

    def _starting_states(self, stops: DataFrame) -> DataFrame:
        """Stream a full snapshot of the stops in the first micro-batch, so later batches need not read the layer."""
        spark = stops.sparkSession
        location = f"{self._location}/starting-stops"
        if current_version_path(spark, location) is None:
            write_table(
                stop_edits.initial_states(stops).to(
                    StructType.fromDDL(stop_edits.STATE_SCHEMA)
                ),
                location,
            )
        return spark.readStream.schema(stop_edits.STATE_SCHEMA).parquet(
            require_version_path(spark, location)
        )
