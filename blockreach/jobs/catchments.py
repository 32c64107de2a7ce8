"""Jobs that write block catchments and their amenity counts. A rerun overwrites each output.

A layer's target is a folder for Parquet, or ``PATH#NAME`` for GeoPackage files. A block layer requires a code, a
geometry and a CRS. If it has no ``fid``, row IDs are generated and included in the outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blockreach.functions.sqltext import quoted
from blockreach.operators.buffers import buffer
from blockreach.operators.counts import (
    WALKING_DISTANCE_M,
    count_intersecting_buffers,
    totals_by_code,
)
from blockreach.operators.layers import reproject
from blockreach.operators.master import (
    BLOCK_ID,
    CODE,
    STOPS,
    cast_code_to_string,
    code_counts,
    with_block_ids,
)
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, run_concurrently
from blockreach.sources.csv_table import write_csv
from blockreach.sources.locations import store_layer

BLOCK_LAYER_NAME = "manzanas"


def write_buffers(
    layer: DataFrame, target: str, distance: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Write every row with its buffer polygon and ``area_m2``, and return the stored layer."""
    return store_layer(buffer(layer, distance, area="area_m2"), target)


def write_blocks_with_counts(
    blocks: DataFrame,
    amenities: DataFrame,
    layer_target: str,
    csv_target: str | None = None,
    distance: float = WALKING_DISTANCE_M,
    count_column: str = f"{STOPS}_count",
    at_least_one: bool = True,
) -> DataFrame:
    """Write blocks with the count of amenities within ``distance``, summed by code, and return the stored layer.

    The layer keeps all attributes and the unbuffered block geometries. The optional CSV omits the geometry.
    """
    blocks = with_block_ids(cast_code_to_string(reproject(blocks)).drop(count_column))
    blocks_with_counts = _join_counts(
        blocks,
        code_counts(blocks, {count_column: amenities}, distance, at_least_one),
        count_column,
    )
    stored_layer = store_layer(blocks_with_counts, layer_target)
    if csv_target:
        write_csv(stored_layer.drop("srid"), csv_target)
    return stored_layer


def write_buffers_with_counts(
    blocks: DataFrame,
    amenities: DataFrame,
    target: str,
    distance: float = WALKING_DISTANCE_M,
    count_column: str = f"{STOPS}_count",
    at_least_one: bool = True,
) -> DataFrame:
    """Write each block's buffer with the count of amenities that intersect the buffer polygon, summed by code.

    Buffers are much larger than their blocks, so counts are joined first to avoid shuffling the output buffers.
    """
    blocks = with_block_ids(cast_code_to_string(reproject(blocks))).select(
        BLOCK_ID, CODE, "geometry"
    )
    block_counts = count_intersecting_buffers(
        blocks, BLOCK_ID, {count_column: amenities}, distance
    )
    code_totals = totals_by_code(
        block_counts, CODE, [count_column], [count_column] if at_least_one else []
    )
    return write_buffers(
        _join_counts(blocks, code_totals, count_column), target, distance
    )


def export_geopackages(
    blocks: DataFrame,
    amenities: DataFrame,
    location: str,
    distance: float = WALKING_DISTANCE_M,
    count_column: str = f"{STOPS}_count",
) -> tuple[str, str]:
    """Write block counts and buffers directly to two GeoPackage layers at one location, and return the layer names."""
    blocks, buffer_layer_name = (
        with_block_ids(cast_code_to_string(blocks)),
        f"buffer_{distance:g}m",
    )
    run_concurrently(
        blocks.sparkSession,
        lambda: write_blocks_with_counts(
            blocks,
            amenities,
            f"{location}#{BLOCK_LAYER_NAME}",
            None,
            distance,
            count_column,
        ),
        lambda: write_buffers(blocks, f"{location}#{buffer_layer_name}", distance),
    )
    return BLOCK_LAYER_NAME, buffer_layer_name


def _join_counts(layer: DataFrame, counts: DataFrame, count_column: str) -> DataFrame:
    counts = materialize(counts)
    rows_per_key = counts.select(CODE, col("block_rows").alias("count"))
    return skew_join(
        layer,
        counts.select(CODE, quoted(count_column)),
        [CODE],
        [BLOCK_ID],
        loads=rows_per_key,
    )
